"""Business pipelines. Each module holds DataFrame-level functions (the
logic) and ``run_*`` functions that read the tables from a folder and apply
them."""
