"""Column-expression helpers shared by the pipelines."""
