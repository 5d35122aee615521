"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents: a general function
from DataFrames to a DataFrame, and a ``run_*`` function that applies it to a
folder of tables. ``corpus_pipeline.py`` at the top of the repository chains
them into one cleaning run.
"""
