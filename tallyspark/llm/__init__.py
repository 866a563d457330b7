"""Preparing text corpora for language-model training.

Each module holds one operator: a function of DataFrames with its own
settings, and a ``run_...`` job that applies it to the tables in a folder.
Documents are rows of (doc_id, text, lang, source, n_chars); any further
columns pass through untouched.

Modules whose name says so run Python inside tasks; ship this package with the
job (``--py-files``) when executors have no installed copy.
"""
