"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames; `queries` applies them to the
corpus tables (`documents`, `pages`, `benchmark`, `embeddings`).
"""
