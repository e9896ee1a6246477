"""Operators that turn a corpus of documents into language-model training data.

Every operator takes a DataFrame with an id and a text column and leaves partitioning,
shuffles and recovery to Spark; per-batch NumPy kernels do the text work inside tasks.
``queries`` holds the thin jobs over a delivered folder.
"""
