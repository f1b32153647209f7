"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Spark handles partitioning,
shuffles and joins; within a task, NumPy and Arrow process whole texts in batches of a few
megabytes. Nothing else in the library depends on this package.
"""
