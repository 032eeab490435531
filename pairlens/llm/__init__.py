"""Operators that prepare text corpora for language-model training, and their jobs.

Each module holds one operator with its own general interface, and a job taking
(spark, data_dir) that applies it to the whole intended table.
"""
