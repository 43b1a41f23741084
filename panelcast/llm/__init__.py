"""Preparation of language-model training data: tokens, filters, near duplicates, packing and search.

Each module holds one operator with a general DataFrame interface and one or
two ready-to-run jobs taking ``(spark, data_dir)``.  Text-heavy steps run as
Arrow batches inside Spark tasks; everything that compares or groups documents
is a Spark shuffle.
"""
