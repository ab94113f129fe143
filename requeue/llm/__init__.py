"""Operators that prepare text corpora for language-model training.

Nothing else in the package imports this subpackage. Each module holds one
operator with its own general interface and a thin function of
``(spark, tables_dir)`` that applies it to the corpus tables.
"""
