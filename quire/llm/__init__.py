"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and a job of
``(spark, tables_dir)`` that applies it to a whole ``documents`` table.  The
rest of the library does not depend on this subpackage.
"""
