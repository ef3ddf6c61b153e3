"""Work on documents without touching their own columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered_columns(
    docs: DataFrame, *wanted: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with all columns but the ``wanted`` ones renamed to ``c0``, ``c1``, ..., and the
    function that gives a frame with these columns their old names back.

    So a step can add columns of its own, whatever the documents' columns are called.  The
    function can also name columns to leave out and others to add.
    """
    names = [c.lower() if c.lower() in wanted else f"c{i}" for i, c in enumerate(docs.columns)]

    def named_back(frame: DataFrame, leave: tuple[str, ...] = (), add: tuple[str, ...] = ()) -> DataFrame:
        old = [F.col(n).alias(c) for n, c in zip(names, docs.columns) if c.lower() not in leave]
        return frame.select(*old, *add)

    return docs.toDF(*names), named_back
