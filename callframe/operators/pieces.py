"""Bounding what one task holds while it aggregates rows with many different values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PIECE = 250_000
#: Up to this many, Spark deals rows straight to files, without sorting or holding them.
MOST_PIECES = 200
_SLOTS = 256 * MOST_PIECES


def slot(columns: Sequence[str]) -> Column:
    """A number for the content of a row; all rows with the same one are in the same piece.

    Rows from :func:`in_pieces` that are grouped by it, and by more, stay where they are.
    """
    return F.pmod(F.xxhash64(*columns), F.lit(_SLOTS))


def in_pieces(df: DataFrame, rows: int = ROWS_PER_PIECE) -> DataFrame:
    """The same rows, dealt by content into pieces of about ``rows``; fewer rows stay as they are.

    A part of a well-compressed file can hold many millions of rows, and an aggregate then
    holds all their different values at once. Equal rows share a piece. ``df`` is read
    twice, the first time to count its rows.
    """
    pieces = min(math.ceil(df.count() / rows), MOST_PIECES)
    return df.repartition(pieces, slot(df.columns)) if pieces > 1 else df
