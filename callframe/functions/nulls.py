"""Null-cell tokens.

Dialer exports and the delimited files written from them spell a missing value in many
ways. A cell equal (whole cell, case-sensitive) to one of these tokens is treated as NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value spellings recognised when cleaning raw exports: the dialer's own words
# (NULL, null, empty, one space) plus the default NA words of common CSV readers.
CLEANING_NULL_TOKENS: tuple[str, ...] = (
    "",
    " ",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Missing-value spellings recognised by the warehouse loader.
LOADER_NULL_TOKENS: tuple[str, ...] = (
    "",
    " ",
    "None",
    "none",
    "NONE",
    "NaN",
    "nan",
    "NAN",
    "NaT",
    "nat",
    "NAT",
    "<NA>",
)


def null_cell(col: Column | str, tokens: Iterable[str] = CLEANING_NULL_TOKENS) -> Column:
    """``col`` with every whole-cell null token replaced by NULL (an ``InSet`` lookup)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def null_cells(df, columns: Iterable[str], tokens: Iterable[str] = CLEANING_NULL_TOKENS):
    """Apply :func:`null_cell` to ``columns`` of ``df`` in one projection, keeping column order."""
    wanted = set(columns)
    toks = list(tokens)
    return df.select(
        *[null_cell(F.col(c), toks).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )
