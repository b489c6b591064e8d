"""Column expressions shared by the operators. Every helper returns a native Spark ``Column``."""

from callframe.functions.nulls import (
    CLEANING_NULL_TOKENS,
    LOADER_NULL_TOKENS,
    null_cell,
    null_cells,
)
from callframe.functions.numeric import ratio, round_half_even
from callframe.functions.parsing import (
    is_decimal_text,
    is_number_text,
    parse_decimal_number,
    parse_strict_timestamp,
    parse_whole_bigint,
)
from callframe.functions.text import WHITESPACE_CHARS, sanitize_text, strip_ws

__all__ = [
    "CLEANING_NULL_TOKENS",
    "LOADER_NULL_TOKENS",
    "WHITESPACE_CHARS",
    "is_decimal_text",
    "is_number_text",
    "null_cell",
    "null_cells",
    "parse_decimal_number",
    "parse_strict_timestamp",
    "parse_whole_bigint",
    "ratio",
    "round_half_even",
    "sanitize_text",
    "strip_ws",
]
