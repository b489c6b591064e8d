"""Fragments for the checking SQL constants (DuckDB dialect).

They restate the cleaning rules in plain SQL over the raw tables, so that a query can be
checked against an independent engine.
"""

from __future__ import annotations

from collections.abc import Iterable

from callframe.functions import CLEANING_NULL_TOKENS, LOADER_NULL_TOKENS, WHITESPACE_CHARS
from callframe.schema import EXPORT_FIELDS, TIMESTAMP_FIELDS

TS_REGEX = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?"
NUMBER_REGEX = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def sql_literal(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def token_list(tokens: Iterable[str]) -> str:
    return ", ".join(sql_literal(t) for t in tokens)


CLEANING_TOKENS_SQL = token_list(CLEANING_NULL_TOKENS)
LOADER_TOKENS_SQL = token_list(LOADER_NULL_TOKENS)

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE_CHARS) + "]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')"


def null_cell_sql(expr: str, tokens_sql: str = CLEANING_TOKENS_SQL) -> str:
    return f"CASE WHEN {expr} IN ({tokens_sql}) THEN NULL ELSE {expr} END"


def ts_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{TS_REGEX}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


def whole_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?\\d+(\\.0*)?') "
        f"THEN TRY_CAST(split_part({expr}, '.', 1) AS BIGINT) END"
    )


def number_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_REGEX}') THEN TRY_CAST({expr} AS DOUBLE) END"


def secs_sql(start: str, end: str) -> str:
    d = f"(epoch_us({end}) - epoch_us({start})) / 1000000.0"
    return f"CASE WHEN {d} >= 0 THEN {d} END"


def treated_calls_sql(source: str = "cdr_raw", extra: Iterable[str] = ()) -> str:
    """SELECT producing the 23 treated columns (plus ``extra`` raw columns) from ``source``."""
    extra = list(extra)
    cells = ",\n    ".join(f"{null_cell_sql(c)} AS {c}" for c in EXPORT_FIELDS)
    passthrough = "".join(f", {c}" for c in extra)
    typed_cols = []
    for c in EXPORT_FIELDS:
        if c in TIMESTAMP_FIELDS:
            typed_cols.append(f"{ts_sql(c)} AS {c}")
        elif c in ("SeqNum", "CallId"):
            typed_cols.append(f"{whole_sql(c)} AS {c}")
        elif c == "ResourceGroupDesc":
            typed_cols.append(f"COALESCE(NULLIF({strip_sql(c)}, ''), 'SEM_GRUPO') AS {c}")
        elif c == "Disposition_Desc":
            typed_cols.append(f"COALESCE(NULLIF({strip_sql(c)}, ''), 'SEM_DISPOSITION') AS {c}")
        else:
            typed_cols.append(c)
    typed = ",\n    ".join(typed_cols)
    return f"""
SELECT
  COALESCE(CAST(CallId AS VARCHAR), 'SEM_CALLID') || '_' || COALESCE(CAST(SeqNum AS VARCHAR), 'SEM_SEQNUM') AS chave_unica,
  CallStartDt, SeqNum, CallId, DetectionDt, AnswerDt, WrapEndDt, CallInsertDt, CallEndDt,
  TimePhoneStartingRinging, DialedNum, Disp_c, Disposition_Desc, ResourceGroupDesc,
  {secs_sql('TimePhoneStartingRinging', 'AnswerDt')} AS ring_time_sec,
  {secs_sql('AnswerDt', 'WrapEndDt')} AS talk_time_sec,
  {secs_sql('CallStartDt', 'CallEndDt')} AS call_duration_sec,
  {secs_sql('CallEndDt', 'WrapEndDt')} AS wrap_time_sec,
  CAST(AnswerDt IS NOT NULL AS INTEGER) AS atendida,
  CASE WHEN AnswerDt IS NOT NULL AND {secs_sql('TimePhoneStartingRinging', 'AnswerDt')} <= 15 THEN 1 ELSE 0 END AS sla_15s,
  CASE WHEN AnswerDt IS NOT NULL AND {secs_sql('TimePhoneStartingRinging', 'AnswerDt')} <= 30 THEN 1 ELSE 0 END AS sla_30s,
  CAST(hour(CallStartDt) AS INTEGER) AS hora,
  CAST(CallStartDt AS DATE) AS data{passthrough}
FROM (
  SELECT
    {typed}{passthrough}
  FROM (
    SELECT
    {cells}{passthrough}
    FROM {source}
  ) AS cells
  WHERE CallStartDt IS NOT NULL
) AS typed
"""
