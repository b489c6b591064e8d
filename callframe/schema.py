"""Column layouts of the call-record tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 13 fields of a dialer export line, in file order.
EXPORT_FIELDS: tuple[str, ...] = (
    "CallStartDt",
    "SeqNum",
    "CallId",
    "DetectionDt",
    "AnswerDt",
    "WrapEndDt",
    "CallInsertDt",
    "CallEndDt",
    "TimePhoneStartingRinging",
    "DialedNum",
    "Disp_c",
    "Disposition_Desc",
    "ResourceGroupDesc",
)

# The seven call milestones, parsed as timestamps.
TIMESTAMP_FIELDS: tuple[str, ...] = (
    "CallStartDt",
    "DetectionDt",
    "AnswerDt",
    "WrapEndDt",
    "CallInsertDt",
    "CallEndDt",
    "TimePhoneStartingRinging",
)

ID_FIELDS: tuple[str, ...] = ("SeqNum", "CallId")

# Duration measures: name -> (start milestone, end milestone).
DURATIONS: dict[str, tuple[str, str]] = {
    "ring_time_sec": ("TimePhoneStartingRinging", "AnswerDt"),
    "talk_time_sec": ("AnswerDt", "WrapEndDt"),
    "call_duration_sec": ("CallStartDt", "CallEndDt"),
    "wrap_time_sec": ("CallEndDt", "WrapEndDt"),
}

# Columns of a treated call, in output order.
TREATED_COLUMNS: tuple[str, ...] = (
    ("chave_unica",)
    + EXPORT_FIELDS
    + tuple(DURATIONS)
    + ("atendida", "sla_15s", "sla_30s", "hora", "data")
)

TREATED_SCHEMA = (
    "chave_unica string, CallStartDt timestamp_ntz, SeqNum bigint, CallId bigint, "
    "DetectionDt timestamp_ntz, AnswerDt timestamp_ntz, WrapEndDt timestamp_ntz, "
    "CallInsertDt timestamp_ntz, CallEndDt timestamp_ntz, TimePhoneStartingRinging timestamp_ntz, "
    "DialedNum string, Disp_c string, Disposition_Desc string, ResourceGroupDesc string, "
    "ring_time_sec double, talk_time_sec double, call_duration_sec double, wrap_time_sec double, "
    "atendida int, sla_15s int, sla_30s int, hora int, data date"
)

GROUP_DEFAULT = "SEM_GRUPO"
DISPOSITION_DEFAULT = "SEM_DISPOSITION"
CALLID_PLACEHOLDER = "SEM_CALLID"
SEQNUM_PLACEHOLDER = "SEM_SEQNUM"

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("raw", BinaryType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

RAW_CDR_SCHEMA = StructType(
    [StructField(c, StringType()) for c in EXPORT_FIELDS] + [StructField("src_file", StringType())]
)
