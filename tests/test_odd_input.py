"""Input that is rare in practice: stray quotes, trailing line breaks, percent ties, part files."""

from pyspark.sql import functions as F

from callframe.functions.parsing import parse_strict_timestamp
from callframe.operators.kpis import share_percent
from callframe.plans.calls import kpi_view_from_raw
from callframe.plans.streams import kpi_view_stream
from callframe.sources.export_lines import decode_lines
from tests.conftest import tables


def test_stray_and_many_quotes_stay_in_their_field(spark):
    # Made-up export lines: an unpaired quote, a quoted separator and a very long quoted field.
    lines = ['a;b;SAY "HI;FLOW', 'a;"x;y";z', 'a;"' + '""' * 50_000 + '";z']
    rows = spark.createDataFrame([("f", i + 2, x.encode()) for i, x in enumerate(lines)], "file_name string, line_no int, raw binary")
    got = {r["line_no"]: r for r in decode_lines(rows).collect()}
    assert [got[i]["n_fields"] for i in (2, 3, 4)] == [4, 3, 3]
    assert got[2]["CallId"] == 'SAY "HI' and got[3]["SeqNum"] == "x;y" and got[4]["SeqNum"] == '"' * 50_000


def test_trailing_line_break_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2025-08-01 10:00:00\n",), ("2025-08-01 10:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_strict_timestamp("t")).collect()] == [True, False]


def test_percent_ties_round_half_even(spark):
    assert spark.range(1).select(share_percent(F.lit(23), F.lit(160))).first()[0] == 14.38


def test_stream_reads_a_table_of_part_files(spark, scratch):
    raw = spark.read.parquet(f"{tables('sf0.001')}/cdr_raw.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/cdr_raw.parquet")
    streamed, direct = kpi_view_stream(spark, scratch), kpi_view_from_raw(spark, scratch)
    assert streamed.count() == direct.count() > 0
