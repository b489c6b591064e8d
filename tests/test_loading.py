"""The load job: typed load, all-text fallback and the KPI view over the loaded table."""

import pytest
from pyspark.sql import functions as F

from callframe.operators import kpi_view as view_ops
from callframe.operators import loading
from callframe.plans import loader
from callframe.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import tables


def test_typed_load_and_view(spark, scratch):
    folder = tables("sf0.001")
    source = read_table(spark, folder, "treated_export")
    audit = loader.load_bronze(spark, source, "bronze_test.calls", scratch, view="vw_test_kpis").first()
    assert (audit.load_mode, audit.status) == ("typed", "ok")
    assert audit.source_rows == audit.loaded_rows == source.count()
    stored = spark.table("bronze_test.calls")
    assert stored.columns[:3] == ["CHAVE_UNICA", "CALLSTARTDT", "SEQNUM"]
    assert dict(stored.dtypes)["CALLSTARTDT"] == "timestamp_ntz"
    expected = loader.kpi_view(spark, folder)
    assert_same_rows(spark.table("vw_test_kpis"), expected.columns, expected.collect())
    # Replacing the table again gives the same table.
    loader.load_bronze(spark, source, "bronze_test.calls", scratch, view="vw_test_kpis")
    assert spark.table("bronze_test.calls").count() == source.count()


def test_fallback_to_text_when_int64_column_holds_fractions(spark, scratch):
    folder = tables("odd")
    source = read_table(spark, folder, "treated_export")
    types = loading.infer_types(view_ops.loader_nulls(source))
    forced = [(p, n, "INT64" if n == "TALK_TIME_SEC" else k) for p, n, k in types]
    audit = loader.load_bronze(spark, source, "bronze_test.text_calls", scratch, view="vw_text", types=forced).first()
    assert audit.load_mode == "text"
    stored = spark.table("bronze_test.text_calls")
    assert set(t for _, t in stored.dtypes) == {"string"}
    expected = loader.kpi_view_text_fallback(spark, folder)
    assert_same_rows(spark.table("vw_text"), expected.columns, expected.collect())


def test_text_fallback_equals_view_when_nothing_needs_sanitizing(spark):
    folder = tables("sf0.001")
    plain = loader.kpi_view(spark, folder)
    fallback = loader.kpi_view_text_fallback(spark, folder)
    needs = read_table(spark, folder, "treated_export").filter(
        F.col("ResourceGroupDesc").rlike('["\\r\\n\\p{C}]') | F.col("Disposition_Desc").rlike('["\\r\\n\\p{C}]')
    )
    if needs.count() == 0:
        assert_same_rows(fallback, plain.columns, plain.collect())


@pytest.mark.parametrize("by", [["hora"], ["ResourceGroupDesc"], ["data"], ["data", "hora"]])
def test_rollup_equals_direct_aggregation(spark, by):
    folder = tables("sf0.01")
    rolled = view_ops.kpi_rollup(loader.kpi_view(spark, folder), by)
    direct = view_ops.kpi_view(loader.kpi_base(spark, folder), by).select(*rolled.columns)
    assert_same_rows(rolled, direct.columns, direct.collect())


def test_given_types_fall_back_when_values_break_int64(spark, scratch):
    # Made-up loader input: whole numbers and one fractional one.
    rows = [(f"{i:03d}", str(i)) for i in range(20)] + [("999", "7.5")]
    source = spark.createDataFrame(rows, "chave_unica string, talk_time_sec string")
    types = [(1, "CHAVE_UNICA", "STRING"), (2, "TALK_TIME_SEC", "INT64")]
    audit = loader.load_bronze(spark, source, "bronze_test.given_types", scratch, view="vw_given", types=types).first()
    assert audit.load_mode == "text" and audit.status == "ok"
    log = spark.read.parquet(f"{scratch}/_load_audit").filter("table_name = 'bronze_test.given_types'").first()
    assert "INT64" in log.error


def test_reload_moves_the_table_or_keeps_it(spark, scratch):
    for name, frame in (("a", spark.range(3)), ("b", spark.range(5)), ("c", spark.range(2).selectExpr("id AS other"))):
        frame.write.parquet(f"{scratch}/{name}")
        loader.point_table(spark, "moved_table", f"{scratch}/{name}")
        assert spark.table("moved_table").count() == frame.count()
    with pytest.raises(Exception):
        loader.point_table(spark, "moved_table", f"{scratch}/missing")
    assert spark.table("moved_table").columns == ["other"]


def test_append_table_skips_empty(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS append_test LOCATION '{scratch}/append_test.db'")
    df = spark.createDataFrame([(1,)], "x int")
    assert loading.append_table(df, "append_test.t")
    assert not loading.append_table(df.limit(0), "append_test.t")
    assert loading.append_table(df, "append_test.t")
    assert spark.table("append_test.t").count() == 2


def test_safe_csv_round_trip(spark, scratch):
    from callframe.sources import delimited

    # Made-up label with a quote, a line break and a zero-width space.
    df = spark.createDataFrame([("a", 'X "q"\nY\u200b'), ("b", None)], "k string, v string")
    path = f"{scratch}/safe"
    delimited.write_safe_csv(df, path)
    back = {r.k: r.v for r in delimited.read_table_csv(spark, path).collect()}
    assert back == {"a": "X 'q' Y", "b": None}


def test_view_over_upper_case_table_in_case_sensitive_session(spark, scratch):
    folder = tables("sf0.001")
    source = read_table(spark, folder, "treated_export")
    loader.load_bronze(spark, source, "bronze_test.cs_calls", scratch, view="vw_cs")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        got = view_ops.kpi_view(view_ops.kpi_base(spark.table("bronze_test.cs_calls")))
        expected = loader.kpi_view(spark, folder)
        assert_same_rows(got, expected.columns, expected.collect())
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_failed_load_keeps_previous_table(spark, scratch):
    folder = tables("sf0.001")
    source = read_table(spark, folder, "treated_export")
    loader.load_bronze(spark, source, "bronze_test.kept", scratch, view="vw_kept")
    before = spark.table("bronze_test.kept").count()
    types = loading.infer_types(view_ops.loader_nulls(source)) + [(24, "BOOM", "STRING")]
    broken = source.withColumn("boom", F.when(F.col("chave_unica").isNotNull(), F.raise_error(F.lit("disk full"))))
    with pytest.raises(Exception):
        loader.load_bronze(spark, broken, "bronze_test.kept", scratch, view="vw_kept", types=types)
    assert spark.table("bronze_test.kept").count() == before


def test_persistent_view_equals_session_view(spark, scratch):
    folder = tables("odd")
    source = read_table(spark, folder, "treated_export")
    loader.load_bronze(spark, source, "bronze_test.pv_calls", scratch, view="vw_pv_session")
    persisted = view_ops.create_kpi_view(spark, "bronze_test.pv_calls", "bronze_test.vw_pv", persistent=True)
    session = spark.table("vw_pv_session")
    assert persisted.columns == session.columns
    assert_same_rows(persisted, session.columns, session.collect())
    text = loading.text_load_frame(view_ops.loader_nulls(source))
    text.write.mode("overwrite").saveAsTable("bronze_test.pv_text")
    persisted_text = view_ops.create_kpi_view(spark, "bronze_test.pv_text", "bronze_test.vw_pv_text", persistent=True)
    expected = loader.kpi_view_text_fallback(spark, folder)
    assert_same_rows(persisted_text, expected.columns, expected.collect())
