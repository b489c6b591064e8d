"""Sampling, profiling, the sketch estimate and the whole treatment job."""

import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callframe.functions import CLEANING_NULL_TOKENS
from callframe.operators import cleaning, profiling
from callframe.operators.pieces import in_pieces
from callframe.plans import calls, exports, treatment
from callframe.schema import EXPORT_FIELDS
from callframe.sources.tables import read_table
from tests.conftest import tables


def test_sample_is_exact_contained_and_stable(spark):
    folder = tables("sf0.01")
    raw = read_table(spark, folder, "cdr_raw")
    sample = calls.sample_calls(spark, folder)
    rows = [tuple(r) for r in sample.collect()]
    assert len(rows) == 10_000
    population = Counter(tuple(r) for r in raw.collect())
    assert not Counter(rows) - population
    again = profiling.sample_rows(
        raw.repartition(7).filter(~F.col("CallStartDt").isin(list(CLEANING_NULL_TOKENS)))
    )
    assert Counter(tuple(r) for r in again.collect()) == Counter(rows)


def test_sample_smaller_than_n_returns_everything(spark):
    df = spark.range(50).select(F.col("id").cast("string").alias("v"))
    assert profiling.sample_rows(df, n=100).count() == 50
    assert profiling.sample_rows(df, n=10).count() == 10


def test_column_profile_against_pandas(spark):
    folder = tables("odd")
    got = {r.coluna: r for r in calls.column_profile(spark, folder).collect()}
    pdf = pd.read_parquet(f"{folder}/cdr_raw.parquet")[list(EXPORT_FIELDS)]
    pdf = pdf.mask(pdf.isin(list(CLEANING_NULL_TOKENS)))
    pdf = pdf[pdf["CallStartDt"].notna()]
    n = len(pdf)
    assert list(got) == list(EXPORT_FIELDS)
    for c in EXPORT_FIELDS:
        r = got[c]
        assert r.valores_unicos == pdf[c].nunique(dropna=True)
        assert r.valores_nulos == pdf[c].isna().sum()
        assert r.valores_preenchidos == n - r.valores_nulos
        assert r.perc_preenchimento == pytest.approx(round((n - r.valores_nulos) / n * 100, 2))
        for example in r.exemplos.split(" | ") if r.exemplos else []:
            assert any(str(v)[:30] == example for v in pdf[c].dropna().unique())
    assert got["CallStartDt"].tipo_detectado == "datetime"
    assert got["DialedNum"].tipo_detectado == "numeric"
    assert got["ResourceGroupDesc"].tipo_detectado == "string"


def test_sample_profile_close_to_full_profile(spark):
    folder = tables("sf0.1")
    full = {r.coluna: r for r in calls.column_profile(spark, folder).collect()}
    part = {r.coluna: r for r in calls.sample_column_profile(spark, folder).collect()}
    for c in EXPORT_FIELDS:
        assert part[c].valores_nulos + part[c].valores_preenchidos == 10_000
        assert abs(part[c].perc_preenchimento - full[c].perc_preenchimento) <= 2.5
        assert part[c].valores_unicos <= full[c].valores_unicos


def test_approx_distinct_within_two_percent(spark):
    folder = tables("sf0.1")
    exact = calls.key_uniqueness(spark, folder).first()
    approx = calls.approx_distinct_call_keys(spark, folder).first()
    assert approx.total_rows == exact.total_rows
    assert abs(approx.approx_distinct_keys - exact.distinct_keys) <= 0.02 * exact.distinct_keys
    assert approx.approx_distinct_keys <= approx.total_rows


def test_treatment_job_outputs(spark, scratch):
    folder = tables("odd")
    lines = read_table(spark, folder, "export_lines")
    paths = treatment.run_treatment(spark, lines, scratch)
    treated = spark.read.parquet(paths["treated"])
    expected = treatment.treated_from_lines(lines).drop("file_name")
    assert treated.count() == expected.count()
    audit = spark.read.parquet(paths["file_audit"])
    assert audit.agg(F.sum("valid_rows")).first()[0] == treated.count()
    csv_rows = spark.read.option("header", True).csv(paths["treated_csv"])
    assert csv_rows.columns == treated.columns and csv_rows.count() == treated.count()
    quarantined = spark.read.parquet(paths["quarantine"])
    assert quarantined.count() == exports.bad_line_quarantine(spark, folder).count() > 0
    reports = sorted(os.listdir(paths["reports"]))
    assert reports == sorted(treatment.REPORT_TABLES)
    hours = pq.read_table(f"{paths['reports']}/anomalias_hora").to_pandas()
    assert hours["total_chamadas"].sum() == treated.count()


def test_publish_report_manifest(spark):
    manifest = calls.publish_treatment_report(spark, tables("sf0.001")).orderBy("ordem").collect()
    assert [r.tabela for r in manifest] == list(treatment.REPORT_TABLES)
    assert all(r.linhas > 0 for r in manifest)


def test_report_profiles_rows_in_bounded_pieces(spark, monkeypatch):
    raw = read_table(spark, tables("sf0.001"), "cdr_raw")
    profile = lambda: treatment.report_tables(cleaning.treat_calls(raw), raw)["tipagem_de_colunas"]
    whole = profile().collect()
    monkeypatch.setattr(profiling, "in_pieces", lambda rows: in_pieces(rows, rows=100))
    dealt = profile()
    assert "RepartitionByExpression" in dealt._jdf.queryExecution().optimizedPlan().toString()
    assert dealt.collect() == whole


def test_values_are_counted_in_small_parts(spark, monkeypatch):
    # Made-up calls: one column has as many values as rows, one a single value, one none.
    rows = spark.range(0, 20_000, 1, 1).select(
        F.col("id").cast("string").alias("number"), F.lit("x").alias("code"), F.lit(None).cast("string").alias("empty")
    )
    monkeypatch.setattr(profiling, "in_pieces", lambda rows: in_pieces(rows, rows=5000))
    counted = profiling._value_counts(rows)
    # Values are dealt once; without that, the session's few shuffle partitions would hold them all.
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    sizes = [r["count"] for r in counted.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_002 and max(sizes) < 200
    found = {(r.coluna, r.v): r.n for r in counted.where("coluna <> 'number' OR v = '7'").collect()}
    assert found == {("number", "7"): 1, ("code", "x"): 20_000, ("empty", None): 20_000}


def test_quarantine_is_written(spark):
    got = exports.bad_line_quarantine(spark, tables("odd"))
    assert set(r.reason for r in got.collect()) <= {"INVALID_UTF8", "TOO_MANY_FIELDS"}


def test_report_as_csv(spark, scratch):
    calls_df = calls.treated_calls(spark, tables("sf0.001"))
    raw = read_table(spark, tables("sf0.001"), "cdr_raw")
    manifest = treatment.publish_report(spark, treatment.report_tables(calls_df, raw), scratch, fmt="csv")
    rows = {r.tabela: r.linhas for r in manifest.collect()}
    assert rows["qualidade_de_dados"] == 5 and rows["resumo_executivo"] in (3, 4)


def test_profile_lists_every_column_of_an_empty_input(spark):
    rows = profiling.column_profile(spark.createDataFrame([], "a string, b string"), ["a", "b"]).collect()
    assert [(r.coluna, r.tipo_detectado, r.valores_unicos, r.valores_nulos) for r in rows] == [("a", "string", 0, 0), ("b", "string", 0, 0)]


def test_many_rows_are_dealt_into_bounded_pieces(spark):
    # Made-up calls in one partition, as a part of a well-compressed file gives them.
    rows = spark.range(0, 2000, 1, 1).select(F.col("id").cast("string").alias("number"), F.lit(None).cast("string").alias("empty"))
    dealt = in_pieces(rows, rows=200)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 300
    assert Counter(dealt.collect()) == Counter(rows.collect())
    assert in_pieces(rows, rows=2000) is rows
