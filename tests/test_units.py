"""Small hand-checked cases for scoring, severities, inference and cleaning helpers."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callframe.functions import parse_strict_timestamp, sanitize_text
from callframe.operators import anomalies, loading, quality
from callframe.operators.kpi_view import kpi_base, loader_nulls


def scores(spark, values):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], "i int, v double")
    out = df.select("i", anomalies.zscore(F.col("v"), Window.partitionBy()).alias("z")).orderBy("i")
    return [r.z for r in out.collect()]


def test_zscore_population(spark):
    assert scores(spark, [2, 4, 4, 4, 5, 5, 7, 9]) == pytest.approx([-1.5, -0.5, -0.5, -0.5, 0, 0, 1, 2])


def test_zscore_flat_and_null(spark):
    assert scores(spark, [5, 5, None]) == [0, 0, 0]
    z = scores(spark, [1, 3, None])
    assert z[:2] == pytest.approx([-1, 1]) and z[2] is None


def calls_with_volumes(spark, volumes, key):
    rows = []
    for k, n in enumerate(volumes):
        rows += [(k if key == "hora" else 8, f"G{k}" if key == "group" else "G", 1, 0, 0, 1.0, 1.0)] * n
    return spark.createDataFrame(
        rows, "hora int, ResourceGroupDesc string, atendida int, sla_15s int, sla_30s int, ring_time_sec double, talk_time_sec double"
    )


def test_volume_flags_hours_need_eight_points_groups_do_not(spark):
    volumes = [10, 10, 10, 10, 10, 10, 100]
    hours = anomalies.anomalies_by_hour(calls_with_volumes(spark, volumes, "hora"))
    assert not any(r.flag_anomalia for r in hours.collect())
    groups = anomalies.anomalies_by_group(calls_with_volumes(spark, volumes, "group")).collect()
    flagged = {r.ResourceGroupDesc for r in groups if r.anomalia_volume}
    assert flagged == {"G6"}
    assert [r.motivo_anomalia for r in groups if r.ResourceGroupDesc == "G6"] == ["VOLUME_FORA_PADRAO;"]


def test_reason_text_with_both_flags(spark):
    df = spark.range(1).select(anomalies.anomaly_reasons(F.lit(True), F.lit(True)).alias("m"))
    assert df.first().m == "VOLUME_FORA_PADRAO; TAXA_ATENDIMENTO_BAIXA;"


def test_hour_group_cells_below_thirty_calls_are_dropped(spark):
    rows = [(8, "A", 1, 0, 0, None, None)] * 29 + [(9, "A", 1, 0, 0, None, None)] * 30
    calls = spark.createDataFrame(
        rows, "hora int, ResourceGroupDesc string, atendida int, sla_15s int, sla_30s int, ring_time_sec double, talk_time_sec double"
    )
    kept = anomalies.anomalies_by_hour_group(calls).collect()
    assert [(r.hora, r.total_chamadas) for r in kept] == [(9, 30)]


def quality_rows(spark, n_rows, n_dups):
    keys = [f"{i}_1" for i in range(n_rows - n_dups)] + ["0_1"] * n_dups
    rows = [(k, 1, None, 1.0) for k in keys]
    calls = spark.createDataFrame(rows, "chave_unica string, CallId bigint, CallStartDt timestamp_ntz, wrap_time_sec double")
    return {r.metrica: r for r in quality.quality_report(calls).collect()}


@pytest.mark.parametrize("dups,severity", [(0, "OK"), (1, "ALERTA"), (2, "CRÍTICO")])
def test_duplicate_severity(spark, dups, severity):
    rep = quality_rows(spark, 100, dups)
    assert rep["duplicatas_chave_unica"].severidade == severity
    assert rep["duplicatas_chave_unica"].valor == dups
    assert rep["total_registros"].percentual is None
    assert rep["callstartdt_nulo"].severidade == "CRÍTICO"
    assert rep["wrap_time_nulo"].severidade == "ALERTA"


def summary(spark, answered, sla15, total=100):
    rows = [(1 if i < answered else 0, 1 if i < sla15 else 0, 2.0) for i in range(total)]
    calls = spark.createDataFrame(rows, "atendida int, sla_15s int, wrap_time_sec double")
    return {r["Métrica"]: r for r in quality.executive_summary(calls).collect()}


def test_summary_boundaries(spark):
    s = summary(spark, answered=20, sla15=16)
    assert s["Chamadas atendidas"].Status == "⚠" and s["Chamadas atendidas"].Percentual == "20.0%"
    assert s["SLA 15s (das atendidas)"].Status == "✓" and s["SLA 15s (das atendidas)"].Percentual == "80.0%"
    assert len(summary(spark, answered=0, sla15=0)) == 3


def infer(spark, name, values):
    df = spark.createDataFrame([(v,) for v in values], f"`{name}` string")
    return loading.infer_types(loader_nulls(df))[0][2]


def test_type_inference_rules(spark):
    assert infer(spark, "n", ["1", "2.0"]) == "INT64"
    assert infer(spark, "n", ["1", "2.5"]) == "FLOAT64"
    assert infer(spark, "n", ["9223372036854775808"]) == "STRING"
    assert infer(spark, "n", ["9223372036854775807"]) == "INT64"
    assert infer(spark, "cpf cliente", ["123"]) == "STRING"
    assert infer(spark, "n", [None, "nan"]) == "STRING"
    assert infer(spark, "n", ["2025-07-29"]) == "DATETIME"
    assert infer(spark, "n", ["2025-07-29 10:00:00.5", "2025-07-30"]) == "DATETIME"
    assert infer(spark, "n", ["2025-02-30"]) == "STRING"


def test_column_name_normalisation():
    assert loading.normalize_column_name("Ring time (s)") == "RING_TIME_S"
    assert loading.normalize_column_name("_média_") == "MÉDIA"
    with pytest.raises(ValueError, match="A_B"):
        loading.normalized_names(["a b", "a-b"])


def test_loader_null_words(spark):
    df = spark.createDataFrame([("none",), ("NAT",), ("Nat",)], "v string")
    assert [r.v for r in loader_nulls(df).collect()] == [None, None, "Nat"]


def test_sanitize_text(spark):
    # Made-up value with a quote, CR, LF and a zero-width space.
    df = spark.createDataFrame([('"a"\r\nb\u200b ',), (None,), ("x\ty",)], "v string")
    out = [r.s for r in df.select(sanitize_text(F.col("v")).alias("s")).collect()]
    assert out == ["'a'  b", None, "x\ty"]
    again = spark.createDataFrame([(o,) for o in out], "v string").select(sanitize_text(F.col("v")).alias("s"))
    assert [r.s for r in again.collect()] == out


def test_view_base_ring_rules(spark):
    rows = [("2025-07-29 08:00:00", "1", "abc"), ("2025-07-29 08:00:00", "1", "-1"), ("2025-07-29 08:00:00", "1", "15")]
    df = spark.createDataFrame(rows, "CallStartDt string, atendida string, ring_time_sec string")
    df = df.withColumns(
        {
            "talk_time_sec": F.lit("1"),
            "call_duration_sec": F.lit("1"),
            "ResourceGroupDesc": F.lit("G"),
            "Disposition_Desc": F.lit("D"),
        }
    )
    got = [(r.ring_time_sec_f, r.sla_15_ok) for r in kpi_base(df).collect()]
    assert got == [(None, 0), (None, 0), (15.0, 1)]


def test_detect_kind_boundaries(spark):
    from callframe.operators.profiling import detect_kind

    # 10 values each: 8 dates (not more than 80%), 9 dates, 10 numbers, none.
    rows = [(10, 0, 8), (10, 0, 9), (10, 10, 0), (0, 0, 0)]
    df = spark.createDataFrame(rows, "filled long, numeric long, dates long")
    kinds = [r.k for r in df.select(detect_kind(F.col("filled"), F.col("numeric"), F.col("dates")).alias("k")).collect()]
    assert kinds == ["string", "datetime", "numeric", "string"]


def test_zscore_by_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 5.0)], "g string, v double")
    got = {(r.g, r.v): r.z for r in df.select("g", "v", anomalies.zscore_by(F.col("v"), "g").alias("z")).collect()}
    assert got == {("a", 1.0): -1.0, ("a", 3.0): 1.0, ("b", 5.0): 0.0}


def test_union_batches_and_empty_rows(spark):
    from callframe.operators import cleaning

    a = spark.createDataFrame([("1", None)], "x string, y string")
    b = spark.createDataFrame([(None, None), ("1", None)], "x string, y string")
    both = cleaning.union_batches([a, b])
    assert both.count() == 3
    assert cleaning.drop_empty_rows(both, ["x", "y"]).count() == 2


def test_date_detection_is_optional(spark):
    df = loader_nulls(spark.createDataFrame([("2025-07-29",), ("2025-07-30 00:00:00",)], "d string"))
    assert loading.infer_types(df)[0][2] == "DATETIME"
    assert loading.infer_types(df, detect_dates=True)[0][2] == "DATE"
    later = loader_nulls(spark.createDataFrame([("2025-07-29",), ("2025-07-30 00:00:01",)], "d string"))
    assert loading.infer_types(later, detect_dates=True)[0][2] == "DATETIME"
    typed = loading.apply_types(df, loading.infer_types(df, detect_dates=True))
    assert dict(typed.dtypes)["D"] == "date" and typed.schema == loading.build_schema(
        loading.infer_types(df, detect_dates=True)
    )


def test_further_timestamp_formats(spark):
    df = spark.createDataFrame([("2025-08-01 10:00:00",), ("02/08/2025",), ("31/02/2025",), ("x",)], "t string")
    got = [r[0] and r[0].isoformat() for r in df.select(parse_strict_timestamp("t", formats=["dd/MM/yyyy"])).collect()]
    assert got == ["2025-08-01T10:00:00", "2025-08-02T00:00:00", None, None]
