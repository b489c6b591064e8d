"""Plan shape: no Python UDFs anywhere, windows only over aggregates, pruned scans."""

import pytest

from callframe.plans import calls, exports, loader
from tests.conftest import tables

QUERIES = {
    name: getattr(module, name)
    for module, names in [
        (calls, [
            "treated_calls", "kpi_view_from_raw", "kpis_by_hour", "kpis_by_group", "kpis_by_hour_group",
            "disposition_share", "disposition_by_hour", "overall_kpis", "key_uniqueness",
            "approx_distinct_call_keys", "timestamp_parse_counts", "time_inconsistencies",
            "redial_summary", "duplicate_call_keys", "anomalies_by_hour", "anomalies_by_group",
            "anomalies_by_hour_group", "anomaly_counts", "quality_report", "quality_alerts",
            "column_profile", "executive_summary",
        ]),
        (exports, ["read_cdr_exports", "file_audit"]),
        (loader, ["kpi_base", "kpi_view", "kpi_rollup_by_hour", "kpi_rollup_filtered", "kpi_view_text_fallback"]),
    ]
    for name in names
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, name):
    plan = physical_plan(QUERIES[name](spark, tables("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = "\n".join(lines[i + 1:])
            scan_at = below.find("FileScan")
            agg_at = min((below.find(a) for a in ("HashAggregate", "SortAggregate") if a in below), default=-1)
            assert 0 <= agg_at < scan_at, f"window over call rows in {name}:\n{plan}"


def test_flagship_scan_is_pruned_and_filtered(spark):
    plan = physical_plan(calls.kpi_view_from_raw(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(CallStartDt)" in plan
    assert "SeqNum" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_anomaly_counts_match_flag_tables(spark):
    folder = tables("sf0.01")
    counts = calls.anomaly_counts(spark, folder).first()
    hours = calls.anomalies_by_hour(spark, folder).filter("flag_anomalia").count()
    groups = calls.anomalies_by_group(spark, folder).filter("flag_anomalia").count()
    assert (counts.horas_com_anomalia, counts.grupos_com_anomalia) == (hours, groups)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_every_shuffle_moves_aggregated_rows(spark, name):
    """Call rows are never shuffled raw: each hash exchange sits on an aggregate, so a hot
    key (a third of all rows) reaches its reducer already combined per map task."""
    plan = physical_plan(QUERIES[name](spark, tables("sf0.001"))).splitlines()
    for i, line in enumerate(plan):
        if "Exchange hashpartitioning" in line or "Exchange SinglePartition" in line:
            below = (p for p in plan[i + 1:] if p.strip())
            child = next(p for p in below if not any(k in p for k in ("Project [", "Filter ", "Sort [")))
            assert "Aggregate" in child or "Window" in child, f"{name}: raw rows shuffled\n" + "\n".join(plan)
