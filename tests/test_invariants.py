"""Laws every result must satisfy, whatever the data and its partitioning."""

import pytest
from pyspark.sql import functions as F

from callframe.operators import cleaning, kpis
from callframe.operators import kpi_view as view_ops
from callframe.plans import calls, exports
from callframe.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import tables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return tables(request.param)


def test_counts_are_ordered_and_add_up(spark, folder):
    n = calls.treated_calls(spark, folder).count()
    for query in (calls.kpis_by_hour, calls.kpis_by_group):
        rows = query(spark, folder).collect()
        assert sum(r.total_chamadas for r in rows) == n
        for r in rows:
            assert r.sla_15 <= r.sla_30 <= r.atendidas <= r.total_chamadas
    view = calls.kpi_view_from_raw(spark, folder).collect()
    assert sum(r.total_chamadas for r in view) == n
    for r in view:
        assert r.sla_15_total <= r.sla_30_total <= r.atendidas <= r.total_chamadas
    assert sum(r.total_chamadas for r in calls.disposition_share(spark, folder).collect()) == n
    by_hour = {r.hora: r.total_chamadas for r in calls.kpis_by_hour(spark, folder).collect()}
    cells = {}
    for r in calls.kpis_by_hour_group(spark, folder).collect():
        cells[r.hora] = cells.get(r.hora, 0) + r.total_chamadas
    assert cells == by_hour


def test_results_do_not_depend_on_partitioning(spark, folder):
    raw = read_table(spark, folder, "cdr_raw")
    shuffled = raw.repartition(7, F.rand(seed=3))
    for op in (
        lambda c: view_ops.kpi_view(view_ops.base_from_treated(c)),
        kpis.overall_kpis,
        kpis.disposition_by_hour,
    ):
        expected = op(cleaning.treat_calls(raw))
        got = op(cleaning.treat_calls(shuffled))
        assert_same_rows(got, expected.columns, expected.collect())


def test_audit_valid_rows_sum_to_treated_rows(spark, folder):
    audit = exports.file_audit(spark, folder)
    valid = audit.agg(F.sum("valid_rows")).first()[0]
    records = exports.read_cdr_exports(spark, folder)
    assert valid == cleaning.treat_calls(records).count()
    for r in audit.collect():
        assert r.valid_rows <= r.records <= r.lines
