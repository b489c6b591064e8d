"""Files to view: the treatment job's delimited export, loaded, gives the direct KPI view."""

from callframe.operators import kpi_view as view_ops
from callframe.plans import loader, treatment
from callframe.sources import delimited
from callframe.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import tables


def test_export_load_view_equals_direct_view(spark, scratch):
    lines = read_table(spark, tables("odd"), "export_lines")
    paths = treatment.run_treatment(spark, lines, f"{scratch}/run")
    treated = spark.read.parquet(paths["treated"])
    direct = view_ops.kpi_view(view_ops.base_from_treated(treated))

    source = delimited.read_table_csv(spark, paths["treated_csv"])
    audit = loader.load_bronze(spark, source, "e2e.calls", f"{scratch}/bronze", view="vw_e2e").first()
    assert (audit.load_mode, audit.status, audit.loaded_rows) == ("typed", "ok", treated.count())
    assert_same_rows(spark.table("vw_e2e"), direct.columns, direct.collect())
