"""The treatment job: export files to treated calls, a delimited export and eight reports.

Layout of a run folder::

    file_audit/      per-file audit (Parquet)
    quarantine/      lines that could not be read as records, with the reason (Parquet)
    lines/           export lines split into fields (Parquet, staged once)
    treated/         treated calls (Parquet)
    treated_csv/     treated calls as comma-separated text with a header (the loader's input)
    reports/<name>/  the eight report tables (Parquet, one file each)
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callframe.operators import anomalies, cleaning, kpis, profiling, quality
from callframe.schema import EXPORT_FIELDS
from callframe.sources import delimited
from callframe.sources import export_lines as lines_src

# Report tables in publication order.
REPORT_TABLES: tuple[str, ...] = (
    "resumo_executivo",
    "qualidade_de_dados",
    "tipagem_de_colunas",
    "anomalias_hora",
    "anomalias_grupo",
    "anomalias_hora_grupo",
    "disposition_geral",
    "disposition_hora",
)


def raw_profile_rows(raw: DataFrame) -> DataFrame:
    """Raw attempts as the profile sees them: null cells NULL, rows without a start dropped."""
    return raw.select(*EXPORT_FIELDS).transform(cleaning.require_start).transform(cleaning.normalize_nulls)


def order_report(name: str, df: DataFrame) -> DataFrame:
    """Sort a report table for reading; NULL hours last, label as tie-breaker."""
    if name == "anomalias_hora":
        return df.orderBy(F.asc_nulls_last("hora"))
    if name == "anomalias_grupo":
        return df.orderBy(F.desc("total_chamadas"), F.asc("ResourceGroupDesc"))
    if name == "anomalias_hora_grupo":
        return df.orderBy(F.asc("ResourceGroupDesc"), F.asc_nulls_last("hora"))
    if name == "disposition_geral":
        return df.orderBy(F.desc("total_chamadas"), F.asc("Disposition_Desc"))
    if name == "disposition_hora":
        return df.orderBy(F.asc_nulls_last("hora"), F.desc("total_chamadas"), F.asc("Disposition_Desc"))
    return df


def report_tables(calls: DataFrame, raw: DataFrame) -> dict[str, DataFrame]:
    """The eight report tables of a treatment run, in publication order.

    ``calls`` are treated calls; ``raw`` the export records as text, for the column profile.
    """
    tables = {
        "resumo_executivo": quality.executive_summary(calls),
        "qualidade_de_dados": quality.quality_report(calls),
        "tipagem_de_colunas": profiling.column_profile(raw_profile_rows(raw), EXPORT_FIELDS),
        "anomalias_hora": anomalies.anomalies_by_hour(calls),
        "anomalias_grupo": anomalies.anomalies_by_group(calls),
        "anomalias_hora_grupo": anomalies.anomalies_by_hour_group(calls),
        "disposition_geral": kpis.disposition_share(calls),
        "disposition_hora": kpis.disposition_by_hour(calls),
    }
    return {name: order_report(name, tables[name]) for name in REPORT_TABLES}


# Report tables are independent Spark jobs; this many are submitted at once.
CONCURRENT_REPORT_JOBS = 4


def publish_report(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str, fmt: str = "parquet"
) -> DataFrame:
    """Write each report table to ``folder/<name>`` (one file each: they are aggregates) as
    Parquet or, with ``fmt="csv"``, as comma-separated text with a header; return a
    manifest: order, table name, rows and location.

    The tables do not depend on each other, so their jobs are submitted from a few threads
    and Spark runs them side by side.
    """
    paths = {name: f"{folder}/{name}" for name in tables}

    def write(name: str) -> None:
        writer = tables[name].coalesce(1).write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).option("escape", '"').csv(paths[name])
        else:
            writer.parquet(paths[name])

    def read(name: str) -> DataFrame:
        if fmt == "csv":
            return spark.read.option("header", True).option("escape", '"').csv(paths[name])
        return spark.read.parquet(paths[name])

    with ThreadPoolExecutor(max_workers=CONCURRENT_REPORT_JOBS) as pool:
        list(pool.map(write, tables))
    manifest = None
    for order, name in enumerate(tables, start=1):
        entry = read(name).agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(order).alias("ordem"), F.lit(name).alias("tabela"), "linhas", F.lit(paths[name]).alias("caminho")
        )
        manifest = entry if manifest is None else manifest.unionByName(entry)
    return manifest


def run_treatment(spark: SparkSession, lines: DataFrame, folder: str) -> dict[str, str]:
    """Run the whole cleaning job over export lines into ``folder``.

    1. Split every line into fields, once, and stage the result.
    2. Audit every file; the job fails here when no file is readable. Quarantine the lines
       that cannot be records.
    3. Treat the records of readable files (lines of at most 13 fields) and write the treated calls as Parquet and as delimited text.
    4. Publish the eight report tables.

    Returns the locations of the outputs.
    """
    paths = {
        "file_audit": f"{folder}/file_audit",
        "quarantine": f"{folder}/quarantine",
        "lines": f"{folder}/lines",
        "treated": f"{folder}/treated",
        "treated_csv": f"{folder}/treated_csv",
        "reports": f"{folder}/reports",
    }
    decoded = delimited.stage_parquet(spark, lines_src.decode_lines(lines), paths["lines"])
    audit = delimited.stage_parquet(spark, lines_src.audit_of(decoded).drop("landed_at"), paths["file_audit"])
    if audit.filter(F.col("readable")).isEmpty():
        raise RuntimeError("no export file could be read: the input has no readable file")
    unreadable = audit.filter(~F.col("readable")).select("file_name")
    lines_src.bad_lines_of(decoded, unreadable).write.mode("overwrite").parquet(paths["quarantine"])
    records = lines_src.records_of(decoded, unreadable)
    calls = delimited.stage_parquet(spark, cleaning.treat_calls(records), paths["treated"])
    with ThreadPoolExecutor(max_workers=1) as pool:
        csv_done = pool.submit(delimited.write_treated_csv, calls, paths["treated_csv"])
        publish_report(spark, report_tables(calls, records), paths["reports"]).collect()
        csv_done.result()
    return paths


def treated_from_lines(lines: DataFrame) -> DataFrame:
    """Treated calls of export lines, each with the ``file_name`` of its file."""
    records = lines_src.read_cdr_exports(lines)
    return cleaning.treat_calls(records, keep=("file_name",))
