"""Live KPI tables over a stream of raw call attempts.

Rows are treated as they arrive (stateless projections) and aggregated with Structured
Streaming state keyed by date, hour and labels. There is deliberately no watermark: a late
row, however late, still counts in the date and hour of its own start, so no row is ever
dropped for lateness. State is bounded by the number of (date, hour, label) cells, not by
the number of calls, and is kept in RocksDB unless the session chose another store. Each
trigger publishes the complete current result, optionally as a new version behind a
catalog table; the checkpoint makes a restart resume without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callframe.functions import ratio
from callframe.operators import cleaning
from callframe.operators import kpi_view as view_ops
from callframe.schema import RAW_CDR_SCHEMA

ALERT_MIN_CALLS = 30
ALERT_SLA_15 = 0.80

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
HEAP_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming aggregation state in RocksDB (off-heap, spilled to local disk and
    checkpointed incrementally) unless the session already chose a state store other than
    the default in-heap one. Applies to queries started afterwards with a new checkpoint."""
    if spark.conf.get(STATE_STORE_KEY, HEAP_STATE_STORE) == HEAP_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def raw_call_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw call attempts from Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(RAW_CDR_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def live_kpi_view(raw: DataFrame) -> DataFrame:
    """The KPI view over a stream (or a table) of raw call attempts."""
    return view_ops.kpi_view(view_ops.base_from_treated(cleaning.treat_calls(raw)))


def sla_alerts(raw: DataFrame, min_calls: int = ALERT_MIN_CALLS, target: float = ALERT_SLA_15) -> DataFrame:
    """(date, hour, group) cells with at least ``min_calls`` calls, some answered, and a
    15-second service level below ``target``."""
    calls = cleaning.treat_calls(raw).filter(F.col("data").isNotNull())
    cells = calls.groupBy("data", "hora", "ResourceGroupDesc").agg(
        F.count(F.lit(1)).alias("total_chamadas"),
        F.sum("atendida").alias("atendidas"),
        F.sum("sla_15s").alias("sla_15_total"),
    )
    rate = ratio(F.col("sla_15_total"), F.col("atendidas"))
    return (
        cells.filter((F.col("total_chamadas") >= min_calls) & (F.col("atendidas") > 0))
        .withColumn("sla_15_rate", rate)
        .filter(F.col("sla_15_rate") < F.lit(target))
    )


def start_complete_table(
    result: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    table: str | None = None,
    keep_versions: bool = False,
) -> StreamingQuery:
    """Run a streaming aggregate and publish its full result at each trigger.

    With ``table``, each trigger writes its result to ``out_path/batch-<n>`` (a replayed
    batch rewrites only its own folder) and then points catalog table ``table`` at it, so
    readers of the table always see one complete result. With ``keep_versions`` the versions
    are written without a table; :func:`latest_version` reads the newest. Otherwise
    ``out_path`` itself is rewritten. The state store is RocksDB unless the session picked another one (see
    :func:`prefer_rocksdb_state`).
    """
    prefer_rocksdb_state(result.sparkSession)

    def publish(df: DataFrame, batch_id: int) -> None:
        if table is None and not keep_versions:
            df.write.mode("overwrite").parquet(out_path)
            return
        path = f"{out_path}/batch-{batch_id:012d}"
        df.write.mode("overwrite").parquet(path)
        spark = df.sparkSession
        if table is None:
            spark.range(1).select(F.lit(batch_id).cast("long").alias("version"), F.lit(path).alias("path")).write.mode(
                "append"
            ).parquet(f"{out_path}/published")
        elif spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            spark.catalog.createTable(table, path=path, source="parquet")

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_version(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest complete result that a stream with ``keep_versions`` published."""
    newest = spark.read.parquet(f"{out_path}/published").agg(F.max_by("path", "version")).first()[0]
    return spark.read.parquet(newest)
