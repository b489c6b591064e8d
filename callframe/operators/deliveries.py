"""Which hourly export files a dialer delivered, judged from the file audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hours in which the dialer works, both ends included.
WORKING_HOURS = (8, 23)
# The last path part starts with cdr_<yyyymmdd>_<hh>.
_DELIVERY = r"^(?:(.*)/)?cdr_(\d{8})_(\d{2})[^/]*\z"


def deliveries(audit: DataFrame) -> DataFrame:
    """Audited files with ``folder``, ``data`` and ``hora`` from their names; others are left out."""
    part = lambda i: F.regexp_extract("file_name", _DELIVERY, i)
    return audit.withColumns(
        {"folder": part(1), "data": F.try_to_date(part(2), "yyyyMMdd"), "hora": part(3).try_cast("int")}
    ).where("data IS NOT NULL")


def expected_hours(audit: DataFrame, hours: tuple[int, int] = WORKING_HOURS) -> DataFrame:
    """Every working hour of every folder, on each date for which any folder delivered.

    ``status`` is null if the hour has an export file with a valid row. Else it is ``MISSING``
    without a file, ``UNREADABLE`` if no file of the hour is valid UTF-8 and ``EMPTY``
    otherwise. ``files`` counts the hour's files.

    The files shrink to one row per folder, date and hour first. Only the list of dates, as
    long as the calendar, reaches the driver, to lay out the expected hours.
    """
    delivered = (
        deliveries(audit)
        .groupBy("folder", "data", "hora")
        .agg(F.count("*").alias("files"), F.bool_or("readable").alias("readable"), F.sum("valid_rows").alias("valid_rows"))
    )
    dates = [r.data for r in delivered.select("data").distinct().collect()]
    days = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    expected = (
        delivered.select("folder").distinct()
        .select("folder", F.explode(days).alias("data"))
        .select("*", F.explode(F.sequence(F.lit(hours[0]), F.lit(hours[1]))).alias("hora"))
    )
    status = F.when(F.col("valid_rows") > 0, None).when(F.col("files").isNull(), "MISSING").when(~F.col("readable"), "UNREADABLE").otherwise("EMPTY")
    return (
        expected.join(delivered, ["folder", "data", "hora"], "left")
        .select("folder", "data", "hora", status.alias("status"), F.coalesce("files", F.lit(0)).alias("files"))
    )


def missing_hours(audit: DataFrame, hours: tuple[int, int] = WORKING_HOURS) -> DataFrame:
    """Working hours for which a folder has no export file with a valid row, and why."""
    return expected_hours(audit, hours).where("status IS NOT NULL")
