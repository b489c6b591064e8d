"""Mix sources to target weights by repeating documents.

Sizes are summed per source, each source gets a target, and target over size is its
repetition rate: every document comes floor(rate) times, plus once more with probability
equal to the fraction, decided by a seeded hash of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callframe.llm.tables import with_results, word_count

#: Weights of the sources in code-point order (null last), repeating.
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Targets per source from (``source``, ``source_size``), one row per source.

    The sources share ``share`` times all sizes by weight. A target stops at ``most`` times
    its source's size; what it leaves is shared again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place).cast("double")).withColumn(
        "cap", F.col("source_size") * F.lit(most)
    )
    # Sources fill up in order of cap per weight. With the first k at their caps, the rest
    # share a level; the first k whose next source stays under its cap is the answer.
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    ranked = ranked.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("weight") <= F.col("cap"), F.col("_level"))
    answer = F.first(fits, ignorenulls=True).over(by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.select(
        "source", "source_size", F.least("cap", F.coalesce(answer * F.col("weight"), F.col("cap"))).alias("target")
    )


def mixture_copies(docs: DataFrame, text: str = "text", seed: int = 17, size: Column | None = None,
                   weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (times to emit) to every row.

    ``size`` is the number of words unless given; a null text has none. A null source is a
    source of its own. Rows that repeat one id are decided alike, and reruns agree. An empty
    table gives an empty result.
    """
    measured = with_results(docs, size=(word_count(F.col(text)) if size is None else size).cast("long"))
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_size"), F.col("target").alias("_target")
    )
    rate = F.when(F.col("_size") > 0, F.col("_target") / F.col("_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(1 << 53))
    joined = measured.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
    return with_results(
        joined, source_size=F.col("_size"), target=F.col("_target"),
        copies=(F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int"),
    ).drop("_source", "_size", "_target")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Emit each document as often as the mixture takes it, with the input's columns."""
    counted = mixture_copies(docs.withColumn("_row", F.struct("*")), **options)
    # The copy number is exploded alone, so a row's text exists once until it is emitted.
    return (
        counted.where("copies > 0")
        .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
        .select("_row.*")
    )
