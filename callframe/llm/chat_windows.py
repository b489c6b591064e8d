"""Format conversations as token-budgeted training windows with a loss mask.

Prefix sums of turn tokens choose turn-aligned spans. Every window opens with the leading
system turn and a limited stretch of the turns before its span; those repeated turns are
context only, so each assistant text is a training target exactly once. Everything is
window functions and one grouping over the same key.

A turn is written ``<|turn|>role<|text|>text<|end|>``. In roles and texts, each ``<|`` and
``<~|``, ``<~~|``... gets one more ``~``, so no text can hold a mark and reading it back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """Windows of each conversation: one row per (``conv_id``, ``window_id``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored,
    null roles and texts count as empty, and repeated or null turn numbers are ordered by
    role and text. Tokens are estimated as words plus marks. ``budget`` covers the system
    turn, up to ``history`` tokens of repeated turns and the span; a turn that alone exceeds
    it stands alone, as turns are never cut. Columns: ``text``; ``n_context`` (turns repeated
    from earlier windows); ``loss_spans`` (start and length, in characters, of the assistant
    texts that train). No turns, no windows.
    """
    conv = Window.partitionBy("conv_id")
    ordered = conv.orderBy("turn", "role", "text")
    rows = turns.select(
        "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("tokens", F.size(F.split("text", r"\s+")) + 4)
    rows = rows.withColumn("place", F.row_number().over(ordered)).withColumn(
        "end", F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    leads = (F.col("place") == 1) & (F.col("role") == "system")
    rows = rows.withColumn("system", F.max(F.when(leads, F.col("tokens")).otherwise(0)).over(conv))
    # A span is the turns that start in one stretch of half the room: its last turn may run
    # over by at most the other half, and a longer one is taken out as a window of its own.
    half = F.greatest((F.lit(budget) - history - F.col("system")) / 2, F.lit(1.0))
    cell = F.floor((F.col("end") - F.col("tokens")) / half)
    key = F.struct(cell.alias("cell"), (F.col("tokens") > half).alias("long"))
    by_place = conv.orderBy("place")
    rows = rows.withColumn("key", key).withColumn(
        "fresh", F.coalesce((F.lag("key").over(by_place) != F.col("key")).cast("int"), F.lit(0))
    )
    rows = rows.withColumn("span", F.sum("fresh").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("last_span", F.max("span").over(conv)).withColumn(
        "span_end", F.max("end").over(Window.partitionBy("conv_id", "span"))
    )
    recent = (F.col("end") - F.col("tokens") >= F.col("span_end") - history) & (F.col("span") < F.col("last_span"))
    where = (
        F.when((F.col("place") == 1) & (F.col("role") == "system"), F.sequence(F.lit(0).cast("long"), "last_span"))
        .when(recent, F.array(F.col("span"), F.col("span") + 1))
        .otherwise(F.array("span"))
    )
    rows = rows.select("conv_id", "place", "role", "text", "span", F.explode(where).alias("window_id"))
    context = F.col("span") < F.col("window_id")
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    part = F.struct(
        "place", F.length(head).alias("head"),
        F.when(~context & (F.col("role") == "assistant"), F.length(escape(F.col("text")))).alias("loss"),
        F.concat(head, escape(F.col("text")), F.lit(END)).alias("text"),
    )
    grouped = rows.groupBy("conv_id", "window_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"), F.count_if(context).alias("n_context")
    )
    spans = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["text"])).alias("at"),
            F.when(p["loss"].isNull(), acc["spans"]).otherwise(
                F.concat(
                    acc["spans"],
                    F.array(F.struct((acc["at"] + p["head"]).alias("start"), p["loss"].alias("length"))),
                )
            ).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return grouped.select(
        "conv_id", "window_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"),
        F.col("n_context").cast("int").alias("n_context"), spans.alias("loss_spans"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: each window's own turns and its trained texts.

    ``turns`` holds role and text of the turns that are not repeated context, and
    ``targets`` the texts under the loss mask, both unescaped and in order.
    """
    found = F.regexp_extract_all("text", F.lit(r"(?s)<\|turn\|>(.*?)<\|end\|>"), F.lit(1))
    own = F.slice(found, F.col("n_context") + 1, F.greatest(F.size(found) - F.col("n_context"), F.lit(0)))
    turns = F.transform(
        own,
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.substring_index(t, TEXT, -1)).alias("text"),
        ),
    )
    text = F.col("text")
    targets = F.transform("loss_spans", lambda s: unescape(F.substring(text, s["start"] + 1, s["length"])))
    return windows.withColumn("turns", turns).withColumn("targets", targets)
