"""Quality rules: text statistics plus an n-gram likelihood ratio against a trusted target.

The likelihood ratio compares two multinomials over hashed n-grams: one counted over a
trusted sample, one over the whole corpus. A document's score is the mean log ratio of its
n-grams, so it does not depend on length, and every document gets the same fixed threshold.
Everything runs as DataFrame expressions inside the scan's stage.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callframe.llm.tables import with_results, words

#: Everything between the characters that count as symbols.
NO_SYMBOLS = "[^#*$%&|<>]++"
#: Runs of letters, of digits, and of other marks.
PIECES = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
#: Trusted documents counted for the target; which ones is fixed by a hash of their id.
TRUSTED_DOCS = 20_000
BUCKETS = 1 << 14
REPEAT_WINDOW = 8


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the rule statistics of each text; a null text counts as one without words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` (words inside an
    8-word window that occurs twice or more in the text, its first occurrence included).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = with_results(docs, _words=words(F.col(text)), _lines=lines)
    # Few texts repeat half a window, and only those get the full comparison.
    half = _window_hashes("_words", REPEAT_WINDOW // 2)
    step = step.withColumn("_half", half)
    step = step.withColumn(
        "_hashes",
        F.when(F.size(F.array_distinct("_half")) < F.size("_half"), _window_hashes("_words", REPEAT_WINDOW)),
    ).withColumn(
        "_starts",
        F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), _repeated_starts("_hashes")),
    )
    return with_results(
        step,
        n_words=F.size("_words").cast("long"),
        word_chars=F.length(F.array_join("_words", "")).cast("long"),
        n_symbols=F.length(F.regexp_replace(body, NO_SYMBOLS, "")).cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_repeat_words=F.coalesce(_covered("_starts"), F.lit(0)).cast("long"),
    ).drop("_lines", "_half", "_hashes", "_starts")


def _window_hashes(name: str, width: int) -> Column:
    """One hash per window of ``width`` consecutive words."""
    whole = F.col(name)
    starts = F.slice(whole, F.lit(1), F.greatest(F.size(whole) - (width - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(whole, i + k) for k in range(1, width)]))


def _repeated_starts(name: str) -> Column:
    """Ascending positions whose window hash occurs more than once."""
    # sort_array compares structs natively; array_sort would run a lambda per comparison.
    placed = F.sort_array(F.transform(name, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Neighbours in hash order tell repeats apart in one linear pass.
    firsts = F.slice(placed, F.lit(1), F.size(placed) - 1)
    rests = F.slice(placed, F.lit(2), F.size(placed) - 1)
    pairs = F.zip_with(firsts, rests, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def _covered(name: str) -> Column:
    """Words covered by 8-word windows at the given ascending starts."""
    return F.aggregate(
        name,
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda acc, s: F.struct(
            (acc["n"] + F.least(F.lit(REPEAT_WINDOW), s - acc["last"])).alias("n"), s.alias("last")
        ),
        lambda acc: acc["n"],
    )


def _pieces(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PIECES), F.lit(0))


def _bucket(buckets: int, *pieces: Column) -> Column:
    """Bucket of an n-gram: a hash of its pieces."""
    return F.pmod(F.xxhash64(*pieces), F.lit(buckets)).cast("int")


def fit_ratio(docs: DataFrame, trusted: DataFrame, text: str = "text", buckets: int = BUCKETS,
              trusted_docs: int = TRUSTED_DOCS) -> list[float]:
    """Log ratio of target to corpus probability for each n-gram bucket.

    ``trusted`` lists the ``doc_id`` of documents known to be good; at most
    ``trusted_docs`` of them, chosen by a hash of the id, form the target. The corpus side
    counts every document. Both sides are smoothed by one, so an empty table gives zeros.
    """
    sample = (
        trusted.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_docs)
        .withColumn("_trusted", F.lit(1))
    )
    counted = (
        docs.select("doc_id", _pieces(text).alias("_pieces"))
        .join(F.broadcast(sample), "doc_id", "left")
        # The outer form keeps Spark from evaluating the pieces a second time as a filter.
        .select("_trusted", "_pieces", F.posexplode_outer("_pieces").alias("i", "piece"))
        .select(
            "_trusted",
            F.explode(
                F.array(
                    _bucket(buckets, F.col("piece")),
                    _bucket(buckets, F.col("piece"), F.get("_pieces", F.col("i") + 1)),
                )
            ).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.count("_trusted").alias("target"))
        .collect()  # one row per bucket at most
    )
    corpus, target = [1] * buckets, [1] * buckets
    for row in counted:
        corpus[row["bucket"]] += row["corpus"]
        target[row["bucket"]] += row["target"]
    all_corpus, all_target = sum(corpus), sum(target)
    return [math.log(t / all_target) - math.log(c / all_corpus) for t, c in zip(target, corpus)]


def apply_quality_rules(docs: DataFrame, ratio: list[float], threshold: float = -0.12, text: str = "text",
                        min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``ratio_score`` and ``kept`` to every row.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    percent of them inside repeated windows. ``ratio_score`` is the mean log ratio (0 for a
    text without n-grams). ``kept``: the base rules pass and the score reaches ``threshold``.
    Repeated rows are judged alike; input columns named like a result are replaced.
    """
    buckets = len(ratio)
    table = F.from_json(F.lit(json.dumps(ratio)), "array<double>")
    step = text_statistics(docs, text).withColumn("_pieces", _pieces(text))
    last = F.lit(None).cast("string")
    pair_sum = F.aggregate(
        "_pieces",
        F.struct(last.alias("last"), F.lit(0.0).alias("total")),
        lambda acc, p: F.struct(
            p.alias("last"),
            (
                acc["total"]
                + F.get(table, _bucket(buckets, p))
                + F.when(acc["last"].isNull(), 0.0).otherwise(F.get(table, _bucket(buckets, acc["last"], p)))
            ).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    grams = F.size("_pieces") * 2 - 1
    step = with_results(
        step,
        base_failed=(F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        ratio_score=F.when(grams > 0, pair_sum / grams).otherwise(0.0),
    ).drop("_pieces", "_words")
    return with_results(step, kept=~F.col("base_failed") & (F.col("ratio_score") >= threshold))
