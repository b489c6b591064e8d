"""Score texts with a Katz backoff model over the corpus's own word pairs.

Counts are Good-Turing discounted, and what the discounts free goes to unseen followers in
proportion to the word model, with a weight per context that makes its probabilities add up
to one exactly. The word model does the same for one class of unseen words.

Tables are cut into partitions by hash. Long stretches of text send each partition their
distinct words, later their distinct word pairs, as packed arrays and get corpus counts back,
so what moves is far smaller than one row per token, and no table is ever held whole. The
pairs of one first word lie in all partitions; its sums over them are added up separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callframe.llm.tables import written
from callframe.llm.wordhash import mix, text_groups, words_of

END, START = np.uint64(0xE0D), np.uint64(0x57A27)
#: Tokens in one stretch, and tokens per partition of the count tables.
STRETCH_TOKENS = 3_000_000
PARTITION_TOKENS = 4_000_000
#: Counts up to this one are discounted.
DISCOUNTED = 5


def packed(values: np.ndarray) -> bytes:
    """Compress an array, bytes of equal weight together, as most high bytes are zero."""
    if not len(values):
        return b""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    if not data:
        return np.zeros(0, kind)
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def packed_ascending(hashes: np.ndarray) -> bytes:
    """Compress ascending hashes as their gaps, whose high bytes are zero."""
    return packed(np.diff(hashes, prepend=np.uint64(0)))


def unpacked_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Factor for each count up to DISCOUNTED, by Good-Turing; index 0 is unused.

    ``count_of_counts[r]`` is the number of items seen r times, up to DISCOUNTED + 1. Where
    too few items make an estimate unusable, half a count is taken off instead.
    """
    n, out = count_of_counts.astype(float), np.ones(DISCOUNTED + 1)
    common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (ratio - common) / (1 - common) if common < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


def _partition(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Partition of each hash; ascending hashes give ascending partitions."""
    return ((hashes >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token numbers of whole texts, with the distinct words and their counts in learned texts."""
    number = TaskContext.get().partitionId() << 32
    held: list[tuple] = []

    def close() -> pa.RecordBatch:
        tokens, lengths, ids, learn = (np.concatenate([h[k] for h in held]) for k in range(4))
        vocabulary, places = np.unique(tokens, return_inverse=True)
        counts = np.bincount(places[np.repeat(learn, lengths)], minlength=len(vocabulary))
        row = [number, packed(ids), packed(lengths), packed(learn.astype(np.uint8)), packed_ascending(vocabulary),
               packed(counts.astype(np.uint32)), packed(places.astype(np.uint32))]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], _STRETCH_COLUMNS)

    for batch in batches:
        for group in text_groups(batch.column(0)):
            words = words_of(group)
            lengths = np.diff(words.bounds) + 1
            tokens = np.insert(words.hashes, words.bounds[1:], END)
            part = batch.slice(group.first, group.rows)
            held.append((tokens, lengths, part.column(1).to_numpy(), part.column(2).to_numpy(zero_copy_only=False)))
            if sum(len(h[0]) for h in held) >= STRETCH_TOKENS:
                yield close()
                number += 1
    if held:
        yield close()


_STRETCH_COLUMNS = ["stretch", "ids", "lengths", "learn", "words", "counts", "tokens"]


def _word_requests(parts: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, counts = unpacked_ascending(row.words), unpacked(row.counts, np.uint32)
                cuts = np.searchsorted(_partition(words, parts), np.arange(parts + 1))
                yield pd.DataFrame(
                    [(p, row.stretch, packed_ascending(words[a:b]), packed(counts[a:b])) for p, (a, b) in enumerate(zip(cuts, cuts[1:]))],
                    columns=["part", "stretch", "words", "counts"],
                )

    return run


def _total_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of each stretch's words; the first row also carries the partition's sums."""
    words = [unpacked_ascending(w) for w in rows["words"]]
    distinct, places = np.unique(np.concatenate(words), return_inverse=True)
    totals = np.bincount(places, np.concatenate([unpacked(c, np.uint32) for c in rows["counts"]]), len(distinct)).astype(np.int64)
    ends = np.cumsum([len(w) for w in words])
    seen = totals[totals > 0]
    sums = [int(seen.sum()), len(seen), *np.bincount(np.minimum(seen, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2].tolist()]
    return pd.DataFrame(
        {
            "stretch": rows["stretch"], "part": rows["part"],
            "totals": [packed(totals[places[e - len(w) : e]].astype(np.uint64)) for w, e in zip(words, ends)],
            "sums": [sums] + [[0] * len(sums)] * (len(rows) - 1),
        }
    )


@dataclass
class StretchPairs:
    """Distinct word pairs of a stretch; contexts are START, then the stretch's words."""

    first: np.ndarray
    second: np.ndarray
    #: The pair of every token.
    places: np.ndarray
    #: The pairs dealt by partition, and where each partition's share starts.
    order: np.ndarray
    cuts: np.ndarray


def pairs_of(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, parts: int) -> StretchPairs:
    """Find a stretch's pairs. Both words choose the partition, so a frequent one is spread out."""
    # A text's first token follows START; the others follow their neighbour.
    pairs = np.zeros(len(tokens), np.int64)
    pairs[1:] = tokens[:-1]
    pairs[1:] += 1
    pairs[np.cumsum(lengths) - lengths] = 0
    pairs *= len(words)
    pairs += tokens
    # As np.unique does, with a third of its memory.
    order = np.argsort(pairs)
    pairs = pairs[order]
    fresh = np.append(True, pairs[1:] != pairs[:-1])
    places = np.empty(len(tokens), np.int32)
    places[order] = np.cumsum(fresh, dtype=np.int32) - 1
    del order
    first, second = np.divmod(pairs[fresh], len(words))
    owner = _partition(mix(mix(np.append(START, words))[first] + words[second]), parts)
    order = np.argsort(owner, kind="stable")
    return StretchPairs(first, second, places, order, np.searchsorted(owner[order], np.arange(parts + 1)))


def _stretch_pairs(row, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, StretchPairs]:
    """Words, their corpus counts, tokens, text lengths and pairs of a stretch."""
    words, tokens = unpacked_ascending(row.words), unpacked(row.tokens, np.uint32)
    totals, lengths = _joined(row.answers, "totals", np.uint64).astype(np.int64), unpacked(row.lengths, np.int64)
    return words, totals, tokens, lengths, pairs_of(words, tokens, lengths, parts)


def _joined(answers: list, name: str, kind: type) -> np.ndarray:
    return np.concatenate([unpacked(a[name], kind) for a in sorted(answers, key=lambda a: a["part"])])


def _pair_requests(parts: int):
    """Send each partition its distinct pairs of a stretch, with their counts in learned texts.

    A word goes there once, with its corpus count; the pairs name it by its place.
    """

    # Its own function, so that one stretch's arrays are gone before the next one's are made.
    def requests(row) -> Iterator[pd.DataFrame]:
        words, totals, _, lengths, pairs = _stretch_pairs(row, parts)
        learn = np.repeat(unpacked(row.learn, np.uint8), lengths)
        counts = np.bincount(pairs.places, learn, len(pairs.first)).astype(np.uint32)
        contexts, totals = np.append(START, words), np.append(0, totals)
        for p, (a, b) in enumerate(zip(pairs.cuts, pairs.cuts[1:])):
            mine = pairs.order[a:b]
            used, places = np.unique(np.append(pairs.first[mine], pairs.second[mine] + 1), return_inverse=True)
            first, second = places.astype(np.uint32).reshape(2, -1)
            yield pd.DataFrame(
                # The pairs lie in order of their first words, so few of these differ from the one before.
                [(p, row.stretch, packed_ascending(contexts[used]), packed(totals[used].astype(np.uint64)),
                  packed(np.diff(first, prepend=np.uint32(0))), packed(second), packed(counts[mine]))],
                columns=["part", "stretch", "words", "totals", "firsts", "seconds", "counts"],
            )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield from requests(row)

    return run


#: Sums over a context's learned pairs: their counts; the corpus counts of those second words that
#: are frequent, and how many others occur once, twice, ... up to DISCOUNTED times; and how many
#: pairs do. Whole numbers are the same in any order of adding and take little room.
CONTEXT = np.dtype([("total", "i8"), ("frequent", "i8"), ("seconds", "u4", (DISCOUNTED,)), ("rare", "u4", (DISCOUNTED,))])


def context_sums(first: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """CONTEXT sums of the contexts numbered by ``first``; ``totals`` has the second words' counts."""
    sums = np.zeros(first.max(initial=-1) + 1, CONTEXT)
    sums["total"] = np.bincount(first, counts, len(sums))
    learned = counts > 0
    sums["frequent"] = np.bincount(first, np.where(learned & (totals > DISCOUNTED), totals, 0), len(sums))
    for r in range(1, DISCOUNTED + 1):
        sums["seconds"][:, r - 1] = np.bincount(first[learned & (totals == r)], minlength=len(sums))
        sums["rare"][:, r - 1] = np.bincount(first[counts == r], minlength=len(sums))
    return sums


def backoff_scores(
    first: np.ndarray, counts: np.ndarray, lower: np.ndarray, factors: np.ndarray,
    contexts: np.ndarray | None = None, covered: np.ndarray | None = None,
) -> np.ndarray:
    """log10 probability of each distinct pair.

    ``first`` numbers the contexts, ``counts`` are the pairs' counts (0: unseen) and
    ``lower`` the second word's own probability. ``contexts`` has the contexts' sums over all
    learned pairs and ``covered`` the own probabilities of their second words; without them,
    the given pairs are all there are.
    """
    if contexts is None:
        contexts = context_sums(first, counts, counts)
        covered = np.bincount(first, np.where(counts > 0, lower, 0), len(contexts))
    total = contexts["total"]
    taken = contexts["rare"] @ (np.arange(1, DISCOUNTED + 1) * (1 - factors[1:]))
    mass = (total - taken) / np.maximum(total, 1)
    # A context whose counts are all high frees nothing; one part in its count + 1 is kept free.
    most = total / (total + 1)
    shrink = np.where(mass > most, most / np.maximum(mass, 1e-300), 1.0)
    free = 1 - mass * shrink
    weight = np.where(total > 0, free / np.maximum(1 - covered, 1e-12), 1.0)
    seen = discounted(counts, factors) * (shrink / np.maximum(total, 1))[first]
    return np.log10(np.where(counts > 0, seen, weight[first] * lower))


def _word_chances(totals: np.ndarray, n: int, factors: np.ndarray, unseen: float) -> np.ndarray:
    return np.where(totals > 0, discounted(totals, factors) / max(n, 1), unseen)


def _total_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of each stretch's pairs; the first row also carries the partition's sums."""
    learned = [unpacked(c, np.uint32) for c in rows["counts"]]
    shares = []
    for row in rows.itertuples():
        words, second = unpacked_ascending(row.words), unpacked(row.seconds, np.uint32)
        first = np.cumsum(unpacked(row.firsts, np.uint32), dtype=np.uint32)
        shares.append((words[first], words[second], unpacked(row.totals, np.uint64).astype(np.int64)[second]))
    firsts, seconds, totals = (np.concatenate(s) for s in zip(*shares))
    del shares
    order = np.lexsort((seconds, firsts))
    f, s = firsts[order], seconds[order]
    new_first = np.append(True, f[1:] != f[:-1])[: len(f)]
    new_pair = new_first | np.append(True, s[1:] != s[:-1])[: len(f)]
    pair = np.cumsum(new_pair) - 1
    counts = np.bincount(pair, np.concatenate(learned)[order]).astype(np.int64)
    sums = context_sums((np.cumsum(new_first) - 1)[new_pair], counts, totals[order][new_pair])
    of_counts = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[: DISCOUNTED + 2]
    found = np.empty(len(f), np.uint64)
    found[order] = counts[pair]
    ends, others = np.cumsum([len(k) for k in learned]), len(rows) - 1
    return pd.DataFrame(
        {
            "stretch": rows["stretch"], "part": rows["part"],
            "counts": [packed(found[e - len(k) : e]) for k, e in zip(learned, ends)],
            "words": [packed_ascending(f[new_first])] + [b""] * others, "sums": [packed(sums)] + [b""] * others,
            "of_counts": [of_counts.tolist()] + [[0] * len(of_counts)] * others,
        }
    )


def _context_requests(parts: int):
    """Send each partition its contexts: with sums to add up, or without to ask for them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, sums = unpacked_ascending(row.words), unpacked(row.sums, CONTEXT)
                if not len(sums):
                    words = np.append(START, words)
                cuts = np.searchsorted(_partition(words, parts), np.arange(parts + 1))
                yield pd.DataFrame(
                    [(p, row.stretch, packed_ascending(words[a:b]), packed(sums[a:b])) for p, (a, b) in enumerate(zip(cuts, cuts[1:]))],
                    columns=["part", "stretch", "words", "sums"],
                )

    return run


def _total_contexts(rows: pd.DataFrame) -> pd.DataFrame:
    """Corpus sums of the contexts that each stretch asked for."""
    words = [unpacked_ascending(w) for w in rows["words"]]
    distinct, places = np.unique(np.concatenate(words), return_inverse=True)
    totals, shares, at = np.zeros(len(distinct), CONTEXT), [], 0
    for stretch, w, sums in zip(rows["stretch"], words, rows["sums"]):
        mine = places[at : at + len(w)]
        at += len(w)
        if stretch >= 0:
            shares.append((stretch, mine))
        elif len(w):  # a context occurs once in a row
            part = unpacked(sums, CONTEXT)
            for name in CONTEXT.names:
                totals[name][mine] += part[name]
    out = [(stretch, rows["part"].iloc[0], packed(totals[mine])) for stretch, mine in shares]
    return pd.DataFrame(out, columns=["stretch", "part", "sums"])


def _score_stretches(parts: int, n: int, v: int, factors: np.ndarray, unseen: float, pair_factors: np.ndarray):
    """Add up the scores of each text's tokens."""

    # Its own function, so that one stretch's arrays are gone before the next one's are made.
    def scored(row) -> pd.DataFrame:
        _, totals, tokens, lengths, pairs = _stretch_pairs(row, parts)
        counts = np.empty(len(pairs.first), np.int64)
        counts[pairs.order] = _joined(row.pairs, "counts", np.uint64)
        lower = _word_chances(totals, n, factors, unseen)[pairs.second]
        contexts = _joined(row.contexts, "sums", CONTEXT)
        covered = (contexts["frequent"] + contexts["seconds"] @ (np.arange(1, DISCOUNTED + 1) * factors[1:])) / max(n, 1)
        scores = backoff_scores(pairs.first, counts, lower, pair_factors, contexts, covered)
        base = np.log10((totals + 0.5) / (n + 0.5 * (v + 1)))
        starts = np.cumsum(lengths) - lengths  # every text has a token
        return pd.DataFrame({
            "doc_id": unpacked(row.ids, np.int64), "n": lengths,
            "known": np.add.reduceat((totals > 0)[tokens].astype(np.int64), starts),
            "base": np.add.reduceat(base[tokens], starts), "score": np.add.reduceat(scores[pairs.places], starts),
        })

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield scored(row)

    return run


def score_texts(docs: DataFrame, learn, text: str = "text") -> DataFrame:
    """log10 probability of every text under a model of the rows where ``learn`` holds.

    Words are maximal runs of non-blank characters with A-Z as a-z; an end token follows the
    last one, so a null or empty text has one token. One row per input row: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in learned texts), ``train_tokens``, ``base_score``
    (add-half word model) and ``score``. A null id stays null; other columns are ignored.
    """
    rows = docs.select(
        F.col(text).cast("string").alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    schema = "stretch long, ids binary, lengths binary, learn binary, words binary, counts binary, tokens binary"
    stretches = written(rows.mapInArrow(_stretches, schema), "katz-texts")
    size = stretches.select(F.sum(F.length("tokens"))).first()[0] or 0
    parts = max(6, size // PARTITION_TOKENS)  # a packed token takes two to three bytes
    answers = written(
        stretches.select("stretch", "words", "counts")
        .mapInPandas(_word_requests(parts), "part int, stretch long, words binary, counts binary")
        .groupBy("part").applyInPandas(_total_words, "stretch long, part int, totals binary, sums array<long>"),
        "katz-words",
    )
    sums = answers.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    sums = np.zeros(DISCOUNTED + 3, np.int64) if not sums else np.array([r["n"] for r in sorted(sums)])
    n, v = int(sums[0]), int(sums[1])
    factors = discounts(np.append(0, sums[2:]))
    low = np.arange(1, DISCOUNTED + 1)
    # What the discounts of rare words free is the chance of an unseen word.
    unseen = float((sums[2 : 2 + DISCOUNTED] * low * (1 - factors[1:])).sum() / n) if n else 1.0
    unseen = max(unseen, 1e-12)
    gathered = lambda df, name, column: df.groupBy("stretch").agg(F.collect_list(F.struct("part", column)).alias(name))
    known = stretches.drop("counts").join(gathered(answers, "answers", "totals"), "stretch")
    pairs = written(
        known.drop("ids").mapInPandas(
            _pair_requests(parts),
            "part int, stretch long, words binary, totals binary, firsts binary, seconds binary, counts binary",
        )
        .groupBy("part")
        .applyInPandas(_total_pairs, "stretch long, part int, counts binary, words binary, sums binary, of_counts array<long>"),
        "katz-pairs",
    )
    of_counts = pairs.select(F.posexplode("of_counts")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    pair_factors = discounts(np.array([r["n"] for r in sorted(of_counts)] or [0] * (DISCOUNTED + 2)))
    contexts = (
        stretches.select("stretch", "words", F.lit(b"").alias("sums"))
        .unionByName(pairs.where(F.length("sums") > 0).select(F.lit(-1).cast("long").alias("stretch"), "words", "sums"))
        .mapInPandas(_context_requests(parts), "part int, stretch long, words binary, sums binary")
        .groupBy("part").applyInPandas(_total_contexts, "stretch long, part int, sums binary")
    )
    scored = (
        known.drop("learn").join(gathered(pairs, "pairs", "counts"), "stretch")
        .join(gathered(contexts, "contexts", "sums"), "stretch")
        .mapInPandas(_score_stretches(parts, n, v, factors, unseen, pair_factors),
                     "doc_id long, n long, known long, base double, score double")
    )
    return scored.select(
        F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")).alias("doc_id"), F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score",
    )
