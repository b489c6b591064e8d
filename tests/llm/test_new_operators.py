"""Spelling variants, suffix dedup and phrase mining against plain versions, on made-up rows."""

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callframe.llm import queries
from callframe.llm.collocations import _phrase_counts, collocations
from callframe.llm.packing import Schedule
from callframe.llm.spelling import corpus_words, near_words, spelling_forms
from callframe.llm.suffix_dedup import DEPTH, equal_suffixes, remove_repeated_bytes
from callframe.llm.tables import KeyFilter

LONG = "Passage number one is long enough to count as a repeat, für sich. "


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(40)] + ["new york", "são paulo", "x.y", "state of the art"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "a" * 400, "a" * 300, LONG, "z" + LONG + "y", LONG * 3, texts[3], texts[3], "é" * 60, "xé" + "é" * 60]
    rows = [(i, t, None if i % 7 == 0 else "en", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept_bytes int")


def removed_by_hand(rows):
    first, out = {}, {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - DEPTH + 1):
            if first.setdefault(data[i : i + DEPTH], doc) < doc:
                gone[i : i + DEPTH] = b"\1" * DEPTH
        out[doc] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("limits", [{}, {"most_bits": 0}, {"crowd": 1}])
def test_repeated_bytes_go(odd_docs, limits):
    expected = removed_by_hand([(r.doc_id, r.text) for r in odd_docs.collect()])
    got = remove_repeated_bytes(odd_docs, **limits)
    assert got.columns == ["doc_id", "text", "lang", "kept_bytes", "removed"]
    assert {r.doc_id: bytes(r.kept_bytes) for r in got.collect()} == expected


def test_repeated_bytes_with_odd_ids(spark):
    rows = [(None, LONG), (1, LONG), (1, LONG), (1, "other"), (2, LONG), (None, LONG)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, len(r.kept_bytes)) for r in got) == Counter(
        {(None, len(LONG.encode())): 2, (1, len(LONG.encode())): 2, (1, 5): 1, (2, 0): 1}
    )
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_without_repeats_are_not_shuffled(odd_docs):
    plan = remove_repeated_bytes(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan  # of the texts that meet their cuts and the others


def test_suffix_order_groups_equal_prefixes():
    data = np.frombuffer(b"abcdefghijabcdefghijabcdefghxx" + b"q" * 8, np.uint8)
    left, group = equal_suffixes(data, np.arange(20), depth=10)
    groups = defaultdict(set)
    for i, g in zip(left, group):
        groups[g].add(int(i))
    assert sorted(map(sorted, groups.values())) == [[i, i + 10] for i in range(9)]


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.mark.parametrize("most_bits", [1 << 28, 0])
def test_near_words_against_all_pairs(spark, most_bits):
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abé"), rng.integers(7, 10))) for _ in range(150)} | {"a" * 5000, "a" * 5001, "aaaaaaaa"}
    vocabulary = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    got = [(r.word, r.near) for r in near_words(vocabulary, most_bits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if a != b and one_edit(a, b)}


def test_vocabularies_are_not_broadcast(spark):
    vocabulary = spark.createDataFrame([("sentence", 1000), ("sentense", 100), ("sentensse", 10)], "word string, n long")
    for df in (near_words(vocabulary), spelling_forms(vocabulary)):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_spelling_forms_follow_chains_and_break_ties(spark):
    counts = {"sentence": 1000, "sentense": 100, "sentensse": 10, "sentemsse": 1, "abcdefgh": 20, "abcdefgi": 20, "abcdefgj": 2, "lonesome": 5}
    got = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in
           spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got["sentemsse"] == ("sentensse", "sentence", 1, 10)
    assert got["abcdefgj"] == ("abcdefgh", "abcdefgh", 2, 20)
    assert got["abcdefgi"] == (None, "abcdefgi", 2, None)
    assert got["lonesome"] == (None, "lonesome", 0, None)
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_corpus_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Zürich-ZÜRICHER zürichER"), (None, None), (2, ""), (3, "short łongerword")], "doc_id long, text string")
    assert {r.word: r.n for r in corpus_words(docs).collect()} == {"zÜricher": 1, "züricher": 1, "ongerword": 1}


def phrases_by_hand(rows, least, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in found.items():
        kept = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 80 * counts[p[i : i + k]]}
        ranked = []
        for p, a in kept.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p), counts[p[:k]], counts[p[k:]]))
        out |= {(lang, i, p, -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], start=1)}
    return out


@pytest.mark.parametrize("most_bits", [1 << 28, 0])
def test_collocations_against_plain_counts(odd_docs, most_bits):
    got = {tuple(r) for r in collocations(odd_docs, least=3, top=50, most_bits=most_bits).collect()}
    assert got == phrases_by_hand([(r.lang, r.text) for r in odd_docs.collect()], 3, 50) and got


def test_collocations_without_words(spark):
    docs = spark.createDataFrame([(None, None), ("en", ""), ("en", " .;\n"), (None, "one")], "lang string, text string")
    assert collocations(docs, least=1).count() == 0
    assert collocations(docs.limit(0), least=1).count() == 0


def test_phrases_are_counted_in_little_memory():
    # Made-up texts of 12 MB, in batches as a task gets them.
    words = np.array([f"w{i}" for i in range(3000)])
    rng = np.random.default_rng(5)
    texts = [" ".join(words[rng.integers(0, 3000, 4000)]) for _ in range(600)]
    batches = [pa.record_batch({"text": texts[i : i + 200], "lang": ["en"] * 200}) for i in range(0, 600, 200)]
    tracemalloc.start()
    try:
        total = sum(int(b["n"][0].as_py()) for b in _phrase_counts(KeyFilter())(iter(batches)) if b["length"][0].as_py() == 0)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 600 * 4000
    assert most < 150e6, most


def test_small_source_is_placed_without_looking_at_every_window():
    schedule = Schedule([10, 16_000_000_000, 700], 2048, 256)
    for source, total in ((0, 10), (2, 700)):
        low, high, _ = schedule.place(source, 0, total)
        assert (high - low).sum() == total and len(low) <= 4
    # All stretches of all queues fill the positions once.
    schedule = Schedule([3000, 50, 70_000], 2048, 256)
    filled = np.zeros(73_050, int)
    for source, total in enumerate((3000, 50, 70_000)):
        for start in range(0, total, 1700):
            for low, high, at in zip(*schedule.place(source, start, min(start + 1700, total))):
                filled[at : at + high - low] += 1
    assert (filled == 1).all()


def test_registered_queries_have_their_digests(spark, tmp_path, odd_docs):
    odd_docs.drop("kept_bytes").write.parquet(f"{tmp_path}/documents.parquet")
    expected = removed_by_hand([(r.doc_id, r.text) for r in odd_docs.collect()])
    for r in queries.repeated_bytes(spark, str(tmp_path)).collect():
        assert r.kept_sha256 == hashlib.sha256(expected[r.doc_id]).hexdigest()
        assert r.n_bytes - r.n_removed == len(expected[r.doc_id]) and (r.n_spans > 0) == (r.n_removed > 0)
