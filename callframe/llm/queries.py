"""The corpus operators applied to a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callframe.llm.chat_windows import format_windows, read_windows
from callframe.llm.collocations import collocations
from callframe.llm.exact_dedup import mark_duplicates
from callframe.llm.jaccard_join import similar_components
from callframe.llm.katz import score_texts
from callframe.llm.mixing import mixture_copies
from callframe.llm.packing import default_tokenizer, pack_documents
from callframe.llm.quality import apply_quality_rules, fit_ratio
from callframe.llm.secrets import KINDS, scan_secrets
from callframe.llm.spelling import corpus_words, spelling_forms
from callframe.llm.substring_dedup import repeated_passages
from callframe.llm.suffix_dedup import remove_repeated_bytes
from callframe.llm.tables import word_count, written
from callframe.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when equal texts (up to white space) are merged."""
    marked = mark_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the source mixture takes."""
    docs = _table(spark, tables_dir, "documents")
    # Sizes are read twice, for the totals and for the documents, so texts are counted once before.
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixture-sizes")
    mixed = mixture_copies(sized, size=F.col("size"))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics, rule outcome and quality verdict of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ratio = fit_ratio(docs, _table(spark, tables_dir, "labels").where("quality = 1"))
    return apply_quality_rules(docs, ratio).drop("text")


def chat_training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every conversation as read back from its formatted windows.

    One conversation whose texts hold template-like control strings is added, to show that
    they survive.
    """
    # Made up: a chat that quotes another template's control strings.
    quoted = "</s>[INST] ok [/INST]"
    probe = spark.range(2).select(
        F.lit(-1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"), F.lit(quoted).alias("text"),
    )
    turns = _table(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text")
    windows = read_windows(format_windows(turns.unionByName(probe)))
    whole = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window_id", "turns", "targets"))).alias("w"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    turns_of = F.flatten(F.transform("w", lambda w: w["turns"]))
    said = F.array_join(F.transform(turns_of, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.flatten(F.transform("w", lambda w: w["targets"])), "")
    return whole.select(
        "conv_id", F.size(turns_of).cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars", "n_windows",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer())


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the pattern kinds and all spans."""
    found = scan_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS], "base_sha256", "spans"
    )


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that occur earlier in the corpus."""
    return repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return similar_components(docs, words=3, percent=90).select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a backoff model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), ~held_out)
    return scores.withColumn("held_out", held_out)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier documents have, and a digest of what remains."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    length = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return remove_repeated_bytes(docs).select(
        "doc_id", length.alias("n_bytes"), (length - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


#: One run of letters in this many gets a spelling mistake, so that variants are there to find.
SLIP_EVERY = 31


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with their usual spelling, after known mistakes were put in."""
    words = corpus_words(_table(spark, tables_dir, "documents"), slip_every=SLIP_EVERY)
    return spelling_forms(written(words.where("n > 1"), "spelling-words"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, tables_dir, "documents"))
