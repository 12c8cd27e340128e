"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``
and ``pages.parquet``, and returns one row per row of its table. Tokenizer files
are read from ``tokenizer_dir``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bytebpe, contentsort, filteraudit, fingerprints, htmltext, licenses, mixing, quality, secrets, simhash, tokencount
from tallyspark.llm.common import read_corpus
from tallyspark.operators.lineage import checkpoint_dir
from tallyspark.sources.tables import table_path

CONTEXT_TOKENS = 512


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def linked_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaked credentials per document: counts of the strong kinds, a digest of
    their positions, and all spans with the linked weak parts."""
    found = secrets.find_credentials(read_corpus(spark, base_dir, "documents"), keep=["doc_id"])
    strong = F.filter("spans", lambda s: s["kind"].isin(*secrets.STRONG))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.STRONG],
        F.sha2(secrets.spans_text(strong), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where."""
    found = licenses.scan_licenses(read_corpus(spark, base_dir, "documents"), keep=["doc_id"])
    every = F.array_sort(F.array_union("phrase_labels", "notice_labels"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn and read three
    times at most, takes of each document."""
    return mixing.mix_sizes(read_corpus(spark, base_dir, "documents"), weights=(5, 2, 1), max_epochs=3)


def weighted_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, with their likeness
    and that of the next document."""
    signed = fingerprints.edited_copies(read_corpus(spark, base_dir, "documents"))

    def written(signature: str):
        return F.array_join(F.transform(signature, lambda s: F.hex(s.cast("long").bitwiseAND(0xFFFFFF))), "-")

    return signed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written("signature").alias("fingerprint"),
        written("edited_signature").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        fingerprints.likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )


def token_counts(spark: SparkSession, base_dir: str, cache_path: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context.

    Counts are stored in ``cache_path``; without one the run keeps a cache of its own.
    """
    cache_path = cache_path or f"{checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}"
    counted = tokencount.count_tokens(
        read_corpus(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), cache_path, keep=["doc_id"]
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    grouped = simhash.near_duplicates(read_corpus(spark, base_dir, "documents"), shingle=3, max_bits=3)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def byte_bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return bytebpe.round_trip_digests(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)).select("doc_id", "encoded.*")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    judged = quality.quality_verdicts(read_corpus(spark, base_dir, "documents"))
    counts = [F.col("counts")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of each web page."""
    extracted = htmltext.extract_main_text(read_corpus(spark, base_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group with identical texts: the one with the largest id."""
    groups = contentsort.duplicate_groups(read_corpus(spark, base_dir, "documents"), keep_largest=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove of each source's documents in every order."""
    return filteraudit.audit_filters(spark, table_path(base_dir, "documents"), read_corpus(spark, base_dir, "labels"))
