"""From raw documents to token ids for language-model training.

``STAGES`` are applied in turn: documents that fail the quality rules go, one
document of each near-duplicate group stays, credentials are masked, sources are
mixed to their target weights, and the texts are encoded. Each stage is written as
Parquet and read again by the next, so a lost executor costs one stage at most.

Missing and empty texts fail the quality rules; a table without rows gives none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bytebpe, mixing, quality, secrets, simhash
from tallyspark.llm.common import read_corpus
from tallyspark.llm.jobs import tokenizer_file
from tallyspark.operators.lineage import checkpoint_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject short, repetitive and outlying documents."""
    return quality.keep_sound(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by fingerprints of 3-word shingles."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and the parts that complete them."""
    masked = secrets.mask_spans(F.col("text"), F.col("_found"))
    found = secrets.find_credentials(docs, out="_found").withColumn("text", masked)
    n_chars = F.when(F.size("_found") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumn("n_chars", n_chars).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources until they meet their target weights."""
    return mixing.mix_documents(docs, weights=(5, 2, 1), max_epochs=3)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bytebpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_credentials),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete the output of a stage, wherever Spark keeps it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    The output of a stage is deleted once the next one is written; the last stays.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            delete_folder(spark, f"{folder}/{number - 1}")
    return docs
