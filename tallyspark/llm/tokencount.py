"""Token counts behind a cache of digests.

Counting tokens costs far more than hashing a text. Counts are therefore stored under
the digest of the text and of the tokenizer's file; a text is encoded only if no
count is stored for it, once however often it occurs, and the new counts are
appended for the next run.
"""

from __future__ import annotations

import functools
import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import text_function, whole_text

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def read_tokenizer(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def _counter(kind: str, content: bytes):
    """A function from texts to token counts; one per Python worker."""
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]


def content_digest(text: Column) -> Column:
    """Digest of the text as the tokenizer gets it: a missing text is an empty one."""
    return F.unhex(F.sha2(whole_text(text), 256))


def _stored(spark: SparkSession, cache_path: str, version: str) -> DataFrame | None:
    """The stored counts of this tokenizer; None if there is no cache yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(cache_path)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version).drop("tokenizer")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The columns ``keep`` (all by default), ``n_bytes`` and ``n_tokens`` of every row.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a
    sentencepiece ``.model``. ``cache_path`` is a shared folder; misses are
    encoded and appended to it before the counts are read back, so a job that
    is run again finds what it has already paid for. Counts that two jobs store at once are
    equal, and one of them is used.
    """
    spark = docs.sparkSession
    keep = docs.columns if keep is None else keep
    content = read_tokenizer(tokenizer_path)
    version = hashlib.sha256(content).hexdigest()
    misses = docs.select(whole_text(text).alias("text"), content_digest(F.col(text)).alias("digest"))
    stored = _stored(spark, cache_path, version)
    if stored is not None:
        misses = misses.join(stored, "digest", "left_anti")
    kind = os.path.splitext(tokenizer_path)[1]
    count = text_function("long", pa.int64(), lambda: _counter(kind, content))
    counted = misses.dropDuplicates(["digest"]).select(
        F.lit(version).alias("tokenizer"), "digest", count("text").alias("n_tokens")
    )
    counted.write.mode("append").parquet(cache_path)
    counts = _stored(spark, cache_path, version).groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("_n_tokens"))
    rows = docs.select(
        F.struct(*keep).alias("_doc"), F.octet_length(whole_text(text)).cast("long").alias("_n_bytes"), content_digest(F.col(text)).alias("_digest")
    )
    return rows.join(counts, "_digest").select("_doc.*", F.col("_n_bytes").alias("n_bytes"), F.col("_n_tokens").alias("n_tokens"))
