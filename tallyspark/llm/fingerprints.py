"""Document fingerprints by consistent weighted sampling.

A document is the set of its words, each weighted by how often it occurs. For
every slot of a signature each weighted word draws a value from gamma-distributed
variables that depend only on the word and the slot, and the word with the
smallest value is kept together with its quantised weight. Two documents agree
in a slot with a probability equal to their generalised Jaccard similarity,
sum(min(weights)) / sum(max(weights)).

With r, c ~ Gamma(2, 1) and b ~ U(0, 1), a word of weight w has
t = floor(ln w / r + b) and the value c * exp(-r * (t - b + 1)). The gamma variables
are drawn as sums of exponential ones: c = x + y and r = ln(c / x) + e with b = e / r.
They have the same distribution, but a word that occurs once, as most do, has the
value x, so its hash ranks it without any logarithm. Values of the most common words
that occur more often are looked up in a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.adjacency import with_tiles
from tallyspark.llm.common import whole_text

SLOTS = 128  # a similarity of 0.8 is estimated with a standard error of 0.035
SLOTS_AT_ONCE = 32  # Spark compiles aggregates of up to a hundred columns; few keep its plans small
PARTITIONS_PER_SHUFFLE = 4  # the words of a task's texts should fit in its memory
SAMPLE_TEXTS = 5_000  # where common words are looked for; they change the speed, not the result
COMMON_WORDS = 8_192
_RANGE = float(1 << 64)


def _draw(seed: Column, place: Column) -> Column:
    """Rank of a word occurring ``_n`` times, a long that rises with its value; null without a word.

    ``seed`` mixes the word's hash with the first of the slots handled together, and
    ``place`` counts from there.
    """
    first, second = F.xxhash64(seed, place), F.xxhash64(seed, -1 - place)
    n = F.col("_n")
    below = first / _RANGE + 0.5
    u, v = [(half + 0.5) / (1 << 32) for half in (second.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(second, 32))]
    x, y, e = -F.log1p(-below), -F.ln(u), -F.ln(v)
    r = F.log1p(y / x) + e
    t = F.floor((F.ln(n) + e) / r)
    value = (x + y) * F.exp(e - r * (t + 1))
    # t is 0 if y > (n - 1) * x, which can be told before taking logarithms.
    unchanged = u < F.when(n == 2, 1 - below).otherwise(F.pow(1 - below, n - 1))
    return F.when(n == 1, first).when(unchanged, first).otherwise(((-F.expm1(-value) - 0.5) * _RANGE).cast("long"))


def _word_counts(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys, _hash, _n`` per distinct word; a text without words has one row with nulls."""
    words = texts.select(*keys, F.explode(F.split(whole_text(text), r"[\x20\x09-\x0D]+")).alias("_word"))
    hashed = words.select(*keys, F.when(F.col("_word") != "", F.xxhash64("_word")).alias("_hash"))
    return hashed.groupBy(*keys, "_hash").agg(F.count("_hash").alias("_n")).replace(0, None, "_n")


def common_draws(texts: DataFrame, text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Ranks in all slots of the most common words that occur several times in a text.

    They are looked for in a sample of about ``SAMPLE_TEXTS`` texts; at most
    ``COMMON_WORDS`` rows of ``_common, _times, _draws``.
    """
    share = min(1.0, SAMPLE_TEXTS / max(1, texts.count()))
    sample = texts.select(text).sample(share, seed=1).withColumn("_row", F.monotonically_increasing_id())
    repeated = _word_counts(sample, ["_row"], text).where(F.col("_n") > 1)
    often = repeated.groupBy("_hash", "_n").agg(F.count(F.lit(1)).alias("_texts"))
    top = often.orderBy(F.desc("_texts"), "_hash", "_n").limit(COMMON_WORDS)
    size = min(slots, SLOTS_AT_ONCE)
    draws = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda s: _draw(F.xxhash64("_hash", s - s % size), s % size))
    return top.select(F.col("_hash").alias("_common"), F.col("_n").alias("_times"), draws.alias("_draws"))


def weighted_signatures(
    texts: DataFrame, keys: list[str], text: str = "text", slots: int = SLOTS, common: DataFrame | None = None
) -> DataFrame:
    """Signature of each text: ``keys`` and ``signature``, an array of ``slots`` integers.

    ``keys`` must identify a row of ``texts``. Rows already partitioned by some
    of the keys are not shuffled again. A text without words has a signature of
    -1 in every slot; a missing text counts as empty. ``common`` may hold the ranks
    from ``common_draws``, which saves time and changes nothing.
    """
    counts = _word_counts(texts, keys, text)
    if common is None:
        counts = counts.withColumn("_draws", F.lit(None).cast("array<bigint>"))
    else:
        known = (F.col("_hash") == F.col("_common")) & (F.col("_n") == F.col("_times"))
        counts = counts.join(F.broadcast(common), known, "left")
    size = min(slots, SLOTS_AT_ONCE)
    firsts = list(range(0, slots, size))
    rows = counts.withColumn("_from", F.explode(F.array(*map(F.lit, firsts)))).withColumn("_seed", F.xxhash64("_hash", "_from"))

    def least(place: int) -> Column:
        drawn = _draw(F.col("_seed"), F.lit(place))
        known = F.get("_draws", F.col("_from") + place)
        rank = F.when(F.col("_n") == 1, F.xxhash64("_seed", F.lit(place))).when(F.col("_draws").isNotNull(), known).otherwise(drawn)
        return F.min(rank).alias(f"_s{place}")

    drawn = rows.groupBy(*keys, "_from").agg(*[least(place) for place in range(size)])
    # The least rank itself tells which word was drawn, with which t; its hash takes less room.
    mark = F.array(*[
        F.when(F.col(f"_s{p}").isNull(), -1).otherwise(F.xxhash64(f"_s{p}").bitwiseAND(0x7FFFFF)).cast("int") for p in range(size)
    ])
    parts = drawn.select(*keys, "_from", mark.alias("_part"))
    joined = F.flatten(F.array(*[F.max(F.when(F.col("_from") == first, F.col("_part"))) for first in firsts]))
    return parts.groupBy(*keys).agg(F.slice(joined, 1, slots).alias("signature"))


def likeness(left: Column, right: Column) -> Column:
    """Share of slots in which two signatures agree: the estimated similarity."""
    agree = F.zip_with(left, right, lambda a, b: (a == b).cast("int"))
    return F.aggregate(agree, F.lit(0), lambda total, x: total + x) / F.size(left)


def edited_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, an edited copy of it, and its successor by ``key``.

    The edited copy ends in the successor's opening: the last quarter of the
    characters (rounded down) gives way to as many from the start of the next
    document, or all it has. The last document is followed by the first. Returns
    ``key``, ``n_chars``, ``edited_sha256``, ``signature``, ``edited_signature``
    and ``next_signature``. Missing texts are empty; null keys come first; rows
    that share a key follow each other by text; a lone document follows itself.
    """
    rows = docs.select(F.col(key).alias("_id"), whole_text(text).alias("_text"))
    in_tile = Window.partitionBy("_tile").orderBy("_edge", "_id", "_text")
    partitions = PARTITIONS_PER_SHUFFLE * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled = with_tiles(rows, ["_id"], partitions).where(F.col("_edge") >= 0).repartition(partitions, "_tile")
    ordered = tiled.select(
        "_tile", "_edge", "_id", "_text",
        F.row_number().over(in_tile).alias("_place"),
        F.lead("_text").over(in_tile).alias("_next"),
    )
    quarter = F.floor(F.length("_text") / 4).cast("int")
    edited = F.when(
        F.col("_edge") == 0,
        F.concat(F.substring("_text", F.lit(1), F.length("_text") - quarter), F.substring("_next", F.lit(1), quarter)),
    )
    both = ordered.select(
        "_tile", "_place", F.posexplode(F.array_compact(F.array("_text", edited))).alias("_version", "_text")
    )
    signed = weighted_signatures(both, ["_tile", "_place", "_version"], "_text", common=common_draws(docs, text))
    pairs = signed.groupBy("_tile", "_place").agg(
        F.max(F.when(F.col("_version") == 0, F.col("signature"))).alias("signature"),
        F.max(F.when(F.col("_version") == 1, F.col("signature"))).alias("edited_signature"),
    )
    linked = pairs.withColumn("next_signature", F.lead("signature").over(Window.partitionBy("_tile").orderBy("_place")))
    described = ordered.where(F.col("_edge") == 0).select(
        "_tile", "_place", F.col("_id").alias(key), F.length("_text").cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
    )
    return described.join(linked, ["_tile", "_place"]).drop("_tile", "_place")
