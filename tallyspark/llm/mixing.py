"""Mixing sources to target weights with a cap on repetition.

Every source has a weight and may be read at most ``max_epochs`` times. Shares of
the total are poured in by weight; a source that would overflow is clamped at its
cap, and its excess is shared among the others by weight until none overflows.
A target is met by whole repetitions of the source plus a seeded sample of its
documents for the fraction that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import WORD, join_per_group, whole_text
from tallyspark.operators.lineage import cut_lineage
from tallyspark.operators.ranking import global_positions

SEED = 20_117
_DIGIT_BITS, _DIGITS = 10, 4  # a document's ticket is a number of 4 digits of 10 bits


def n_words(text: str = "text") -> Column:
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def ticket(key: str = "doc_id", text: str = "text", seed: int = SEED) -> Column:
    """A seeded number that decides which documents the fraction takes first."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 64 - _DIGIT_BITS * _DIGITS)


def cycled_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give ``sources`` the weights in turn, by code point of the name, null last."""
    placed = global_positions(sources, [F.col("source").asc_nulls_last()])
    turn = ((F.col("position") - 1) % len(weights)).cast("int")
    return placed.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double")).drop("position", "rows_total")


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``.

    Targets are in proportion to the weights up to ``max_epochs`` times the
    size, and add up to the sum of all sizes if the caps allow it. Each round
    reduces the sources to one row and clamps at least one more of them.
    """
    cap = F.col("source_size") * float(max_epochs)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        over = F.col("weight") * level > cap
        row = sources.agg(
            F.sum(F.when(over, cap)).alias("held"), F.sum(F.when(~over, F.col("weight"))).alias("free"), F.count_if(over).alias("n")
        ).first()
        if row["n"] == clamped or not row["free"]:
            break
        level, clamped = (total - (row["held"] or 0.0)) / row["free"], row["n"]
    return sources.withColumn("target", F.least(F.col("weight") * level, cap))


def plan_mix(sized: DataFrame, weights: tuple[int, ...], max_epochs: float = 3) -> DataFrame:
    """What the mix takes of each source, from rows of ``source, size, ticket``.

    Returns per source ``source_size``, ``target``, ``epochs`` (whole
    repetitions) and the fraction: documents with a ticket below ``last_ticket``
    come once more, those at it contribute ``part`` of their words. The boundary
    is found digit by digit from sums over at most 1024 values a source, so no
    source is ever sorted or gathered.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    filled = fill_targets(cut_lineage(cycled_weights(sizes, weights)), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    # A fraction that rounds up to the whole source is one more repetition.
    full = (F.col("source_size") > 0) & (F.col("rest") == F.col("source_size"))
    plan = filled.withColumn("epochs", epochs.cast("int")).withColumn("rest", rest).withColumns({
        "last_ticket": F.lit(0).cast("long"),
        "epochs": F.col("epochs") + F.when(full, 1).otherwise(0),
        "rest": F.when(full, 0).otherwise(F.col("rest")).cast("long"),
        "at_last": F.col("source_size"),
    })
    for digit in reversed(range(_DIGITS)):
        shift = digit * _DIGIT_BITS
        open_rows = join_per_group(sized, plan.select("source", "last_ticket"), ["source"]).where(
            F.shiftrightunsigned("ticket", shift + _DIGIT_BITS) == F.col("last_ticket")
        )
        by_digit = open_rows.groupBy("source", F.shiftrightunsigned("ticket", shift).alias("prefix")).agg(F.sum("size").alias("here"))
        running = F.sum("here").over(Window.partitionBy("source").orderBy("prefix"))
        reached = join_per_group(by_digit.withColumn("upto", running), plan, ["source"])
        boundary = reached.where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("here") <= F.col("rest")))
        found = boundary.select(
            "source", "source_size", "target", "epochs",
            F.col("prefix").alias("last_ticket"),
            (F.col("rest") - F.col("upto") + F.col("here")).alias("rest"),
            F.col("here").alias("at_last"),
        )
        # A source without words has no boundary; nothing of it is taken.
        plan = cut_lineage(found.unionByName(plan.where(F.col("source_size") == 0).select(found.columns)))
    part = F.when(F.col("at_last") > 0, F.col("rest") / F.col("at_last")).otherwise(0.0)
    # Whether the document at the boundary is all that the mix takes of its source.
    alone = (F.col("epochs") == 0) & (F.col("rest") > 0) & (F.col("rest") == F.round("target"))
    return plan.select("source", "source_size", "target", "epochs", "last_ticket", part.alias("part"), alone.alias("alone"))


def apply_mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``extra``, the words taken beyond whole repetitions."""
    extra = (
        F.when(F.col("ticket") < F.col("last_ticket"), F.col("size"))
        .when(F.col("ticket") == F.col("last_ticket"), F.floor(F.col("size") * F.col("part") + F.lit(1e-6)))
        .otherwise(0)
        .cast("long")
    )
    return join_per_group(sized, plan, ["source"]).withColumn("extra", extra)


def mix_sizes(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes.

    Needs ``doc_id, source, text``; returns ``doc_id, size, source_size, target,
    taken`` with one row per row of ``docs``. Missing and empty texts have size 0,
    a missing source is a source of its own, and equal rows share a ticket and so
    a fate. The words taken of a source differ from its target by rounding only.
    """
    sized = cut_lineage(docs.select("doc_id", "source", n_words().alias("size"), ticket(seed=seed).alias("ticket")))
    mixed = apply_mix(sized, plan_mix(sized.drop("doc_id"), weights, max_epochs))
    taken = F.col("epochs") * F.col("size") + F.col("extra")
    return mixed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = SEED) -> DataFrame:
    """The mixed corpus itself: ``docs`` with rows repeated or left out.

    Documents stay whole. The one at the boundary of its source's fraction comes once
    more or not, whichever is nearer to the target, but a source never vanishes from the
    mix for that. All columns stay as they are.
    """
    row = docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", "source", "text")
    sized = row.select("_doc", "source", n_words().alias("size"), ticket(seed=seed).alias("ticket"))
    plan = plan_mix(cut_lineage(sized.drop("_doc")), weights, max_epochs)
    at_boundary = (F.col("ticket") == F.col("last_ticket")) & ((F.col("part") >= 0.5) | F.col("alone"))
    copies = F.col("epochs") + F.when((F.col("ticket") < F.col("last_ticket")) | at_boundary, 1).otherwise(0)
    mixed = join_per_group(sized, plan, ["source"]).where(copies > 0)
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select("_doc.*")
