"""Exact duplicates by sorting texts.

The rows are range-partitioned and sorted by their text, so copies lie side by
side; each row is compared in full with the one before it, and the first of a run
of equal texts stays. Sampled split points hold the opening of a text and a digest
in place of the rest, which keeps them short, and the row's id, which spreads the
copies of one text over as many partitions as they fill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import send_small_batches, whole_text
from tallyspark.operators.lineage import cut_lineage

OPENING_CHARS = 32


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe each run of equal texts in a sorted partition on all of its rows.

    Of the run still open only ids, digests and one text are held. The first and the
    last run may go on in the partitions beside this one, so they carry an ``edge``
    number, and the text on their first row.
    """
    part = TaskContext.get().partitionId()
    held: list[pa.Table] = []
    held_text, closed = None, 0

    def close(starts: np.ndarray, first_text: str, last: bool) -> Iterator[pa.RecordBatch]:
        """Emit the held rows, in which runs begin at ``starts``; the last run comes alone."""
        rows = pa.concat_tables(held)
        sizes = np.diff(np.append(starts, len(rows)))
        run = np.repeat(np.arange(len(starts)), sizes)
        at_edge = (run == 0) & (last or closed == 0)
        described = pa.table({
            "id": rows["id"],
            "digest": rows["digest"],
            "keep_id": rows["id"].take(pa.array(starts[run])),
            "group_size": sizes[run],
            "kept": np.isin(np.arange(len(rows)), starts),
            "edge": pa.array(np.full(len(rows), 2 * part + (closed > 0)), mask=~at_edge),
            "edge_text": pa.array([first_text if at_edge[0] else None], pa.string()).take(pa.array(np.arange(len(rows)), mask=np.arange(len(rows)) > 0)),
        })
        yield from described.to_batches(max_chunksize=10_000)

    for batch in batches:
        if not len(batch):
            continue
        text, slim = batch["text"], pa.table({"id": batch["id"], "digest": batch["digest"]})
        first_text, before = text[0].as_py(), sum(map(len, held))
        changed = pc.not_equal(text.slice(1), text.slice(0, len(text) - 1)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.append(before > 0 and first_text != held_text, changed))
        if len(cuts):
            held.append(slim.slice(0, cuts[-1]))
            yield from close(np.append(0, cuts[:-1] + before), held_text if before else first_text, last=False)
            closed += len(cuts)
            held, slim = [], slim.slice(cuts[-1])
        held.append(slim)
        held_text = text[len(text) - 1].as_py()
    if held:
        yield from close(np.array([0]), held_text, last=True)


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str | Column = "text", keep_largest: bool = True) -> DataFrame:
    """Group the rows of ``docs`` whose texts are identical.

    ``text`` may be an expression, for texts that count as equal after a change.
    Returns one row per row: ``key``, ``digest`` (SHA-256 of the text), ``keep_id``
    (the largest or smallest key of the group), ``group_size`` and ``kept``, which is
    true for one row of each group. A missing text equals an empty one. Rows without
    a key lose to all others; of rows that share the winning key one stays.
    """
    send_small_batches()
    body = whole_text(text)
    rows = docs.select(F.col(key).alias("id"), body.alias("text"), F.sha2(body, 256).alias("digest"))
    winner_first = F.col("id").desc_nulls_last() if keep_largest else F.col("id").asc_nulls_last()
    order = [F.substring("text", 1, OPENING_CHARS), F.col("digest"), winner_first]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[key].dataType.simpleString()
    schema = f"id {id_type}, digest string, keep_id {id_type}, group_size long, kept boolean, edge long, edge_text string"
    runs = cut_lineage(rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(_runs, schema))

    # Runs at partition edges, two per partition at most, are joined up by their texts.
    same_text = Window.partitionBy("edge_text")
    edges = runs.where(F.col("edge_text").isNotNull()).select(
        F.col("edge").alias("_edge"),
        F.sum("group_size").over(same_text).alias("_size"),
        F.min(F.struct("edge", "keep_id")).over(same_text).alias("_first"),
    )
    first = F.col("_first")
    return runs.join(F.broadcast(edges), F.col("edge") == F.col("_edge"), "left").select(
        F.col("id").alias(key),
        "digest",
        F.when(first.isNull(), F.col("keep_id")).otherwise(first["keep_id"]).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("kept") & (first.isNull() | (F.col("edge") == first["edge"]))).alias("kept"),
    )
