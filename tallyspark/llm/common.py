"""What several corpus operators share: word patterns, reads and small joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.lineage import cut_lineage
from tallyspark.sources.tables import table_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

BROADCAST_ROWS = 100_000
ROWS_AT_ONCE = 256
TEXTS_PER_BATCH = 1_000
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a corpus table with the columns its files declare."""
    return spark.read.parquet(table_path(base_dir, name))


def whole_text(column: str | Column) -> Column:
    """The text itself; a missing text counts as an empty one."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def join_per_group(rows: DataFrame, groups: DataFrame, keys: list[str], broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Attach one row per group to each of its rows; null keys match null.

    The group table is materialised and counted: up to ``broadcast_rows`` it is
    broadcast, so a group with a third of all rows costs no shuffle. A larger
    table goes through a shuffled join, where adaptive execution splits the
    hot groups.
    """
    groups = cut_lineage(groups.select(*[F.col(k).alias(f"_group_{k}") for k in keys], *[c for c in groups.columns if c not in keys]))
    if groups.count() <= broadcast_rows:
        groups = F.broadcast(groups)
    same = F.lit(True)
    for key in keys:
        same = same & rows[key].eqNullSafe(groups[f"_group_{key}"])
    return rows.join(groups, same, "left").drop(*[f"_group_{k}" for k in keys])


def send_small_batches() -> None:
    """Send Python at most 1,000 rows at a time.

    Spark's default of 10,000 suits short rows; so many texts would take tens of
    megabytes per task on both sides. A smaller setting of the session stays.
    """
    conf = SparkSession.active().conf
    if int(conf.get(ARROW_ROWS)) > TEXTS_PER_BATCH:
        conf.set(ARROW_ROWS, str(TEXTS_PER_BATCH))


def text_function(returns: str, arrow_type: pa.DataType, make: Callable[[], Callable[[list[str]], Sequence]]):
    """A column function that runs Python over texts, a few hundred at a time.

    ``make`` is called once per task and returns a function from a list of texts
    to one value each, tuples for a struct. Only that many texts are Python
    objects at a time, however many rows Spark sends together.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            parts = [
                pa.array(work(batch.slice(first, ROWS_AT_ONCE).to_pylist()), type=arrow_type)
                for first in range(0, len(batch), ROWS_AT_ONCE)
            ]
            yield pa.concat_arrays(parts) if parts else pa.array([], type=arrow_type)

    send_small_batches()
    return F.arrow_udf(run, returns)
