"""How text filters act on each other when applied in different orders.

Whether a filter fails a document depends on the document alone, so the audit counts
documents per combination of failed filters and derives every order from those counts.
The exception is the filter for repeats, which fails a text once a document with a
smaller id has it. Files are therefore read as a stream: state keeps the smallest id of
every text, and when a smaller one arrives, the former holder is taken out of the count
it was in and put where repeats belong. New files update the same counts later.
"""

from __future__ import annotations

import itertools
import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyspark.llm.common import text_function, whole_text
from tallyspark.operators.lineage import checkpoint_dir
from tallyspark.session import ROCKSDB_STATE_STORE

# Filters by letter; a document's code has one bit per failed filter and two for its labels.
SHORT, POOR, CAPITALS, SYMBOLS, REPEAT = FILTERS = [1 << i for i in range(5)]
LETTERS = "ABCDE"
GOOD, TOXIC = 32, 64

LEAST_WORDS = 200
LEAST_DISTINCT_PCT = 50
MOST_CAPITALS_PCT = 2
SYMBOL = re.compile(r"[#$%&*|]")
CAPITAL_LETTERS = bytes(range(ord("A"), ord("Z") + 1))

TEXTS_PER_GROUP = 64  # texts whose state is read and written together
TEXTS_AT_ONCE = 50_000
# State may outgrow memory; its many small stores shouldn't reserve disk space in advance.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def failed_filters(text: str) -> int:
    """Code of the filters that a text fails by itself."""
    raw = text.encode()
    words = raw.split()  # at ASCII white space
    capitals = len(raw) - len(raw.translate(None, CAPITAL_LETTERS))
    return (
        SHORT * (len(words) < LEAST_WORDS)
        | POOR * (100 * len(set(words)) < LEAST_DISTINCT_PCT * len(words))
        | CAPITALS * (100 * capitals > MOST_CAPITALS_PCT * len(text))
        | SYMBOLS * bool(SYMBOL.search(text))
    )


def _settle(holders: dict, rows: Iterator[tuple], settled: Counter) -> None:
    """Keep the rows with the smallest id of each text in ``holders`` and count all
    others in ``settled``. Rows without an id neither repeat a text nor are repeated."""
    for text, key, part, code, n in rows:
        least = holders.get(text)
        if key is None:
            settled[part, code] += n
        elif least is None or key < least[0]:
            holders[text] = key, Counter({(part, code): n})
            for (part, code), n in least[1].items() if least else ():
                settled[part, code | REPEAT] += n
        elif key == least[0]:
            holders[text] = key, least[1] + Counter({(part, code): n})
        else:
            settled[part, code | REPEAT] += n


ROW = "bucket long, digest binary, id long, part string, code int, n long"


def _combine(buckets: int):
    """Reduce each task's rows to one candidate per text and a few counts, so that a
    text with many copies reaches its state as one row per task."""

    def flush(holders: dict, settled: Counter) -> pa.RecordBatch:
        first = TaskContext.get().partitionId()
        rows = [(int.from_bytes(t[:7], "big") % buckets, t, key, p, c, n) for t, (key, m) in holders.items() for (p, c), n in m.items()]
        rows += [((first + i) % buckets, None, None, p, c, n) for i, ((p, c), n) in enumerate(settled.items())]
        names = [column.split()[0] for column in ROW.split(", ")]
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, settled = {}, Counter()
        for batch in batches:
            _settle(holders, zip(*[c.to_pylist() for c in batch.columns], itertools.repeat(1)), settled)
            if len(holders) > TEXTS_AT_ONCE:
                yield flush(holders, settled)
                holders, settled = {}, Counter()
        if holders or settled:
            yield flush(holders, settled)

    return run


STATE = "digests array<binary>, ids array<long>, parts array<string>, codes array<int>, counts array<long>"


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counts from new rows and the smallest ids known so far."""
    before: dict = {}
    if state.exists:
        for text, least, part, code, n in zip(*state.get, strict=True):
            before.setdefault(bytes(text), (least, Counter()))[1][part, code] = n
    holders, changes = dict(before), Counter()
    for frame in frames:
        ids = [None if pd.isna(i) else int(i) for i in frame["id"]]
        _settle(holders, zip(frame["digest"], ids, frame["part"], frame["code"].tolist(), frame["n"].tolist()), changes)
    for text, (_, members) in holders.items():
        if members is not before.get(text, (None, None))[1]:
            changes.update(members)
            changes.subtract(before[text][1] if text in before else {})
    entries = [(text, least, p, c, n) for text, (least, members) in holders.items() for (p, c), n in members.items()]
    state.update(tuple(map(list, zip(*entries, strict=True))) if entries else ([], [], [], [], []))
    yield pd.DataFrame([(p, c, n) for (p, c), n in changes.items() if n], columns=["part", "code", "change"])


def update_counts(
    spark: SparkSession, docs_path: str, labels: DataFrame, folder: str, texts: int, files_per_batch: int = 1_000
) -> DataFrame:
    """Count the documents of all files not read before, and return all counts so far.

    ``docs_path`` is a Parquet file or a folder of them, with ``doc_id, text, source``; ``labels`` has
    ``doc_id, quality, toxic``. Progress, state and counts live in ``folder``, so a run
    that was interrupted goes on where it stopped. ``texts``, the expected number of
    texts, sets how finely state is split and must stay the same for a folder. Returns
    ``part, code, n``: documents per source and combination of failed filters and labels.
    """
    buckets = max(1, texts // TEXTS_PER_GROUP)
    judge = text_function("int", pa.int32(), lambda: lambda batch: [failed_filters(t) for t in batch])
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("_good"),
        F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("_toxic"),
    )
    stream = spark.readStream.schema(spark.read.parquet(docs_path).schema).option("maxFilesPerTrigger", files_per_batch)
    folder_of_docs, _, name = docs_path.rpartition("/")
    pattern = f"{folder_of_docs}/{{{name}}}"  # streams take a plain path for a folder, but a pattern may name a file
    text = whole_text("text")
    rows = stream.parquet(pattern).select(
        F.unhex(F.sha2(text, 256)).alias("digest"), "doc_id", F.coalesce("source", F.lit("")).alias("part"), judge(text).alias("code")
    )
    code = F.col("code") + F.coalesce("_good", F.lit(0)) + F.coalesce("_toxic", F.lit(0))
    labelled = rows.join(marks, F.col("doc_id") == F.col("_id"), "left").select("digest", F.col("doc_id").cast("long"), "part", code.cast("int"))
    changes = (
        labelled.mapInArrow(_combine(buckets), ROW)
        .groupBy("bucket")
        .applyInPandasWithState(_update, "part string, code int, change long", STATE, "update", GroupStateTimeout.NoTimeout)
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("part", "code").agg(F.sum("change").alias("change"))
        sums.write.mode("overwrite").parquet(f"{folder}/counts/batch={batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{folder}/progress")
    former = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for name, value in former.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    stored = spark.read.schema("part string, code int, change long, batch long").parquet(f"{folder}/counts")
    return stored.groupBy("part", "code").agg(F.sum("change").alias("n")).where(F.col("n") != 0)


def order_effects(counts: DataFrame) -> DataFrame:
    """What each filter removes at each place of all 120 orders, per part.

    Only the filter and the set of those before it matter, so documents are summed over
    these 80 cases before the orders are listed. ``shapley`` sums a filter's removals
    over all orders: a document that fails k filters is removed by each in 120/k of them.
    """
    places: dict[tuple[int, int], list] = {}
    for order in itertools.permutations(range(5)):
        for step, own in enumerate(order):
            before = sum(FILTERS[i] for i in order[:step])
            places.setdefault((FILTERS[own], before), []).append({"filter_order": "".join(LETTERS[i] for i in order), "step": step + 1})

    def constant(value: list, kind: str) -> Column:
        return F.from_json(F.lit(json.dumps(value)), kind)

    case = constant([{"own": own, "before": before} for own, before in places], "array<struct<own:int,before:int>>")
    cases = counts.select("part", "code", "n", F.posexplode(case).alias("number", "case")).select("part", "code", "n", "number", "case.*")
    failed = F.col("code").bitwiseAND(sum(FILTERS))
    fails = F.col("code").bitwiseAND(F.col("own")) > 0
    reached = F.col("code").bitwiseAND(F.col("before")) == 0

    def total(condition: Column, n: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(n) if isinstance(n, str) else n).otherwise(0)).cast("long")

    removed = fails & reached
    sums = cases.groupBy("part", "number").agg(
        total(~fails & reached).alias("kept"),
        total(removed).alias("removed"),
        total(fails & ~reached).alias("redundant"),
        total(failed == F.col("own")).alias("unique_fails"),
        total(removed & (F.col("code").bitwiseAND(GOOD) > 0)).alias("good_lost"),
        total(removed & (F.col("code").bitwiseAND(TOXIC) > 0)).alias("toxic_lost"),
        total(fails, F.expr("n * 120 div greatest(bit_count(code & 31), 1)")).alias("shapley"),
    )
    steps = F.explode(F.get(constant(list(places.values()), "array<array<struct<filter_order:string,step:int>>>"), F.col("number")))
    return sums.withColumn("at", steps).select(
        "part", "at.filter_order", "at.step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(spark: SparkSession, docs_path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """Audit all documents of ``docs_path`` at once, in about ``batches`` steps.

    Missing texts are empty, missing sources are the part ``''``, and documents without
    an id never count as repeats.
    """
    docs = spark.read.parquet(docs_path)
    files = -(-len(docs.inputFiles()) // batches)
    folder = f"{checkpoint_dir(spark)}/filter-audit-{uuid.uuid4().hex}"
    return order_effects(update_counts(spark, docs_path, labels, folder, docs.count(), files))
