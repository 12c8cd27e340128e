"""Near-duplicate documents by SimHash and a self-join of a binary trie.

A fingerprint is a path of 64 bits in a binary trie. Two subtrees are walked
down together: where they take different branches one more bit differs, and the
pair is dropped as soon as more bits differ than allowed. Sorted fingerprints
are such a trie (a node is a range), so a task walks many node pairs at once.

To spread the walk, the bits are cut into one block more than may differ. Two
fingerprints within reach agree in one block at least, so the walk starts below
that block: every block value is a subtree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import join_per_group, text_function, whole_text
from tallyspark.operators.graph import connected_components
from tallyspark.operators.lineage import cut_lineage

BITS = 64
SEED = 42
SUBTREE_ROWS = 20_000  # fingerprints of one subtree that a task takes at once
_PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the text's word shingles as an unsigned number; 0 without words.

    ASCII letters are lower-cased and words are parted by ASCII white space. A
    bit is set if it is set in over half of the shingles' hashes; a text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)], strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets of each a[i] and b[i]; parent maps every item to the least of its set."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def linked_sets(subtree: np.ndarray, keys: np.ndarray, max_bits: int) -> np.ndarray:
    """For sorted, distinct (subtree, key) rows, the first row of each row's set.

    Rows of one subtree are in one set if a chain of keys leads from one to the
    other in steps of at most ``max_bits`` differing bits.
    """
    n = len(keys)
    parent = np.arange(n)
    edges = np.flatnonzero(np.r_[True, subtree[1:] != subtree[:-1], True])
    low, high = edges[:-1], edges[1:]
    several = high - low > 1
    low, high = low[several], high[several]
    # Node pairs that wait: bit to look at, both ranges, bits that differ so far.
    waiting = [(BITS - 1, low, high, low, high, np.zeros(len(low), np.int8))]
    ones_before: dict[int, np.ndarray] = {}
    while waiting:
        bit, a0, a2, b0, b2, differ = waiting.pop()
        if len(a0) > _PAIRS_AT_ONCE:
            half = len(a0) // 2
            waiting += [(bit, *[x[part] for x in (a0, a2, b0, b2, differ)]) for part in (slice(half), slice(half, None))]
            continue
        # Pairs of single fingerprints that are already in one set add nothing.
        known = (a2 - a0 == 1) & (b2 - b0 == 1) & (parent[a0] == parent[b0])
        a0, a2, b0, b2, differ = (x[~known] for x in (a0, a2, b0, b2, differ))
        if not len(a0):
            continue
        if bit < 0:
            parent = _merge(parent, a0, b0)
            continue
        if bit not in ones_before:
            ones_before[bit] = np.r_[0, np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        ones = ones_before[bit]
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        itself = a0 == b0
        children = [
            (a0, a1, b0, b1, differ),
            (a1, a2, b1, b2, differ),
            (a0, a1, b1, b2, differ + 1),
            *[tuple(x[~itself] for x in (a1, a2, b0, b1, differ + 1))],
        ]
        a0, a2, b0, b2, differ = (np.concatenate(x) for x in zip(*children, strict=True))
        alive = (a2 > a0) & (b2 > b0) & (differ <= max_bits) & ~((a0 == b0) & (a2 - a0 == 1))
        waiting.append((bit - 1, *[x[alive] for x in (a0, a2, b0, b2, differ)]))
    return parent


def _walk(max_bits: int):
    """Link the fingerprints of whole subtrees; rows arrive sorted by subtree and key."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        first = linked_sets(rows["_subtree"].to_numpy(), rows["_key"].to_numpy().view(np.uint64), max_bits)
        moved = first != np.arange(len(rows))
        marks = rows["_mark"].to_numpy()
        return pd.DataFrame({"node": marks[moved], "token": marks[first[moved]]})

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["_subtree"].iloc[-1]
            complete = batch["_subtree"].to_numpy() != last
            if complete.any() or (held and held[-1]["_subtree"].iloc[-1] != last):
                yield links(pd.concat([*held, batch[complete]], ignore_index=True))
                held = []
            held.append(batch[~complete])
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return walk


def link_fingerprints(marks: DataFrame, max_bits: int, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Connect distinct 64-bit fingerprints (column ``mark``) within ``max_bits`` bits.

    Returns ``mark, component`` for every fingerprint that has a neighbour. A
    subtree with more than ``subtree_rows`` fingerprints is dealt out in parts,
    and every two parts meet in one task, so no link is lost and no task grows
    with the data. Each task returns a star per connected set, not its pairs.
    """
    blocks = max_bits + 1
    cuts = [BITS * b // blocks for b in range(blocks + 1)]
    mark = F.col("mark")
    # Turning the bits puts each block in front in turn.
    turned = F.array(*[
        F.struct(
            F.lit(b).alias("block"),
            F.shiftrightunsigned(F.shiftleft(mark, cuts[b]), BITS - cuts[b + 1] + cuts[b]).alias("value"),
            (F.shiftleft(mark, cuts[b]).bitwiseOR(F.shiftrightunsigned(mark, BITS - cuts[b])) if b else mark).alias("key"),
        )
        for b in range(blocks)
    ])
    placed = marks.select("mark", F.explode(turned).alias("t")).select("mark", "t.*")
    large = placed.groupBy("block", "value").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > subtree_rows)
    parts = F.ceil(F.coalesce(F.col("rows"), F.lit(1)) / subtree_rows)
    dealt = join_per_group(placed, large, ["block", "value"]).withColumn("parts", parts.cast("int"))
    own = F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int")
    meetings = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != own),
            lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other),
        )
    )
    subtree = F.xxhash64("block", "value", "meeting")
    rows = dealt.withColumn("meeting", F.explode(meetings)).select(
        subtree.alias("_subtree"), F.col("key").alias("_key"), F.col("mark").alias("_mark")
    )
    stars = (
        rows.repartition("_subtree")
        .sortWithinPartitions("_subtree", "_key")
        .mapInPandas(_walk(max_bits), "node long, token long")
    )
    links = cut_lineage(stars.distinct())
    members = links.unionByName(links.select(F.col("token").alias("node"), "token")).distinct()
    found = connected_components(members.select("node"), members)
    return found.withColumnRenamed("node", "mark")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``key``, ``mark`` (the fingerprint as a signed long), ``row_hash``
    (tells rows of one key apart) and ``component_id``, the smallest key of the
    group, for each row of ``docs``. Missing and empty texts have fingerprint 0.
    A group whose keys are all null has a null id.
    """
    simhash = text_function(
        "long", pa.int64(), lambda: lambda texts: np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)
    )
    body = whole_text(text)
    marked = cut_lineage(docs.select(F.col(key), simhash(body).alias("mark"), F.xxhash64(F.col(key), body).alias("row_hash")))
    distinct = cut_lineage(marked.groupBy("mark").agg(F.min(key).alias("_first")))
    linked = distinct.join(link_fingerprints(distinct.select("mark"), max_bits), "mark", "left").withColumn(
        "component", F.coalesce("component", "mark")
    )
    smallest = linked.groupBy("component").agg(F.min("_first").alias("component_id"))
    classes = linked.join(smallest, "component").select("mark", "component_id")
    return marked.join(classes, "mark")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``."""
    groups = near_duplicates(docs, shingle, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")
    kept = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("mark")).alias("_lone")).agg(F.min(order).alias("_kept"))
    kept = kept.select(F.col("_kept.doc_id").alias("_kept_id"), F.col("_kept.row_hash").alias("_kept_hash"))
    row_hash = F.xxhash64("doc_id", whole_text("text"))
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("doc_id").alias("_id"), row_hash.alias("_row_hash"))
    # The id as well as the hash: among billions of documents two may share a hash.
    # Compared this way, the ids are no join key, and removing repeats needs no second shuffle.
    same_id = F.coalesce(F.col("_id") == F.col("_kept_id"), F.col("_id").isNull() & F.col("_kept_id").isNull())
    same = (F.col("_row_hash") == F.col("_kept_hash")) & same_id
    return rows.join(kept, same, "left_semi").dropDuplicates(["_row_hash", "_id"]).select("_doc.*")
