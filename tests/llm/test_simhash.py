from __future__ import annotations

import re

import numpy as np
import xxhash
from llm_support import make_docs, prose

from tallyspark.llm.simhash import keep_one_of_each, link_fingerprints, near_duplicates


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(marks: list[int], ids: list[int]) -> list[int]:
    """Smallest id within reach of each mark, by comparing all pairs again and again."""
    values, least = np.array(marks, dtype=np.uint64), np.array(ids)
    while True:
        before = least.copy()
        for v in values:
            near = np.bitwise_count(values ^ v) <= 3
            least[near] = least[near].min()
        if (before == least).all():
            return least.tolist()


def test_groups_match_comparing_all_pairs(spark, odd_texts):
    base = prose(3, 300).split()
    edits = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 300, 5)]
    texts = [*odd_texts, " ".join(base), *edits, prose(4, 100), prose(4, 100).upper()]
    docs = make_docs(spark, texts)
    marks = [slow_fingerprint(t) for t in texts]
    got = near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.mark % 2**64, r.component_id) for r in got) == list(
        zip(range(len(texts)), marks, slow_groups(marks, list(range(len(texts)))), strict=True)
    )
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(slow_groups(marks, list(range(len(texts))))))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_large_subtrees_are_dealt_out_without_losing_links(spark):
    rng = np.random.default_rng(3)
    marks = set()
    for _ in range(3):
        centre = int(rng.integers(0, 2**63))
        for _ in range(250):
            mark = centre
            for bit in rng.integers(0, 64, int(rng.integers(0, 7))):
                mark ^= 1 << int(bit)
            marks.add(mark)
    marks = sorted(marks)
    df = spark.createDataFrame([(int(np.uint64(m).view(np.int64)),) for m in marks], "mark long")
    expected = slow_groups(marks, list(range(len(marks))))
    for rows_at_once in (20_000, 40):
        found = {r.mark % 2**64: r.component % 2**64 for r in link_fingerprints(df, 3, rows_at_once).collect()}
        groups = [found.get(m, m) for m in marks]
        assert len(set(zip(groups, expected, strict=True))) == len(set(groups)) == len(set(expected))


def test_rows_without_ids_and_repeated_ids(spark):
    docs = make_docs(spark, [prose(1, 50), prose(1, 50), prose(2, 50), prose(3, 50), prose(3, 50)], ids=[None, 5, None, 7, 7])
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 5), (5, 5), (7, 7), (7, 7)]
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(docs).collect()) == [0, 5, 7]
