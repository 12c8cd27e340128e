"""Exact duplicates against a plain grouping in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from llm_support import make_docs
from pyspark.sql import functions as F

from tallyspark.llm.contentsort import duplicate_groups


def plain_groups(rows, keep_largest=True):
    """(id, keep_id, size, digest) of each row, sorted."""
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    pick = max if keep_largest else min
    return sorted(
        ((key, pick((k for k in keys if k is not None), default=None), len(keys), hashlib.sha256(text.encode()).hexdigest())
         for text, keys in groups.items() for key in keys),
        key=str,
    )


def found_groups(result):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.digest) for r in result.collect()), key=str)


@pytest.mark.parametrize("keep_largest", [True, False])
def test_groups_equal_a_plain_grouping(spark, odd_texts, keep_largest):
    # A third of all rows share one text, and others agree in all but their last character.
    texts = odd_texts + ["copied text"] * 300 + [f"{'long opening ' * 20}{n % 250}" for n in range(600)]
    ids = [(n * 7919) % 10_007 for n in range(len(texts))]
    ids[3] = ids[20] = None
    docs = make_docs(spark, texts, ids=ids).repartition(5)
    result = duplicate_groups(docs, keep_largest=keep_largest).cache()
    assert found_groups(result) == plain_groups(zip(ids, texts), keep_largest)
    kept = result.where("kept")
    assert kept.count() == kept.select("digest").distinct().count() == len({t or "" for t in texts})
    assert kept.where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).count() == 0


def test_rows_that_share_a_key_keep_one(spark):
    result = duplicate_groups(make_docs(spark, ["a", "a", "a", None], ids=[4, 4, 2, 4])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in result) == [(2, 4, 3), (4, 4, 1), (4, 4, 3), (4, 4, 3)]
    assert sum(r.kept for r in result) == 2


def test_texts_may_be_compared_after_a_change(spark):
    docs = make_docs(spark, ["One  two", "one two", "one three"])
    result = duplicate_groups(docs, text=F.lower(F.regexp_replace("text", " +", " ")))
    assert sorted((r.doc_id, r.keep_id) for r in result.collect()) == [(0, 1), (1, 1), (2, 2)]


def test_empty_table(spark):
    assert duplicate_groups(make_docs(spark, ["a"]).where("false")).count() == 0
