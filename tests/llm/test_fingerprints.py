from __future__ import annotations

import hashlib
import random
from collections import Counter
from statistics import mean

from llm_support import make_docs, prose

from pyspark.sql import functions as F

from tallyspark.llm.fingerprints import common_draws, edited_copies, likeness, weighted_signatures


def jaccard(a: str, b: str) -> float:
    x, y = Counter(a.split()), Counter(b.split())
    return sum((x & y).values()) / sum((x | y).values())


def test_collision_rate_is_the_weighted_similarity(spark):
    pairs = []
    for i in range(150):
        words = prose(i, 120).split()
        kept = i % 10 * 12
        pairs.append((i, " ".join(words), " ".join(words[:kept] + prose(500 + i, 120 - kept).split())))
    df = spark.createDataFrame(pairs, "id long, a string, b string")
    left, right = (weighted_signatures(df, ["id"], side).withColumnRenamed("signature", side) for side in "ab")
    got = {r.id: r.near for r in left.join(right, "id").select("id", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = [got[i] - jaccard(a, b) for i, a, b in pairs]
    assert abs(mean(errors)) < 0.02 and mean(map(abs, errors)) < 0.04


def test_collision_rate_counts_repeated_words(spark):
    """Words that occur one to thirty times, with and without the table of common ones."""
    rng, pairs = random.Random(5), []
    for i in range(200):
        a, b = ({w: rng.choice([1, 1, 2, 3, 8, 30]) for w in rng.sample(range(60), 40)} for _ in range(2))
        b |= {w: n for w, n in a.items() if rng.random() < i / 200}
        pairs.append((i, *[" ".join(f"{i}w{w}" for w, n in side.items() for _ in range(n)) for side in (a, b)]))
    df = spark.createDataFrame(pairs, "id long, a string, b string")
    signed = [weighted_signatures(df, ["id"], side, common=common).withColumnRenamed("signature", side) for side, common in (("a", None), ("b", common_draws(df, "b")))]
    got = {r.id: r.near for r in signed[0].join(signed[1], "id").select("id", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = [got[i] - jaccard(a, b) for i, a, b in pairs]
    assert abs(mean(errors)) < 0.01 and mean(map(abs, errors)) < 0.04
    plain = weighted_signatures(df, ["id"], "b").collect()
    assert {r.id: r.signature for r in plain} == {r.id: r.b for r in signed[1].collect()}


def test_edited_copies_borrow_from_the_next_document(spark, odd_texts):
    ids = [3, None, 9, 9, 4, 5, 6, 8, 1, 2, 10]
    docs = make_docs(spark, odd_texts, ids=ids)
    order = sorted(zip(ids, odd_texts, strict=True), key=lambda d: (d[0] is not None, d[0] or 0, (d[1] or "").encode()))
    expected = []
    for i, (key, text) in enumerate(order):
        own, following = text or "", order[(i + 1) % len(order)][1] or ""
        n = len(own) // 4
        expected.append((key or 0, len(own), hashlib.sha256((own[: len(own) - n] + following[:n]).encode()).hexdigest()))
    got = edited_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.n_chars, r.edited_sha256) for r in got) == sorted(expected)
    signatures = {r.doc_id: r.signature for r in got}
    assert signatures[5] == signatures[6]
    assert edited_copies(docs.limit(0)).count() == 0
    alone = edited_copies(make_docs(spark, ["just one text"])).first()
    assert alone.signature == alone.next_signature
