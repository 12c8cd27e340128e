from __future__ import annotations

from collections import Counter

import pytest
from llm_support import make_docs, prose

from tallyspark.llm.mixing import mix_documents, mix_sizes


def slow_targets(sizes: dict, weights=(5, 2, 1), cap=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > cap * sizes[s]}
        if not over:
            return targets | share
        targets |= {s: cap * sizes[s] for s in over}
        left -= sum(cap * sizes[s] for s in over)
        free -= over
    return targets


def test_targets_are_met(spark, odd_texts):
    texts = [*odd_texts[:8], *[prose(i, 5 + i * 7 % 90) for i in range(300)]]
    sources = [[None, "a", "b", "B", "é", "hot", "hot", "hot", "hot"][i % 9] for i in range(len(texts))]
    sources[0], sources[20] = "empty", "tiny"
    docs = make_docs(spark, texts, sources=sources)
    size = [len((t or "").replace(" ", "_").encode().split()) for t in texts]
    by_source = Counter()
    for s, n in zip(sources, size, strict=True):
        by_source[s] += n
    targets = slow_targets(dict(by_source))
    got = sorted(mix_sizes(docs).collect())
    assert [r["size"] for r in got] == size
    taken = Counter()
    for r, s in zip(got, sources, strict=True):
        assert r.source_size == by_source[s] and r.target == pytest.approx(targets[s])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[s] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 2 for s in by_source)
    assert got == sorted(mix_sizes(docs.repartition(5)).collect())

    mixed = mix_documents(docs)
    assert mixed.schema.simpleString() == docs.schema.simpleString()
    words = Counter()
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]
        words[r.source] += len((r.text or "").replace(" ", "_").encode().split())
    longest = {s: max(n for n, t in zip(size, sources, strict=True) if t == s) for s in by_source}
    assert all(abs(words[s] - taken[s]) <= (longest[s] + 1) / 2 or s == "tiny" for s in by_source)
    assert all(words[s] > 0 for s in by_source if taken[s] > 0)


def test_a_fraction_that_rounds_up_keeps_its_source(spark):
    docs = make_docs(spark, ["two words", "three more words"], sources=["a", "b"])
    got = {r.doc_id: r for r in mix_sizes(docs).collect()}
    assert [(got[i].source_size, got[i].taken) for i in (0, 1)] == [(2, 4), (3, 1)]
    assert {r.source for r in mix_documents(docs).collect()} == {"a", "b"}


def test_repeated_and_missing_documents(spark):
    docs = make_docs(spark, ["same words here"] * 6 + [None], ids=[1] * 7, sources=["a"] * 3 + ["b"] * 4)
    assert sum(r.taken for r in mix_sizes(docs).collect()) == pytest.approx(18, abs=6)
    assert mix_sizes(docs.limit(0)).count() == 0
    assert {r.taken for r in mix_sizes(make_docs(spark, [None, ""])).collect()} == {0}
