"""All stages of the corpus pipeline on documents that the test builds."""

from __future__ import annotations

import os

from llm_support import make_docs, prose

import corpus_pipeline


def test_all_stages(spark, scratch_dir, odd_texts):
    secret = prose(900, 80) + " password = hunter2222 "  # made up
    texts = [*odd_texts, secret, *[prose(n, 60 + n % 50) for n in range(200)], *[prose(7, 67)] * 20, prose(901, 30_000)]
    docs = make_docs(spark, texts, sources=[None if n % 10 == 0 else "ab"[n % 2] for n in range(len(texts))])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch_dir)
    rows = result.collect()
    kept = {r.doc_id: r.text for r in rows}
    assert not {t for t in kept.values() if t is None or len(t.split()) < 10}
    assert sum(text == prose(7, 67) for text in kept.values()) <= 1
    assert all(text == texts[key] or "[removed]" in text for key, text in kept.items())
    assert "hunter2222" not in "".join(kept.values())
    assert len(kept) > 100 and {r.source for r in rows} == {None, "a", "b"}

    stages = os.path.dirname(result.inputFiles()[0]).removeprefix("file://")
    assert os.listdir(os.path.dirname(stages)) == [os.path.basename(stages)]


def test_empty_table(spark, scratch_dir):
    make_docs(spark, ["a"]).where("false").write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
