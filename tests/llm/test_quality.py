from __future__ import annotations

import re
from collections import Counter

import numpy as np
from llm_support import make_docs, prose
from pyspark.sql import functions as F

from tallyspark.llm.quality import ALLOWED_SPREAD, CORE_SHARE, LEAST_FALL, LEAST_ROWS, STATS, estimation_groups, fit_groups, keep_sound, quality_verdicts, text_counts


def slow_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(lines)


def test_counts_match_a_plain_count(odd_texts):
    for text in [*odd_texts, "a b c d e f a b c d e g", "x\n\nx\r\nx\n \nx | y", "1 2 3 4 5 " * 3]:
        if len(text or "") < 60_000:
            assert text_counts(text or "") == slow_counts(text or "")


def test_outliers_go_and_usual_documents_stay(spark, odd_texts):
    usual = [prose(i, 30 + i % 200) for i in range(400)]
    # Made up: prose broken by symbols, and lists of cells.
    broken = [prose(1000 + i, 80).replace(" ", " ### ") for i in range(60)]
    texts = [*usual, *broken, *odd_texts]
    sources = [("big" if i % 3 else f"s{i % 50}") if i % 11 else None for i in range(len(texts))]
    docs = make_docs(spark, texts, sources=sources)
    kept = {r.doc_id: r.kept for r in quality_verdicts(docs).collect()}
    assert len(kept) == len(texts)
    assert all(kept[i] for i in range(400))
    assert not any(kept[i] for i in range(400, 460))
    assert [kept[460 + i] for i in range(6)] == [False, False, False, False, False, True]
    sound = keep_sound(docs)
    assert sound.schema == docs.schema
    assert sorted(r.doc_id for r in sound.collect()) == [i for i, k in sorted(kept.items()) if k]
    assert quality_verdicts(docs.limit(0)).count() == 0


def slow_fit(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concentration steps for one group; the scale makes a normal sample's core as wide as the sample."""
    def nth(values, share):
        return np.sort(values, axis=0)[int(np.ceil(share * len(values))) - 1]

    reference = np.random.default_rng(0).chisquare(len(STATS), 2_000_000)
    core = reference <= np.quantile(reference, CORE_SHARE)
    scale = len(STATS) / reference[core].mean()
    spread = np.diag(np.square(list(ALLOWED_SPREAD.values())))
    centre, covariance, least = nth(points, 0.5), spread, np.inf
    while True:
        off = points - centre
        distance = np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance), off)
        near = points[distance <= nth(distance, CORE_SHARE)]
        better = near.mean(axis=0), scale * np.cov(near.T, bias=True) + spread
        if np.linalg.slogdet(better[1])[1] >= least - LEAST_FALL:
            return centre, covariance
        (centre, covariance), least = better, np.linalg.slogdet(better[1])[1]


def test_each_group_converges_by_itself(spark):
    rng = np.random.default_rng(6)
    groups = {}
    for n in range(12):
        usual, odd = rng.normal(n, 0.05 * (n + 1), (400, 4)), rng.normal(n + 1 + n % 3, 0.3, (20 * (n % 5), 4))
        groups[f"g{n}"] = np.concatenate([usual, odd])
    rows = [(name, *map(float, p)) for name, points in groups.items() for p in points]
    df = spark.createDataFrame(rows, "group string, " + ", ".join(f"{s} double" for s in STATS))
    together = {r.group: r.fit for r in fit_groups(df).collect()}
    assert set(together) == set(groups)
    for name, points in groups.items():
        centre, covariance = slow_fit(points)
        assert np.allclose(together[name].centre, centre, atol=1e-6)
        assert np.allclose(np.linalg.inv(np.reshape(together[name].inverse, (4, 4))), covariance, rtol=0.01, atol=1e-4)
    alone = fit_groups(df.where(F.col("group") == "g4")).first()
    assert np.allclose(alone.fit.centre, together["g4"].centre, rtol=1e-12)


def test_small_groups_are_judged_together(spark):
    sizes = {("en", "large"): LEAST_ROWS, ("en", "small"): LEAST_ROWS - 1, ("en", "tiny"): 1, ("de", "small"): LEAST_ROWS - 1}
    rows = spark.createDataFrame([key for key, n in sizes.items() for _ in range(n)], "lang string, source string")
    got = {(r.lang, r.source): r.group for r in estimation_groups(rows).collect()}
    assert got == {("en", "large"): '["en","large"]', ("en", "small"): '["en"]', ("en", "tiny"): '["en"]', ("de", "small"): "[]"}
