"""Quality rules with robust multivariate outliers.

Plain rules reject texts that are too short or repeat themselves. The others
are judged by several statistics at once: within each language and source the
minimum covariance determinant gives a centre and a covariance that outliers
can't pull, and a document too far from the centre by Mahalanobis distance is
rejected.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import join_per_group, text_function, whole_text
from tallyspark.operators.lineage import cut_lineage

LEAST_WORDS = 10
MOST_REPEATED_PCT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

LEAST_ROWS = 100  # of a group that is estimated by itself
LEAST_FALL = 0.01  # of the logarithm of a determinant, for another step
CORE_SHARE = 0.75  # of a group's rows that the estimate rests on
TAIL = 1e-7  # share of normally distributed documents that would be rejected

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
# Statistics of a text, and the spread that is always allowed, so that a statistic which is
# constant in the core (most texts repeat no line) doesn't turn every other value into an outlier.
ALLOWED_SPREAD = {"word_length": 0.06, "symbols": 0.03, "dup_lines": 0.08, "repeats": 0.05}
STATS = list(ALLOWED_SPREAD)


def text_counts(text: str) -> tuple[int, int, int, int, int, int]:
    """Counts in the order of ``COUNTS``; words are parted by ASCII white space.

    A repeated line has a word and equals an earlier one. Repeated words are
    those in any window of five words that the text holds more than once.
    """
    words = text.encode().split()
    windows = list(zip(*[words[i:] for i in range(REPEAT_WINDOW)], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + REPEAT_WINDOW - max(i, covered)
                covered = i + REPEAT_WINDOW
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
    )


def with_counts(docs: DataFrame, text: str = "text", out: str = "counts") -> DataFrame:
    fields = pa.struct([(c.split()[0], pa.int64()) for c in COUNTS.split(", ")])
    count = text_function(COUNTS, fields, lambda: lambda texts: [text_counts(t) for t in texts])
    return docs.withColumn(out, count(whole_text(text)))


def base_failed(counts: str = "counts") -> Column:
    c = F.col(counts)
    return (c["n_words"] < LEAST_WORDS) | (100 * c["n_repeat_words"] > MOST_REPEATED_PCT * c["n_words"])


def statistics(counts: str = "counts") -> dict[str, Column]:
    """Transformed statistics. Short texts are drawn towards the usual values,
    since a few words say little about a text."""
    c = F.col(counts)
    return {
        "word_length": F.ln((c["word_chars"] + 250) / (c["n_words"] + 50)),
        "symbols": c["n_symbols"] / (c["n_words"] + 10),
        "dup_lines": c["n_dup_lines"] / (c["n_lines"] + 10),
        "repeats": c["n_repeat_words"] / (c["n_words"] + 50),
    }


def _chi2_cdf(x: float, freedom: int) -> float:
    """For an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def _chi2_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, freedom) < share else (low, middle)
    return high


def squared_distance(fit: str = "fit") -> Column:
    """Squared Mahalanobis distance of the columns ``STATS`` from a fit's centre."""
    off = [F.col(s) - F.col(fit)["centre"][i] for i, s in enumerate(STATS)]
    p = len(STATS)
    return sum((off[i] * off[j] * F.col(fit)["inverse"][i * p + j] for i in range(p) for j in range(p)), F.lit(0.0))


def estimation_groups(rows: DataFrame, least_rows: int = LEAST_ROWS) -> DataFrame:
    """The group that estimates each (lang, source): the pair itself if it has
    enough rows, else all small sources of the language, else all that is left."""
    pairs = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < least_rows
    languages = pairs.where(small).groupBy("lang").agg((F.sum("n") >= least_rows).alias("enough"))
    group = (
        F.when(~small, F.to_json(F.array("lang", "source")))
        .when(F.coalesce("enough", F.lit(False)), F.to_json(F.array("lang")))
        .otherwise("[]")
    )
    return join_per_group(pairs, languages, ["lang"]).select("lang", "source", group.alias("group"))


def _invert(moments: DataFrame, scale: float) -> DataFrame:
    """Turn sums over the core into centre, inverse covariance and log-determinant."""
    p = len(STATS)
    spread = np.diag(np.square(list(ALLOWED_SPREAD.values())))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for group, n, sums, products in zip(batch["group"], batch["n"], batch["sums"], batch["products"], strict=True):
                centre = np.array(sums) / n
                covariance = scale * (np.array(products).reshape(p, p) / n - np.outer(centre, centre)) + spread
                rows.append((group, centre, np.linalg.inv(covariance).ravel(), np.linalg.slogdet(covariance)[1]))
            yield pd.DataFrame(rows, columns=["group", "centre", "inverse", "log_det"])

    return moments.mapInPandas(fit, "group string, centre array<double>, inverse array<double>, log_det double")


def fit_groups(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant per ``group`` over the columns ``STATS``.

    Concentration steps for all groups at once: keep the rows nearest to the
    centre, estimate anew from sums over them, and repeat. A group is left alone once
    its own determinant hardly falls, so other groups don't change its result. Only sums and quantile sketches are shuffled, so a group may hold any
    share of the rows. Starts from medians and the allowed spread, which outliers
    don't move. Returns ``group, fit``.
    """
    p = len(STATS)
    core = _chi2_quantile(CORE_SHARE, p)
    scale = CORE_SHARE / _chi2_cdf(core, p + 2)
    start = F.array(*[F.lit(1 / s**2 if i == j else 0.0) for i, s in enumerate(ALLOWED_SPREAD.values()) for j in range(p)])
    fits = rows.groupBy("group").agg(F.array(*[F.percentile_approx(s, 0.5) for s in STATS]).alias("centre"))
    fits = cut_lineage(fits.select("group", "centre", start.alias("inverse"), F.lit(math.inf).alias("log_det")))
    found = fits.where("false")
    while not fits.isEmpty():
        near = join_per_group(rows, fits.select("group", F.struct("centre", "inverse").alias("fit")), ["group"]).where(
            F.col("fit").isNotNull()
        ).select("group", *STATS, squared_distance().alias("d2"))
        reach = near.groupBy("group").agg(F.percentile_approx("d2", CORE_SHARE, 10_000).alias("reach"))
        kept = join_per_group(near, reach, ["group"]).where(F.col("d2") <= F.col("reach"))
        moments = kept.groupBy("group").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(s) for s in STATS]).alias("sums"),
            F.array(*[F.sum(F.col(a) * F.col(b)) for a in STATS for b in STATS]).alias("products"),
        )
        better = _invert(moments, scale).select("group", F.struct("centre", "inverse", "log_det").alias("better"))
        compared = cut_lineage(fits.join(better, "group"))
        falling = F.col("better.log_det") < F.col("log_det") - LEAST_FALL
        found = found.unionByName(compared.where(~falling).drop("better"))
        fits = compared.where(falling).select("group", "better.*")
    return found.select("group", F.struct("centre", "inverse").alias("fit"))


def fit_quality(counted: DataFrame) -> DataFrame:
    """One ``fit`` per (lang, source), from rows of ``lang, source, counts``."""
    sound = counted.where(~base_failed()).select("lang", "source", *[s.alias(n) for n, s in statistics().items()])
    groups = cut_lineage(estimation_groups(sound))
    rows = cut_lineage(join_per_group(sound, groups, ["lang", "source"]).select("group", *STATS))
    return groups.join(fit_groups(rows), "group").drop("group")


def judge(counted: DataFrame, fits: DataFrame, tail: float = TAIL) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows with ``counts``."""
    limit = _chi2_quantile(1 - tail, len(STATS))
    placed = join_per_group(counted, fits, ["lang", "source"]).withColumns(statistics())
    return (
        placed.withColumn("base_failed", base_failed())
        .withColumn("distance", F.sqrt(squared_distance()))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= math.sqrt(limit)))
        .drop("fit", *STATS)
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``doc_id, lang, source, text``.

    Missing and empty texts have no words and fail the plain rules. Missing
    languages and sources are groups of their own. A group with fewer than
    ``LEAST_ROWS`` sound documents says too little about what is usual, so it is
    judged by all small sources of its language, or by all small groups together.
    """
    counted = cut_lineage(with_counts(docs.select("doc_id", "lang", "source", "text")).drop("text"))
    return judge(counted, fit_quality(counted))


def keep_sound(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    counted = with_counts(docs.select(F.struct(*docs.columns).alias("_doc"), "lang", "source", "text")).drop("text")
    fits = fit_quality(cut_lineage(counted.drop("_doc")))
    return judge(counted, fits).where("kept").select("_doc.*")
