"""Documents that the tests build."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, size int"
WORDS = "the of to and river stone paper light under green seven cloud window early".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def make_docs(spark, texts: list[str | None], ids=None, langs=None, sources=None):
    """Documents with the given texts; the last two columns have names that operators use themselves."""
    n = len(texts)
    columns = ids or range(n), texts, langs or ["en"] * n, sources or ["a"] * n, [None if t is None else len(t) for t in texts], ["kept"] * n, [7] * n
    return spark.createDataFrame(list(zip(*columns, strict=True)), DOC_SCHEMA)
