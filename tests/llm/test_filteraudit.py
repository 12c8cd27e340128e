"""Filter audit against applying all orders of the filters to each document."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from llm_support import DOC_SCHEMA, prose
from pyspark.sql import functions as F

from tallyspark.llm.filteraudit import audit_filters, order_effects, update_counts

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_audit(rows, good, toxic):
    docs = []
    for key, text, part in rows:
        text = text or ""
        words = [w for w in text.translate(str.maketrans("\t\n\x0b\x0c\r", " " * 5)).split(" ") if w]
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in rows),
        }
        docs.append((part or "", {f for f, x in failed.items() if x}, key in good, key in toxic))
    result, shapley = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        left = docs
        for step, own in enumerate(order, 1):
            for part in {d[0] for d in docs}:
                mine, now = [d for d in docs if d[0] == part], [d for d in left if d[0] == part]
                gone = [d for d in now if own in d[1]]
                fails = sum(own in d[1] for d in mine)
                shapley[part, own] += len(gone)
                result[part, order, step] = [
                    len(now) - len(gone), len(gone), fails - len(gone), sum(d[1] == {own} for d in mine),
                    sum(d[2] for d in gone), sum(d[3] for d in gone),
                ]
            left = [d for d in left if own not in d[1]]
    return {at: (*counts, shapley[at[0], at[1][at[2] - 1]]) for at, counts in result.items()}


def make_rows(odd_texts):
    """Texts with many copies in falling and rising order of their ids, and one id on several rows."""
    texts = odd_texts + ["ABC def"] * 20 + ["copy " + prose(2, 250)] * 20 + [prose(n, 190 + n) + " $" * (n % 3 == 0) for n in range(20)]
    ids = list(range(len(texts), 0, -1))
    random.Random(3).shuffle(ids)
    ids[2], ids[15], ids[16], ids[17] = None, 0, 0, 0
    return [(key, text, [None, "", "a", "b"][n % 4]) for n, (key, text) in enumerate(zip(ids, texts))]


def write(spark, rows, path):
    docs = spark.createDataFrame([(key, text, "en", part, 0, "kept", 7) for key, text, part in rows], DOC_SCHEMA)
    docs.coalesce(1).write.mode("append").parquet(path)


def found(result):
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in result.collect()}


def test_audit_equals_plain_orders_whatever_the_batches(spark, scratch_dir, odd_texts):
    rows, path = make_rows(odd_texts), f"{scratch_dir}/documents.parquet"
    for first in range(0, len(rows), 15):
        write(spark, rows[first : first + 15], path)
    good, toxic = set(range(0, 60, 3)), set(range(0, 60, 7))
    labels = spark.createDataFrame([(n, int(n in good), int(n in toxic) or None) for n in range(60)], "doc_id long, quality int, toxic int")
    expected = plain_audit(rows, good, toxic)
    assert found(audit_filters(spark, path, labels, batches=3)) == expected
    assert found(audit_filters(spark, path, labels, batches=1)) == expected


def test_later_files_take_back_earlier_counts(spark, scratch_dir):
    path, folder = f"{scratch_dir}/documents.parquet", f"{scratch_dir}/audit"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = []
    for key, part in ((9, "late"), (5, "middle"), (7, "middle"), (2, "early")):
        rows.append((key, "same words", part))
        write(spark, rows[-1:], path)
        counts = update_counts(spark, path, labels, folder, texts=1)
        assert found(order_effects(counts)) == plain_audit(rows, set(), set())
    again = update_counts(spark, path, labels, folder, texts=1)
    assert again.agg(F.sum("n")).first()[0] == 4


def test_empty_table(spark, scratch_dir):
    write(spark, [], f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark, f"{scratch_dir}/documents.parquet", labels).count() == 0
