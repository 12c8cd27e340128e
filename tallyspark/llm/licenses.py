"""Finding licence texts by a positional index of their rarest words.

The words of every licence notice are weighted by inverse document frequency
over the notices, and the rarest of each are stored with their positions. A
document's occurrences of those words are looked up in the index. Words of one
notice that stand at the same distance from their places in the notice support
the same copy of it. A copy with enough of the notice's rare weight is reported
once a mandatory phrase of the notice is found in the document.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import whole_text

# Everything but ASCII letters, digits and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Phrases that name a licence, with the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """A passage to look for, and the phrases that must then stand in the text for each label."""

    text: str
    phrases: dict[str, str]  # by label; patterns over words with one blank between them


def _notice_words(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def _plain(text: str) -> str:
    return " ".join(_notice_words(text))


def _version(number: str) -> str:
    return f"{_plain(number)}(?: 0)?" if "." not in number else _plain(number)


def _named(labels: dict[str, str], *names: str) -> tuple[Notice, ...]:
    """A licence's names; ``labels`` maps each label to its version, however the two are joined."""

    def phrase(name: str, version: str) -> str:
        return f"(?:{name} (?:version |v ?)?{_version(version)}|version {_version(version)} of the {name})" if version else name

    return tuple(Notice(n, {label: phrase(_plain(n), version) for label, version in labels.items()}) for n in names)


def _creative_commons(kind: str, long_kind: str) -> tuple[Notice, ...]:
    return _named({f"cc-{kind.lower()}-{v}": v for v in ("1.0", "2.0", "2.5", "3.0", "4.0")}, f"CC {kind}", f"Creative Commons {long_kind}")


GNU_LICENSES = {
    "GNU General Public License": {"gpl-2.0": "2", "gpl-3.0": "3"},
    "GNU Lesser General Public License": {"lgpl-2.1": "2.1", "lgpl-3.0": "3"},
    "GNU Affero General Public License": {"agpl-3.0": "3"},
}
# Licences that files declare by an identifier alone, such as "SPDX-License-Identifier: BSD-3-Clause".
IDENTIFIERS = {
    "agpl-3.0": "agpl 3 0", "apache-2.0": "apache 2 0", "bsd": "bsd [23] clause", "cc0-1.0": "cc0 1 0", "epl-2.0": "epl 2 0",
    "gpl-2.0": "gpl 2 0", "gpl-3.0": "gpl 3 0", "isc": "isc", "lgpl-2.1": "lgpl 2 1", "lgpl-3.0": "lgpl 3 0", "mit": "mit",
    "mpl-2.0": "mpl 2 0", "unlicense": "unlicense",
}
# Names, file headers and passages of common licences. The full text of a licence holds its name or one of the passages.
NOTICES = (
    *[notice for name, labels in GNU_LICENSES.items() for notice in _named(labels, name)],
    *_named({"gpl-2.0": "2", "gpl-3.0": "3"}, "GPL"),
    *_named({"lgpl-2.1": "2.1", "lgpl-3.0": "3"}, "LGPL"),
    *_named({"agpl-3.0": "3"}, "AGPL"),
    *_named({"gpl-2.0": ""}, "GPLv2"),
    *_named({"gpl-3.0": ""}, "GPLv3"),
    *_named({"lgpl-2.1": ""}, "LGPLv2.1"),
    *_named({"lgpl-3.0": ""}, "LGPLv3"),
    *_named({"agpl-3.0": ""}, "AGPLv3"),
    Notice(
        "as published by the Free Software Foundation",  # the words after it move with the version
        {
            label: f"{_plain(name)} as published by the free software foundation (?:either )?version {_version(version)}"
            for name, labels in GNU_LICENSES.items() for label, version in labels.items()
        },
    ),
    Notice("SPDX-License-Identifier", {label: f"spdx license identifier {name}" for label, name in IDENTIFIERS.items()}),
    # "Apache" alone is also a web server, whose versions look like the licence's.
    *_named({"apache-2.0": "2.0"}, "Apache License"),
    *_named({"apache-2.0": ""}, "Apache 2.0 License", "licensed under Apache 2.0", "License: Apache 2.0"),
    *_named({"mpl-1.1": "1.1", "mpl-2.0": "2.0"}, "Mozilla Public License", "MPL"),
    *_named({"epl-1.0": "1.0", "epl-2.0": "2.0"}, "Eclipse Public License", "EPL"),
    *_creative_commons("BY", "Attribution"),
    *_creative_commons("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    *_named({"cc0-1.0": ""}, "CC0 1.0", "CC0 Public Domain Dedication", "Creative Commons Zero"),
    *_named({"mit": ""}, "MIT License", "License: MIT"),
    *_named({"isc": ""}, "ISC License", "License: ISC"),
    *_named({"bsd": ""}, "BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD"),
    Notice(
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        {"mit": "deal in the software without restriction"},
    ),
    Notice(
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
        {"isc": "for any purpose with or without fee is hereby granted"},
    ),
    Notice(
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        {"bsd": "redistribution and use in source and binary forms"},
    ),
    Notice(
        "This is free and unencumbered software released into the public domain",
        {"unlicense": "free and unencumbered software released into the public domain"},
    ),
)
RARE_WORDS = 8  # per notice
LEAST_SHARE = 0.7  # of a notice's rare weight
ROUNDING = 1e-6


def rare_words(notices: tuple[Notice, ...] = NOTICES, count: int = RARE_WORDS) -> list[tuple[str, int, int, float]]:
    """Postings ``(word, notice, position, weight)`` of each notice's rarest words.

    A word's weights add up over its places, and those of a notice add up to 1.
    """
    texts = [_notice_words(n.text) for n in notices]
    found_in = Counter(w for words in texts for w in set(words))
    postings = []
    for number, words in enumerate(texts):
        idf = {w: math.log((1 + len(texts)) / found_in[w]) for w in words}
        rarest = sorted(idf, key=lambda w: (-idf[w], words.index(w)))[:count]
        places = [(w, i) for i, w in enumerate(words) if w in rarest]
        total = sum(idf[w] for w, _ in places)
        postings += [(w, number, i, idf[w] / total) for w, i in places]
    return postings


def _constant(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def find_copies(docs: DataFrame, keep: list[str] | None, text: str, notices: tuple[Notice, ...], least_share: float) -> DataFrame:
    """One row per text: ``_facts`` about its words and phrases, and ``_copies``, the
    notices whose rare words stand in their places, each with the share of its weight.

    Texts without enough of some notice's rare words go no further; only the others
    are shuffled, to bring their postings together by place.
    """
    keep = docs.columns if keep is None else keep
    postings = rare_words(notices)
    line = F.col("_line")
    words = F.trim(F.regexp_replace(whole_text(F.col("_doc.text")), SEPARATORS, " "))
    any_phrase = "(?i)(?<= )(?=(?:" + "|".join(PHRASES) + ") )"
    pieces = F.col("_pieces")
    n_words = F.when(F.length(line) > 2, _spaces(line) - 1).otherwise(0).cast("long")
    named = F.array(*[F.when(line.rlike(f"(?i) {p} "), F.lit(label)) for p, label in PHRASES.items()])

    rare = _constant(sorted({p[0] for p in postings}), "array<string>")
    text_words = F.split(F.lower(F.trim(line)), " ")
    by_notice: dict[int, Counter] = {}
    for word, notice, _, weight in postings:
        by_notice.setdefault(notice, Counter())[word] += weight
    weighted = [{"notice": n, "words": [{"word": w, "weight": x} for w, x in found.items()]} for n, found in by_notice.items()]

    def weight_found(notice: Column) -> Column:
        return F.aggregate(
            notice["words"], F.lit(0.0), lambda total, w: total + F.when(F.array_contains("_rare", w["word"]), w["weight"]).otherwise(0.0)
        )

    index_by_notice = _constant(weighted, "array<struct<notice:int,words:array<struct<word:string,weight:double>>>>")
    likely = F.transform(F.filter(index_by_notice, lambda n: weight_found(n) >= least_share - ROUNDING), lambda n: n["notice"])
    places = F.filter(F.transform(text_words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda p: F.array_contains(rare, p["word"]))
    scanned = (
        docs.select(F.struct(F.col(text).alias("text"), F.struct(*keep).alias("keep")).alias("_doc"))
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_line", F.concat(F.lit(" "), words, F.lit(" ")))
        .withColumn("_named", F.when(line.rlike("(?i) (?:" + "|".join(PHRASES) + ") "), F.array_sort(F.array_distinct(F.array_compact(named)))))
        .withColumn("_pieces", F.when(F.col("_named").isNotNull(), F.split(line, any_phrase, -1)))
        .withColumn("_rare", F.array_intersect(text_words, rare))
        .withColumn("_likely", F.when(F.size("_rare") > 0, likely).otherwise(F.array().cast("array<int>")))
        .select(
            "_row",
            F.struct(
                F.col("_doc.keep").alias("keep"),
                n_words.alias("n_words"),
                F.when(pieces.isNotNull(), F.size(pieces) - 1).otherwise(0).cast("long").alias("n_phrases"),
                (_spaces(F.get(pieces, F.lit(0))) - 1).cast("long").alias("first_word"),
                (n_words - _spaces(F.get(pieces, F.size(pieces) - 1))).cast("long").alias("last_word"),
                F.coalesce(F.col("_named"), F.array().cast("array<string>")).alias("phrase_labels"),
                F.when(F.size("_likely") > 0, line).alias("line"),
            ).alias("_facts"),
            "_likely",
            F.when(F.size("_likely") > 0, places).alias("_places"),
        )
    )
    facts_type = scanned.schema["_facts"].dataType
    entries = scanned.select(
        "_row",
        "_likely",
        F.explode(F.concat(
            F.array(F.struct(F.col("_facts").alias("facts"), F.lit(None).cast("string").alias("word"), F.lit(None).cast("int").alias("at"))),
            F.coalesce(
                F.transform("_places", lambda p: F.struct(F.lit(None).cast(facts_type).alias("facts"), p["word"].alias("word"), p["at"].alias("at"))),
                F.array(),
            ),
        )).alias("_entry"),
    ).select("_row", "_likely", "_entry.*")
    # The index is bounded by the list of notices, so every task gets a copy.
    index = F.broadcast(docs.sparkSession.createDataFrame(postings, "_word string, notice int, position int, weight double"))
    support = (
        entries.join(index, F.col("word") == F.col("_word"), "left")
        .where(F.col("word").isNull() | F.array_contains("_likely", F.col("notice")))
        .repartition("_row")
        .groupBy("_row", "notice", (F.col("at") - F.col("position")).alias("_shift"))
        .agg(F.least(F.round(F.sum("weight"), 9), F.lit(1.0)).alias("share"), F.first("facts", ignorenulls=True).alias("facts"))
    )
    # The entry that carries a text's facts belongs to no notice.
    copy = F.when(F.col("notice").isNotNull() & (F.col("share") >= least_share), F.struct("notice", "share"))
    return support.groupBy("_row").agg(F.first("facts", ignorenulls=True).alias("_facts"), F.collect_set(copy).alias("_copies"))


def scan_licenses(
    docs: DataFrame, keep: list[str] | None = None, text: str = "text", notices: tuple[Notice, ...] = NOTICES,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """Licences named or quoted in each row of ``docs``.

    Returns the columns ``keep`` (all by default) and ``n_words``, ``n_phrases``
    (places of ``PHRASES``), ``first_word`` and ``last_word`` (where the first
    and last of them start, null without one), ``phrase_labels``,
    ``notice_labels`` (sorted arrays) and ``score``, the largest share of a
    reported notice's rare weight found in one copy, 0 without one. Missing and
    empty texts have no words. Repeated rows stay separate.

    A notice's phrases are looked for only in texts that hold a copy of it.
    """
    copies = find_copies(docs, keep, text, notices, least_share)
    found = F.col("_copies.notice")
    verified = F.array_compact(F.array(*[
        F.when(F.array_contains(found, i) & F.col("_facts.line").rlike(f"(?i) {phrase} "), F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label")))
        for i, notice in enumerate(notices) for label, phrase in notice.phrases.items()
    ]))
    none = F.array().cast("array<struct<notice:int,label:string>>")
    shares = F.transform(F.filter("_copies", lambda c: F.array_contains(F.col("_verified.notice"), c["notice"])), lambda c: c["share"])
    return copies.withColumn("_verified", F.when(F.size("_copies") > 0, verified).otherwise(none)).select(
        "_facts.keep.*",
        *[f"_facts.{c}" for c in copies.schema["_facts"].dataType.names if c not in ("keep", "line")],
        F.array_sort(F.array_distinct(F.col("_verified.label"))).alias("notice_labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"),
    )
