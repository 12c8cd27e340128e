from __future__ import annotations

import random
import re
from collections import defaultdict

from llm_support import make_docs

from tallyspark.llm.licenses import LEAST_SHARE, NOTICES, PHRASES, find_copies, rare_words, scan_licenses


def expected(text: str | None) -> tuple:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        wanted = phrase.split()
        here = [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
        places += here
        labels |= {label} if here else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(labels)


def test_phrases_and_their_places(spark, odd_texts):
    texts = [*odd_texts, "MIT License", "see the MIT-License: cc by, CC BY; Apache\nLicense", "emit license", "mit licenses", "K mit license é mit license", "MIT LICENSE " * 3000]
    got = {r.doc_id: r for r in scan_licenses(make_docs(spark, texts), ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrase_labels) == expected(text), text and text[:40]


def test_notices_in_other_words(spark):
    header = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the {} as published by\n"
        "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    )
    wanted = {
        "Released under the GNU General Public License, version 3": "gpl-3.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.": "gpl-3.0",
        "You may copy it under version 2 of the GNU General Public License.": "gpl-2.0",
        header.format("GNU General Public License", "3"): "gpl-3.0",
        header.format("GNU Lesser General Public License", "2.1"): "lgpl-2.1",
        header.format("GNU Affero General Public License", "3"): "agpl-3.0",
        "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "CC0 1.0 Universal": "cc0-1.0",
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
        "Photos: CC BY-SA 3.0": "cc-by-sa-3.0",
        "This code is covered by the Mozilla Public License, version 2.0.": "mpl-2.0",
        "The general public needs no license, version 3 or not": None,
        "Server: Apache 2.0.63 (Unix)": None,
        "// SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "This module is licensed under Apache 2.0.": "apache-2.0",
        "Der Vertrag kommt mit einer License zustande": None,
    }
    got = {r.doc_id: r.notice_labels for r in scan_licenses(make_docs(spark, list(wanted)), ["doc_id"]).collect()}
    assert [got[i] for i in range(len(wanted))] == [[label] if label else [] for label in wanted.values()]


def test_notices_need_their_rare_words_in_place_and_their_phrases(spark):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction"
    )
    texts = [
        f"x y z {grant}.", grant.replace("without restriction", "within reason"), " ".join(reversed(grant.split())),
        "Licensed under the Apache License, Version 2.0", "the apache license version 2 0", "Released under the MIT License. " + grant,
    ]
    got = {r.doc_id: r for r in scan_licenses(make_docs(spark, texts)).collect()}
    assert [got[i].notice_labels for i in range(len(texts))] == [["mit"], [], [], ["apache-2.0"], ["apache-2.0"], ["mit"]]
    assert got[0].score == 1 and got[1].score == 0 and got[0]["size"] == 7


def test_texts_without_a_notice_hold_no_copies(spark):
    texts = [None, "", "plain words", "no license needed", "under the MIT License"]
    rows = find_copies(make_docs(spark, texts), ["doc_id"], "text", NOTICES, LEAST_SHARE).collect()
    got = {r._facts.keep.doc_id: {NOTICES[c.notice].text for c in r._copies} for r in rows}
    assert got == {0: set(), 1: set(), 2: set(), 3: set(), 4: {"MIT License", "License: MIT"}}  # "MIT" alone weighs enough


def test_labels_equal_a_plain_search(spark):
    """Whole, cut, shuffled and reworded notices between other words, looked for at every place."""
    rng = random.Random(6)
    texts = []
    for notice in NOTICES:
        words = notice.text.split()
        versions = ["2", "version 3", "v2.0", "4.0", ""]
        texts += [f"x {notice.text} {rng.choice(versions)} y", " ".join(words[: len(words) * 2 // 3]), f"see version 2 of the {notice.text}, {rng.choice(texts or [''])}"]
        texts.append(" ".join(rng.sample(words, len(words))))
        gap = rng.randrange(len(words) + 1)
        texts.append(" ".join([*words[:gap], "really", *words[gap:]]))
    postings = defaultdict(list)
    for word, notice, position, weight in rare_words():
        postings[word].append((notice, position, weight))

    def plain(text: str) -> tuple[list[str], float]:
        words = re.findall(r"[a-z0-9]+", text.lower())
        shares: dict = defaultdict(float)
        for at, word in enumerate(words):
            for notice, position, weight in postings[word]:
                shares[notice, at - position] += weight
        found = [
            (label, share) for (notice, _), share in shares.items() if share >= LEAST_SHARE
            for label, phrase in NOTICES[notice].phrases.items() if re.search(f" {phrase} ", f" {' '.join(words)} ")
        ]
        return sorted({label for label, _ in found}), max((share for _, share in found), default=0.0)

    got = {r.doc_id: r for r in scan_licenses(make_docs(spark, texts), ["doc_id"]).collect()}
    labelled = 0
    for i, text in enumerate(texts):
        labels, score = plain(text)
        assert got[i].notice_labels == labels and abs(got[i].score - score) < 1e-6, text
        labelled += bool(labels)
    assert len(texts) // 3 < labelled < len(texts)
