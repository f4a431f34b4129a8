"""Licence notices wherever they stand, against a brute-force search over all runs of words."""

from __future__ import annotations

import random
import re

from orchard.llm.license_texts import TEMPLATES
from orchard.llm.licenses import _pairs, license_notices


def scan(spark, rows):
    found = license_notices(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    return [r for r in sorted(found, key=lambda r: r["doc_id"])]


def test_places(spark):
    full = dict(TEMPLATES)
    comment = "/*\n * " + "\n * ".join(re.findall(r".{1,60}(?:\s|$)", full["MIT"])) + "\n */\nint main() {}"
    rows = {
        "We like it. Released under the MIT License. So there.": ["MIT"],
        comment: ["MIT"],
        "word " * 30_000 + "Licensed under the Apache License, Version 2.0. " + "word " * 30_000: ["Apache-2.0"],
        "Intro. " + full["Unlicense"] + " Then: licensed under CC BY 4.0": ["CC-BY-4.0", "Unlicense"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "The license was released under pressure, and the MIT students sang.": [],
        "license": [],
        "": [],
    }
    assert [r["licenses"] for r in scan(spark, rows)] == list(rows.values())
    assert scan(spark, [None])[0]["notices"] == []


def test_equal_to_brute_force(spark):
    # Texts made up of pieces of templates, changed words and other prose.
    rng = random.Random(3)
    short = [t for t in TEMPLATES if len(_pairs(t[1])) < 30]
    vocabulary = "the software license of under this permission any use mit work river".split()
    rows = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 4)):
            words += rng.choices(vocabulary, k=rng.randrange(12))
            own = rng.choice(short)[1].split()
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            words += own
        rows.append(" ".join(words))
    for text, row in zip(rows, scan(spark, rows)):
        words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
        best = 0.0
        for _, template in TEMPLATES:
            pairs = _pairs(template)
            for i in range(len(words)):
                seen = set()
                for j in range(i + 1, min(len(words), i + 2 * len(pairs))):
                    seen.add(f"{words[j - 1]} {words[j]}")
                    best = max(best, 2 * len(seen & pairs) / (j - i + len(pairs)))
        assert bool(row["notices"]) == (best >= 0.8), text
        if row["notices"]:
            assert abs(max(n["similarity"] for n in row["notices"]) - best) < 1e-9, text
