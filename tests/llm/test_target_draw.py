"""The draw towards a target, against the same steps in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from orchard.llm.crc import crc32
from orchard.llm.target_draw import draw_like_target, least_covering


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(x.encode()) % 50 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows, target, percent, min_words):
    found = {i: features(t) for i, t in rows}
    counts = [[1] * 50, [1] * 50]
    for count, texts in zip(counts, ([f for _, f in found.values()], [features(t)[1] for t in target])):
        for b in (b for text in texts for b in text):
            count[b] += 1
    source, wanted = counts
    gains = [math.floor(1000 * math.log(t * sum(source) / (s * sum(wanted)))) for s, t in zip(source, wanted)]
    out = {}
    for i, (_, own) in found.items():
        weight = sum(gains[b] for b in own) // len(own) if own else 0
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out[i] = [i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
    able = sorted((i for i in out if found[i][0] >= min_words), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        out[i][4] = rank
    return sorted(out.values())


def test_draw_matches_plain_python(spark):
    rng = random.Random(8)
    words = "Alpha beta, gamma-delta été 漢字 x1 ÉTÉ end. O'Neil".split()
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(40)))) for i in range(400)] + [(400, None), (401, ""), (402, "beta " * 60_000), (403, "z" * 5000 + " gamma" * 30)]
    target = ["gamma delta gamma delta", None, "", "x1 end"]
    docs = spark.createDataFrame([(i, t, 5.0) for i, t in rows], "doc_id long, text string, score double")
    got = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=50, percent=30, min_words=10)
    assert sorted(map(list, got.collect())) == expected(rows, target, 30, 10)


def test_draw_of_rows_without_ids_copies_and_of_nothing(spark):
    text = "one two three four"
    docs = spark.createDataFrame([(None, text)] + [(1, text)] * 4, "doc_id long, text string")
    target = docs.select("text").limit(0)
    assert [r["rank"] for r in draw_like_target(docs, target, percent=50, min_words=2).collect()] == [None] * 5
    assert sorted(r["rank"] or 0 for r in draw_like_target(docs, target, percent=100, min_words=2).collect()) == [0, 1, 2, 3, 4]
    assert draw_like_target(docs.limit(0), target).count() == 0


def test_least_covering_value_with_ties(spark):
    rng = random.Random(2)
    values = sorted(rng.choice([-(2**62), 2**62, *range(-30, 30)]) for _ in range(300))
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 57, 300):
        least = values[wanted - 1]
        assert least_covering(rows, F.col("v"), wanted) == (least, sum(v < least for v in values))
    assert least_covering(rows, F.col("v"), 301) is None


def test_checksums_of_ranges():
    data = np.frombuffer(bytes(random.Random(1).randbytes(5000)), np.uint8)
    starts = np.array([0, 5, 5, 100, 4000])
    ends = np.array([0, 6, 30, 3000, 4040])
    own = crc32(data, starts, ends)
    assert own.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert crc32(data, ends, ends + 7, own).tolist() == [zlib.crc32(data[a : b + 7].tobytes()) for a, b in zip(starts, ends)]
