"""Periodic runs against a search of all places and periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orchard.llm.lyndon import lyndon_groups
from orchard.llm.periodic_runs import find_runs, periodic_runs


def searched(words):
    """``(start, length, period)`` of every run, by comparing words at each distance."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q < len(words) and words[i] == words[i + q]:
                continue
            whole = i + q - start
            smaller = any(q % d == 0 and words[start : start + whole - d] == words[start + d : start + whole] for d in range(1, q))
            if i > start and whole >= max(6, 4 * q) and not smaller:
                found.append((start, whole, q))
            start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = [rng.randint(1, rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 40))]
    return words[:5] + words[: rng.randint(1, 6)] * rng.randint(0, 7) + words[:2] + words[5:9]


def test_prefixes_are_the_longest_lyndon_words():
    rng = random.Random(3)
    for _ in range(1500):
        words = repetitive(rng)
        lengths, groups = (x[1:-1].tolist() for x in lyndon_groups(np.pad(np.array(words), 1)))
        for i, length in enumerate(lengths):
            later = next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words))
            assert length == later - i
        prefixes = [tuple(words[i : i + n]) for i, n in enumerate(lengths)]
        assert len(set(zip(groups, prefixes))) == len(set(groups)) == len(set(prefixes))


def test_runs_match_the_search():
    rng = random.Random(5)
    for _ in range(5000):
        words = repetitive(rng)
        assert find_runs(np.array(words)) == searched(words)


def test_few_repeats_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.array([1, 1, 1]), repeats=2)


def test_documents_with_runs(spark):
    rng = random.Random(6)
    rows = [" ".join("w%d" % w for w in repetitive(rng)) for _ in range(200)]
    rows += [None, "", " \n", "go " * 30_000, " ".join(map(str, range(50_000))), "a\tb\na b  a b a b", "é é é é é é", "é é é é é é"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id long, text string, runs string, collapsed int")
    found = periodic_runs(docs).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    for text, row in zip(rows, found):
        words = (text or "").split()
        runs = searched(words) if len(words) < 1000 else [(0, 30_000, 1)] if words[0] == "go" else []
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)
    assert periodic_runs(docs.limit(0)).count() == 0
