"""Delimited files with headers, quoted fields and lines that others have broken.  All lines are made up for the tests."""

from __future__ import annotations

import csv
import random

from pyspark.sql import functions as F
from orchard.sources.lines import quoted_fields, read_lines


def line(url="http://a.example", urlid="7", text='"x"', category="news", measures=("1", "?", "1e-06") + ("0.5",) * 19, label="1"):
    return "\t".join([url, urlid, text, category, *measures, label])


def test_fields_match_a_csv_reader(spark, tmp_path):
    rng = random.Random(3)
    rows = [["".join(rng.choices('ab"\t ,é', k=rng.randrange(6))) for _ in range(4)] for _ in range(300)]
    path = tmp_path / "fields.txt"
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out, delimiter="\t", lineterminator="\n").writerows(rows)
    got = [r[0] for r in read_lines(spark, str(path)).coalesce(1).select(quoted_fields(F.col("value"))).collect()]
    assert got == rows
