"""Cutting text into words with bounded memory."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from orchard.functions import text


def test_words_of_many_texts_are_handed_on_in_parts(spark, monkeypatch):
    texts = pd.Series(["词" * 300, None, "", "词" * 5000] * 50)
    monkeypatch.setattr(text, "CUT_CHARS", 1000)
    parts = list(text._cut_parts(texts))
    assert pd.concat(parts).equals(texts)
    assert max(p.str.len().fillna(0).iloc[1:].sum() for p in parts) <= 1000 and len(parts) >= 50
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts.where(texts.notna(), None))], "i int, t string").coalesce(1)
    got = {r["i"]: r["w"] for r in rows.select("i", text.segment(rows["t"], ["词词"]).alias("w")).collect()}
    assert [None if got[i] is None else len(got[i]) for i in range(4)] == [150, None, 0, 2500] and len(got) == 200


def test_few_bytes_of_a_batch_become_python_objects(monkeypatch):
    monkeypatch.setattr(text, "PART_BYTES", 1000)
    for kind in (pa.string(), pa.binary()):
        batch = pa.array(["a" * 300, None, "", "b" * 5000] * 50, kind)
        parts = list(text.array_parts(batch))
        assert pa.concat_arrays(parts) == batch
        assert max(sum(len(v or "") for v in p.to_pylist()[1:]) for p in parts) <= 1000
    assert [len(p) for p in text.array_parts(batch[:0])] == [0]
