"""Benchmark items that are too short, or too full of numbers and names, for template windows."""

from __future__ import annotations

from orchard.llm.decontamination import leaks


def test_items_without_windows(spark):
    items = ["What is seven times eight?", "3 4 5 6 7 8 9 10 11 12", "Too short now", "", None, "Name the largest planet of our bright sun today please"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = ["He asked: what is SEVEN times eight, and left.", "Count 3 4 5 6 7 8 9 10 11 12 and stop", "what is seven times nine", "too short now", "", None,
            "Count 3 4 5 6 13 8 9 10 14 12", "name the largest planet of our bright sun today please"]
    found = leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (7, 5)}
    assert all(r["coverage"] == 1 for r in found)
