"""Licence notices in documents, by Dice similarity of word pairs.

Texts are lower-cased and everything but letters and digits becomes a blank, so line breaks, comment marks and punctuation don't
matter.  A notice may stand anywhere: a run of words is compared with a template by the Dice coefficient, twice the number of different word pairs in common
over the number of pairs of both.

A least similarity t bounds the sizes: with b pairs in a template, a run shares at least b t / (2 - t) of them and has at most
b (2 - t) / t.  So only places where enough of the template's pairs lie close together are compared, and texts without any of a few telling words not at all.

All of it runs as column expressions inside each row, so nothing is shuffled.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.license_texts import TEMPLATES


def _pairs(text: str) -> set[str]:
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def telling_words(templates: list[tuple[str, str]], similarity: float) -> list[str]:
    """Words of which every text that is similar enough to some template has at least one.

    A similar text shares at least b t / (2 - t) of a template's b pairs.  Words are chosen, longest first and those of
    other templates before, until fewer pairs than that are without any of them.
    """
    chosen: set[str] = set()
    for _, text in sorted(templates, key=lambda t: len(t[1])):
        pairs = _pairs(text)
        spare = len(pairs) * similarity / (2 - similarity)
        words = sorted({w for p in pairs for w in p.split()}, key=lambda w: (w not in chosen, -len(w), w))
        mine: set[str] = set()
        for word in words:
            if sum(not mine.intersection(p.split()) for p in pairs) < spare:
                break
            mine.add(word)
        chosen |= mine
    return sorted(chosen)


def _starts_with_enough(mine: Column, t: Column) -> Column:
    """Places in ``mine``, the pairs that a text shares with template ``t``, from which on enough of them lie close together."""
    last = F.size(mine) - t["least"] + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.filter(starts, lambda j: F.element_at(mine, j + t["least"] - 1)["at"] - F.element_at(mine, j)["at"] < t["most"])


def _run_from(mine: Column, t: Column, j: Column) -> Column:
    """The run from shared pair ``j`` on that is most like the template, the shortest of equals."""
    first = F.element_at(mine, j)["at"]
    near = F.filter(F.slice(mine, j, t["most"]), lambda p: p["at"] - first < t["most"])

    def longer(best: Column, p: Column) -> Column:
        common = best["common"] + p["new"]
        similarity = 2 * common / (p["length"] + t["n"])
        better = similarity > best["similarity"]
        return F.struct(common.alias("common"), F.when(better, similarity).otherwise(best["similarity"]).alias("similarity"), F.when(better, p["length"]).otherwise(best["length"]).alias("length"))

    def best_of(window: Column) -> Column:
        # A pair that the run already has adds to its length only.
        steps = F.transform(window, lambda p, i: F.struct((p["at"] - first + 1).alias("length"), (F.array_position(window["number"], p["number"]) == i + 1).cast("int").alias("new")))
        start = F.struct(F.lit(0).alias("common"), F.lit(0.0).alias("similarity"), F.lit(0).alias("length"))
        return F.aggregate(steps, start, longer, lambda best: F.struct(best["similarity"].alias("similarity"), best["length"].alias("length"), t["license"].alias("license"), first.alias("at")))

    return F.transform(F.array(near), best_of)[0]


def license_notices(docs: DataFrame, similarity: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, licenses, notices`` for every document.

    ``notices`` lists ``(similarity, license, text)`` in order of their place, equal ones once; ``text`` has the words as compared.
    Of notices that overlap, the most similar counts, then the longest, then the last by name.  ``licenses`` has the
    names, sorted.  Null and empty texts have none.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity is above 0 and at most 1")
    sized = [(name, sorted(_pairs(text))) for name, text in templates]
    known = F.array(*[F.struct(
        F.lit(name).alias("license"), F.array(*map(F.lit, pairs)).alias("pairs"), F.lit(len(pairs)).alias("n"),
        F.lit(math.ceil(len(pairs) * similarity / (2 - similarity) - 1e-9)).alias("least"),
        F.lit(math.floor(len(pairs) * (2 - similarity) / similarity + 1e-9)).alias("most")) for name, pairs in sized])
    telling = "|".join(telling_words(templates, similarity))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    plain = F.trim(F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " "))
    rows = rows.select("doc_id", F.when(F.lower("text").rlike(f"(?<![a-z0-9])(?:{telling})"), F.split(plain, " ")).otherwise(F.array().cast("array<string>")).alias("words"))
    following = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.transform(F.zip_with("words", following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p, i: F.struct(i.alias("at"), p.alias("pair")))
    rows = rows.select("doc_id", "words", F.filter(pairs, lambda p: p["pair"].isin(sorted({p for _, own in sized for p in own}))).alias("shared"))

    def runs(t: Column) -> Column:
        numbered = F.transform("shared", lambda p: F.struct(p["at"].alias("at"), F.array_position(t["pairs"], p["pair"]).alias("number")))
        mine = F.array(F.filter(numbered, lambda p: p["number"] > 0))
        return F.flatten(F.transform(mine, lambda m: F.transform(_starts_with_enough(m, t), lambda j: _run_from(m, t, j))))

    found = F.filter(F.flatten(F.transform(known, runs)), lambda r: r["similarity"] >= similarity)
    rows = rows.select("doc_id", "words", F.when(F.size("shared") > 0, F.reverse(F.array_sort(found))).alias("found"))

    def apart(chosen: Column, r: Column) -> Column:
        overlaps = F.exists(chosen, lambda c: (r["at"] <= c["at"] + c["length"]) & (c["at"] <= r["at"] + r["length"]))
        return F.when(overlaps, chosen).otherwise(F.concat(chosen, F.array(r)))

    none = F.array().cast("array<struct<similarity:double,length:int,license:string,at:int>>")
    chosen = F.array_sort(F.aggregate(F.coalesce("found", none), none, apart), lambda a, b: a["at"] - b["at"])
    notices = F.array_distinct(F.transform(chosen, lambda r: F.struct(
        r["similarity"].alias("similarity"), r["license"].alias("license"), F.array_join(F.slice("words", r["at"] + 1, r["length"] + 1), " ").alias("text"))))
    rows = rows.select("doc_id", notices.alias("notices"))
    return rows.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
