"""Personal data in texts: patterns with checks, and a skip-chain field for what they miss.

The patterns find e-mail addresses, IPv4 addresses, payment cards and international phone numbers.  The field learns from
their finds, in at most ``max_texts`` documents, how such tokens look and what stands around them.  It adds
mentions that the patterns don't take, such as a phone number repeated without its country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.llm.bytetext import blocks
from orchard.llm.skip_chain import SkipChain, graph

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]

_LOCAL = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails at the first digit of a run fails at the others too.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """Whether a number's last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all finds, in order; matches of one kind don't overlap."""
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            found.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                found.append((match.start(), 1, match.end()))
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
        for match in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _labels(nodes, spans: list[list[Span]]) -> np.ndarray:
    """The kind, counted from 1, of the span that each node overlaps, or 0."""
    labels = np.zeros(len(nodes.owner), np.int64)
    first = np.searchsorted(nodes.owner, np.arange(len(spans) + 1))
    for k, own in enumerate(spans):
        places = nodes.places[first[k] : first[k + 1]]
        for start, kind, end in own:
            a, b = np.searchsorted(places[:, 1], start, "right"), np.searchsorted(places[:, 0], end)
            labels[first[k] + a : first[k] + b] = kind + 1
    return labels


def train(texts: list[str]) -> SkipChain:
    """Fit the field on the patterns' finds; other mentions of what they found count as found."""
    nodes = graph(texts)
    truth = _labels(nodes, [pattern_spans(t) for t in texts])
    for a, b in nodes.far:
        truth[a] = truth[b] = truth[a] or truth[b]
    return SkipChain.fit(nodes, truth, 1 + len(KINDS))


def added_spans(texts: list[str], spans: list[list[Span]], field: SkipChain, least: float = 0.9) -> list[list[Span]]:
    """Mentions that the field believes in and that touch no pattern's find; neighbours of one kind are one mention."""
    nodes = graph(texts)
    added: list[list[Span]] = [[] for _ in texts]
    shares = field.beliefs(nodes)
    taken, kinds = _labels(nodes, spans), shares.argmax(1) if len(shares) else np.zeros(0, np.int64)
    joined = set(nodes.near[:, 1].tolist())
    last = -2
    for node in np.flatnonzero((taken == 0) & (kinds > 0) & (shares.max(1, initial=0) >= least)).tolist():
        own, kind = added[nodes.owner[node]], int(kinds[node]) - 1
        start, end = nodes.places[node].tolist()
        token = texts[nodes.owner[node]][start:end]
        start, end = start + len(token) - len(token.lstrip(".,;:!?[]<>\"'#$%&*|")), end - len(token) + len(token.rstrip(".,;:!?[]<>\"'#$%&*|"))
        if last == node - 1 and node in joined and own and own[-1][1] == kind:
            own[-1] = own[-1][0], kind, end
        elif start < end:
            own.append((start, kind, end))
        last = node
    return added


def _found(field: SkipChain):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                data, ends = block.data.tobytes(), block.offsets.tolist()
                texts = [data[a:b].decode() for a, b in zip(ends, ends[1:])]
                spans = [pattern_spans(t) for t in texts]
                added = added_spans(texts, spans, field)
                rows = [[{"start": a, "kind": KINDS[k], "end": b, "pattern": p} for a, k, b, p in sorted([(*s, True) for s in own] + [(*s, False) for s in more])] for own, more in zip(spans, added)]
                yield pa.record_batch([batch.column(0).slice(block.first, block.rows), batch.column(2).slice(block.first, block.rows), pa.array(rows, _SPANS)], names=["doc_id", "row", "spans"])

    return find


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("pattern", pa.bool_())]))


def personal_data(docs: DataFrame, max_texts: int = 2_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, row, spans`` for every document; ``row`` has all columns of ``docs``.

    ``spans`` has ``(start, kind, end, pattern)`` by start, then kind as in ``KINDS``; places count characters, ``end`` is exclusive, and ``pattern``
    tells finds of the patterns from those added by the field.  Null texts count as empty and have none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rank = F.xxhash64("doc_id", F.lit(11))
    # Documents that may hold personal data, from any part of the table; the patterns label them.
    likely = rows.where(F.col("text").rlike("[0-9]{3}|@") & (F.length("text") < 20_000))
    # Only ranks that can be among the first leave the tasks: about twice as many as needed.
    highest = min((1 << 63) - 1, (2 * max_texts << 64) // max(likely.count(), 1) - (1 << 63))
    sample = likely.where(rank <= highest).orderBy(rank, "doc_id").limit(max_texts).select("text").collect()
    kinds = T.ArrayType(T.StructType().add("start", "long").add("kind", "string").add("end", "long").add("pattern", "boolean"))
    schema = T.StructType([rows.schema["doc_id"], rows.schema["row"]]).add("spans", kinds)
    return rows.mapInArrow(_found(train([r["text"] for r in sample])), schema)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first one names the gap."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        mark = F.when(span["start"] >= state["at"], F.concat(between, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.concat(state["done"], mark).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = F.aggregate(spans, start, cut, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
