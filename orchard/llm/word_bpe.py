"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The tokens of a word's encoding can be found without replaying merges: every prefix of the
word has exactly one possible last token.  It is the vocabulary entry that ends there (an automaton over
the vocabulary lists these) and is compatible with the last token of the prefix before it, which means
that merging would not have crossed the border between the two.  The encoding is read off
backwards from the last token of the whole word.

Words repeat, so each task keeps the encodings of recent ones.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orchard.llm.bytetext import blocks

#: Stands for the end-of-word mark inside the automaton.
_END = "\x01"
#: Encodings that a task keeps, of words and of their parts each.
KEPT_WORDS = 900_000
#: Texts of these characters need no Unicode normalisation, and their parts are found by a plain pattern.
_PLAIN = re.compile("[ \t-\r!-~À-ÖØ-öø-ÿ]*")
_PLAIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t-\ra-z0-9ß-öø-ÿ]+")
#: The letter that stands for each byte above ASCII in the vocabulary.
_LETTERS = {b: chr(b) if b > 160 and b != 173 else chr(289 + b - 127 if b < 161 else 323) for b in range(127, 256)}


class WordBpe:
    """A tokenizer file whose tokens end words with a suffix and which drops white space."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        suffix = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        texts = {i: " " + t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        self.texts = pa.array([texts.get(i, "") for i in range(max(texts) + 1)], pa.large_string())
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._automaton = ahocorasick.Automaton()
        for token, i in self.vocabulary.items():
            form = token.removesuffix(suffix) + _END if token.endswith(suffix) else token
            self._automaton.add_word(form, (i, len(form)))
        self._automaton.make_automaton()
        self._ranks: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = self.vocabulary[left], self.vocabulary[right]
            self._ranks[a, b] = rank
            self._halves.setdefault(self.vocabulary[left + right], (rank, a, b))
        self._compatible: dict[tuple[int, int], bool] = {}
        self._edges: tuple[dict, dict] = {}, {}
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one end (0 left, 1 right) of ``token`` while it grew, and the merge that ended each."""
        known = self._edges[side].get(token)
        if known is None:
            known, at, until = [], token, inf
            while True:
                known.append((at, until))
                if at not in self._halves:
                    break
                until, at = self._halves[at][0], self._halves[at][1 + side]
            known.reverse()
            self._edges[side][token] = known
        return known

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging leaves the border between neighbours ``a`` and ``b`` alone."""
        known = self._compatible.get((a, b))
        if known is None:
            left, right, i, j = self._edge(a, 1), self._edge(b, 0), 0, 0
            while True:
                (x, x_ends), (y, y_ends) = left[i], right[j]
                across = self._ranks.get((x, y), inf)
                # Equal merges happen from left to right.
                if across < x_ends and across <= y_ends and across < inf:
                    known = False
                elif x_ends == y_ends == inf:
                    known = True
                if known is not None:
                    break
                if x_ends <= y_ends:
                    i += 1
                else:
                    j += 1
            if len(self._compatible) > 2_000_000:
                self._compatible.clear()
            self._compatible[a, b] = known
        return known

    def encode_part(self, part: str) -> list[int]:
        """Ids of one part of a word, written in the vocabulary's byte letters."""
        tokens, starts = [-1] * (len(part) + 2), [0] * (len(part) + 2)
        compatible = self._compatible
        for end, (token, length) in self._automaton.iter(part + _END):
            end += 1
            if tokens[end] < 0:
                start = end - length
                if start:
                    before = tokens[start]
                    if before < 0 or not (compatible[before, token] if (before, token) in compatible else self.compatible(before, token)):
                        continue
                tokens[end], starts[end] = token, start
        ids, at = [], len(part) + 1
        while at:
            ids.append(tokens[at])
            at = starts[at]
        ids.reverse()
        return ids

    def encode_word(self, word: str) -> bytes:
        """Ids, as 32-bit numbers, of a text without white space between its letters."""
        if self._special and "<" in word and self._special.search(word):
            pieces = self._special.split(word)
            return b"".join(array("i", [self.special[p]]).tobytes() if p in self.special else self.encode_word(p) for p in pieces if p)
        if _PLAIN.fullmatch(word):
            parts = _PLAIN_PARTS.findall(word.lower())
            if not word.isascii():
                parts = [p.encode().decode("latin-1").translate(_LETTERS) for p in parts]
        else:
            parts = [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))]
        ids = []
        for part in parts:
            known = self._parts.get(part)
            if known is None:
                if len(self._parts) >= KEPT_WORDS:
                    self._parts.clear()
                known = self._parts[part] = array("i", self.encode_part(part)).tobytes()
            ids.append(known)
        return b"".join(ids)

    def encode(self, text: bytes) -> bytes:
        """Ids, as 32-bit numbers, of a whole text in UTF-8."""
        words, kept = text.split(), self._words
        if missing := set(words).difference(kept):
            if len(kept) + len(missing) > KEPT_WORDS:
                kept.clear()
                missing = set(words)
            for word in missing:
                kept[word] = self.encode_word(word.decode())
        return b"".join(map(kept.__getitem__, words))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' own texts, joined by blanks, as the file names no decoder."""
        tokens = self.texts.take(ids.flatten())
        _, ends, data = tokens.buffers()
        bounds = ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py()
        ends = np.frombuffer(ends, np.int64)[tokens.offset :][bounds] if len(tokens) else bounds
        joined = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(np.ascontiguousarray(ends)), data)
        return pc.utf8_slice_codeunits(joined, 1).cast(pa.string())


def listed(rows: list[bytes]) -> pa.ListArray:
    """Rows of 32-bit numbers as an Arrow list column."""
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))


_loaded: dict[int, WordBpe] = {}


def _coded(definition):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        model = _loaded.get(hash(text)) or _loaded.setdefault(hash(text), WordBpe(text))
        for batch in batches:
            for block in blocks(batch.column(1)):
                data, ends = block.data.tobytes(), block.offsets.tolist()
                ids = listed([model.encode(data[a:b]) for a, b in zip(ends, ends[1:])])
                yield pa.record_batch([batch.column(0).slice(block.first, block.rows), ids, model.decode(ids)], names=["doc_id", "ids", "decoded"])

    return code


def encode_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids array<int>, decoded``: token ids of every whole text, and the text decoded from them.

    No special tokens are added; their strings inside a text become special tokens, as the file defines.  Null and
    blank texts have no ids and decode to an empty text.  The file is read by the session and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_coded(definition), "doc_id long, ids array<int>, decoded string")
