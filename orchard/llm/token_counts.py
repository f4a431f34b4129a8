"""Exact token counts of whole texts, huge ones in overlapping chunks.

A huge text is encoded in chunks that overlap, and the tokenizer library tells where each token begins.  Near its ends a
chunk's encoding can differ from that of the whole text, so two neighbours are spliced where both have a token begin at
the same stable border.  Byte-level vocabularies first split texts by a pattern, and a border is stable where that pattern always
splits, whatever surrounds it: where white space follows another character, and where a letter follows a mark other than an
apostrophe.  If the overlap holds no common stable border, it is widened.

Other texts are cut before white space, and since most words repeat, each task keeps the counts of short pieces and
asks the library for the others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orchard.llm.bytetext import blocks

CHUNK, OVERLAP = 1 << 16, 1 << 9
#: Pieces whose counts a task keeps, and the longest of them in characters: some 100 MB at most.
KEPT_PIECES, KEPT_CHARS = 500_000, 40
# \x1c to \x1f are white space to Python but not to the vocabularies' patterns.
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
_BORDERS = re.compile(r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])|(?<=[^\s\w'])(?=[^\W\d_])")


class ChunkEncoder:
    """Counts tokens with the library's tokenizer, special strings handled as by default."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self._kept: dict[str, int] = {}
        special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self._within_special = {text[k : k + 2] for text in special for k in range(len(text) - 1)}

    def _pieces(self, text: str) -> int:
        """The tokens of a text that is cut before white space."""
        pieces = _PIECES.findall(text)
        kept, total = self._kept, 0
        missing = set(pieces).difference(kept)
        if len(kept) + len(missing) > KEPT_PIECES:
            kept.clear()
            missing = set(pieces)
        if missing:
            asked = list(missing)
            counts = dict(zip(asked, map(len, self.library.encode_batch_fast(asked, add_special_tokens=False))))
            long = [piece for piece in pieces if len(piece) > KEPT_CHARS]
            total = sum(map(counts.__getitem__, long))
            kept.update((piece, n) for piece, n in counts.items() if len(piece) <= KEPT_CHARS)
            if long:
                pieces = [piece for piece in pieces if len(piece) <= KEPT_CHARS]
        return total + sum(map(kept.__getitem__, pieces))

    def _starts(self, text: str, start: int, end: int) -> np.ndarray:
        """Where the tokens of ``text[start:end]`` begin, as the library gives them for this part alone."""
        coded = self.library.encode(text[start:end], add_special_tokens=False)
        return start + np.array([a for a, _ in coded.offsets], np.int64)

    def _spliced(self, text: str, first: np.ndarray, second: np.ndarray, start: int, end: int) -> int | None:
        """A stable border in ``text[start:end]`` where tokens of both encodings begin."""
        for border in (start + m.start() for m in _BORDERS.finditer(text[start:end])):
            if text[border - 1 : border + 1] not in self._within_special and all(
                    (k := np.searchsorted(starts, border)) < len(starts) and starts[k] == border for starts in (first, second)):
                return border
        return None

    def count(self, text: str) -> int:
        if len(text) <= self.chunk + self.overlap:
            return self._pieces(text)
        total, since, start, overlap = 0, 0, 0, self.overlap
        end = self.chunk + overlap
        starts = self._starts(text, 0, end)
        while end < len(text):
            following = end - overlap
            further = min(len(text), following + self.chunk + self.overlap)
            more = self._starts(text, following, further)
            border = self._spliced(text, starts, more, following, end)
            if border is None:
                # No proof of a common border: encode the chunk again with more of what follows.
                overlap *= 2
                end = min(len(text), following + overlap)
                starts = self._starts(text, start, end)
                continue
            total += int(np.searchsorted(starts, border) - np.searchsorted(starts, since))
            since, start, starts, end, overlap = border, following, more, further, self.overlap
        return total + int(len(starts) - np.searchsorted(starts, since))


_loaded: dict[int, ChunkEncoder] = {}


def _counted(definition):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on each core; threads of the library's own would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        text = definition.value
        encoder = _loaded.get(hash(text)) or _loaded.setdefault(hash(text), ChunkEncoder(text))
        for batch in batches:
            for block in blocks(batch.column(1)):
                data, ends = block.data.tobytes(), block.offsets.tolist()
                counts = [encoder.count(data[a:b].decode()) for a, b in zip(ends, ends[1:])]
                yield pa.record_batch([batch.column(0).slice(block.first, block.rows), pa.array(np.diff(block.offsets)), pa.array(counts, pa.int64())],
                                      names=["doc_id", "n_bytes", "n_tokens"])

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text.

    The file holds a byte-level vocabulary of the tokenizers library.  Null and empty texts have 0 bytes and tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counted = texts.mapInArrow(_counted(definition), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
