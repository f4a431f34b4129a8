"""Text column expressions: tokenising, HTML cleaning and dictionary segmentation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: blank, tab, carriage return and line feed.
WHITESPACE_RUN = "[ \\t\\r\\n]+"

# HTML cleaning rules, applied in this order to a whole page.
SCRIPT_BLOCK = "(?is)<script.*?</script>"
STYLE_BLOCK = "(?is)<style.*?</style>"
LINE_BREAK_TAG = "(?i)<br>|<br/>|<br />|<p\\s[^>]*>"
ANY_TAG = "<[^>]+>"
MARK_CHARS = "[#-]"
OUTER_CONTROL = "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z"

LETTER_RUN = "\\p{L}+"
# White space that may stand between the characters of a term.
SPACE_CODES = [9, 10, 11, 12, 13, 32, 0xA0, 0x3000]
BETWEEN = "[\\s\\u00a0\\u3000]*"
# Characters of text that are held as lists of words at once, and bytes that are held as Python objects; a longer text is held alone.
CUT_CHARS, PART_BYTES = 1 << 17, 1 << 19
_WITHOUT_SPACE = dict.fromkeys(SPACE_CODES)
# Words other than terms: a single Han character, or a run of other letters and digits.
_OTHER_WORD = regex.compile(r"\p{Script=Han}|(?:(?!\p{Script=Han})[\p{L}\p{N}])+")


def whitespace_tokens(text: Column) -> Column:
    """Lower-case ``text`` and split it on runs of white space; no empty tokens."""
    return F.filter(F.split(F.lower(text), WHITESPACE_RUN), lambda t: t != F.lit(""))


def strip_html(html: Column) -> Column:
    """Reduce an HTML page to text.

    Drops script and style blocks (any case, across lines), turns ``<br>`` and
    ``<p ...>`` tags into CR LF, deletes every other tag and every ``#`` and
    ``-``, then trims control characters and blanks at both ends.  Entities are
    left undecoded.
    """
    out = F.regexp_replace(html, SCRIPT_BLOCK, "")
    out = F.regexp_replace(out, STYLE_BLOCK, "")
    out = F.regexp_replace(out, LINE_BREAK_TAG, "\r\n")
    out = F.regexp_replace(out, ANY_TAG, "")
    out = F.regexp_replace(out, MARK_CHARS, "")
    return F.regexp_replace(out, OUTER_CONTROL, "")


def letter_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN), 0)


@cache
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    for term in terms:
        if compact := term.translate(_WITHOUT_SPACE):
            found.add_word(compact, len(compact))
    if not len(found):
        return None
    found.make_automaton()
    return found


def cut_words(text: str, terms: tuple[str, ...]) -> list[str]:
    """The words of a text; ``segment`` says which."""
    automaton, words, end = _automaton(terms), [], 0
    if automaton:
        compact = text.translate(_WITHOUT_SPACE)
        # Where each character of the text without white space stands in the text.
        place = np.flatnonzero(~np.isin(np.frombuffer(text.encode("utf-32-le"), np.uint32), SPACE_CODES))
        # Matches come by their last character, so the longest of those that begin at one place is the last.
        longest = {last + 1 - length: length for last, length in automaton.iter(compact)}
        free = 0
        for start in sorted(longest):
            if start < free:
                continue
            free = start + longest[start]
            words += _OTHER_WORD.findall(text, end, int(place[start]))
            words.append(compact[start:free])
            end = int(place[free - 1]) + 1
    return words + _OTHER_WORD.findall(text, end)


def _cut_parts(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` in parts of about ``CUT_CHARS`` characters."""
    part = texts.str.len().fillna(0).cumsum() // CUT_CHARS
    return (rows for _, rows in texts.groupby(part.to_numpy(), sort=False)) if len(texts) else iter([texts])


def array_parts(values: pa.Array) -> Iterator[pa.Array]:
    """Slices of strings or bytes, each of about ``PART_BYTES``, which share the memory of ``values``."""
    part = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PART_BYTES
    borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(values)]
    return (values.slice(low, high - low) for low, high in zip(borders, borders[1:]))


def segment(text: Column, dictionary: Iterable[str] = ()) -> Column:
    """Cut text without blanks (such as Chinese) into lower-cased words, keeping dictionary terms whole.

    From the start on, wherever a term begins, the longest one that begins there is a word, also inside a run of letters or digits and
    with or without white space between its characters.  Elsewhere a Han character is one word and other letters and digits form runs.
    White space in and around terms and their letter case don't count.  One automaton looks for all terms at once, so the time
    depends on the text and not on the size of the dictionary.
    """
    terms = tuple(sorted({term.lower() for term in dictionary}))

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Words take many times the memory of their text, so a batch is handed on in parts.
        for batch in batches:
            for texts in array_parts(batch):
                for part in _cut_parts(texts.to_pandas()):
                    yield pa.array([None if t is None else cut_words(t, terms) for t in part], pa.list_(pa.string()))

    return cut(F.lower(text))
