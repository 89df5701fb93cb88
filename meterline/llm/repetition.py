"""Rejecting texts that repeat themselves, by suffix arrays over their words.

The suffixes of all texts in a block are sorted together, without ever matching across two
texts.  Neighbours in that order share the longest prefixes, so each suffix's deepest
interval of common prefixes gives the longest repeat that starts there; the shallower
intervals around it lie within the same words.  The union of these repeats says how much of
a text is said more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 500_000
SYMBOLS = b"#*$%&|<>"
#: What :func:`repetition` returns beside doc_id.
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "longest_repeat bigint, spans array<struct<first:bigint,last:bigint>>"
)


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """The order of all suffixes by their first 1, 2, 4, ... codes, until no two are tied.

    Each array gives every suffix the number of suffixes before its group and ends with -1,
    for the empty suffix.  ``codes`` are between 0 and their number less one.  Only suffixes
    that are still tied are sorted again.
    """
    n = len(codes)
    sizes = np.bincount(codes, minlength=n)
    rank = np.append((np.cumsum(sizes) - sizes)[codes], -1)
    tied = np.flatnonzero(sizes[codes] > 1)
    levels, length = [rank.astype(np.int32)], 1
    while len(tied):
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + length, n)] + 1
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        place = np.arange(len(tied))
        new = np.diff(key, prepend=-1) != 0
        old = np.diff(rank[tied], prepend=-1) != 0
        starts = np.flatnonzero(new)
        first = np.repeat(starts, np.diff(starts, append=len(tied)))
        rank[tied] += first - np.maximum.accumulate(np.where(old, place, 0))
        tied = tied[np.repeat(np.diff(starts, append=len(tied)) > 1, np.diff(starts, append=len(tied)))]
        levels.append(rank.astype(np.int32))
        length *= 2
    return levels


def longest_repeats(codes: np.ndarray, min_words: int) -> np.ndarray:
    """For each position, the length of the longest repeat that starts there; 0 if below ``min_words``."""
    n = len(codes)
    repeats = np.zeros(n, dtype=np.int64)
    levels = suffix_ranks(codes)
    if len(levels) == 1:
        return repeats
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[levels[-1][:-1]] = np.arange(n)
    sure = levels[min(min_words.bit_length(), len(levels)) - 1]  # neighbours tied here may share enough words
    shared = np.flatnonzero(sure[suffixes[:-1]] == sure[suffixes[1:]])
    one, other = suffixes[shared], suffixes[shared + 1]
    common = np.zeros(len(shared), dtype=np.int64)
    for level in reversed(range(len(levels))):
        ranks = levels[level]
        common += (ranks[one + common] == ranks[other + common]) * (1 << level)
    common[common < min_words] = 0
    repeats[one] = common
    repeats[other] = np.maximum(repeats[other], common)
    return repeats


def repeated_spans(texts: list[list[bytes]], min_words: int) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """For each text, given by its words: how many words lie in repeats, the longest repeat, and the merged spans."""
    ends = np.cumsum([len(words) for words in texts], dtype=np.int64)
    covered, longest = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    spans: list[list[dict]] = [[] for _ in texts]
    if not ends[-1]:
        return covered, longest, spans
    codes = np.empty(ends[-1], dtype=np.int64)
    for words, end in zip(texts, ends.tolist()):
        start = end - len(words)
        first_place: dict[bytes, int] = {}  # a word's code is the place where its text first has it
        codes[start:end] = np.fromiter(map(first_place.setdefault, words, count(start)), np.int64, len(words))
    repeats = longest_repeats(codes, min_words)
    starts = np.flatnonzero(repeats)
    if not len(starts):
        return covered, longest, spans
    text_of = np.searchsorted(ends, starts, side="right")
    np.maximum.at(longest, text_of, repeats[starts])
    reach = np.maximum.accumulate(starts + repeats[starts])
    # spans that only touch are joined, but never those of two texts
    new = np.flatnonzero(np.append(True, (starts[1:] > reach[:-1]) | (np.diff(text_of) > 0)))
    for first, last, text in zip(starts[new], reach[np.append(new[1:], len(starts)) - 1], text_of[new]):
        begin = ends[text] - len(texts[text])
        spans[text].append({"first": int(first - begin), "last": int(last - begin)})
        covered[text] += last - first
    return covered, longest, spans


def repetition(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, its size and how much of it is repeated within itself.

    Words are what white space separates, compared as written.  A repeat is a run of
    ``min_words`` words or more that the text has twice, overlapping copies included; both
    count.  ``spans`` are the merged word ranges of all repeats (``last`` excluded),
    ``n_repeat_words`` their words and ``longest_repeat`` the words of the longest repeat.
    ``word_chars`` are the characters in words, ``n_symbols`` those that mark-up and junk are
    made of, and ``n_dup_lines`` the lines with a word that equal an earlier line.  Null and
    empty texts have zeros.  Repeated rows stay, and only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, held, rows, size = 0, [], [], 0
            for place, text in enumerate(batch.column(1).to_pylist(), 1):
                raw = (text or "").encode("utf-8")
                words = raw.split()
                lines = [line for line in raw.split(b"\n") if line.strip()]
                rows.append((
                    len(words), len(b"".join(words).decode("utf-8")), len(raw) - len(raw.translate(None, SYMBOLS)),
                    len(lines) - len(set(lines)),
                ))
                held.append(words)
                size += len(words)
                if size >= BLOCK_WORDS or place == len(batch):
                    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                    covered, longest, spans = repeated_spans(held, min_words)
                    columns += [pa.array(covered), pa.array(longest), pa.array(spans, kinds)]
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:place], *columns], names=names)
                    start, held, rows, size = place, [], [], 0

    kinds = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    names = ["doc_id", *(part.split()[0] for part in MEASURES.split(", "))]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {MEASURES}")


def says_little_twice(max_percent: int, max_repeat: int) -> Column:
    """On rows of :func:`repetition`: up to ``max_percent`` of the words are repeated, in repeats of up to ``max_repeat``."""
    return (100 * F.col("n_repeat_words") <= max_percent * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
