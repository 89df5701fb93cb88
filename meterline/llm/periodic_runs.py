"""Finding stretches of a text that repeat one phrase over and over, in one pass over its words.

Words are read in order.  Each earlier occurrence of a word opens a diagonal, the lag
between the two, which lasts as long as words keep matching at that lag.  When a diagonal
ends after enough matches, its run is reported at once.

A run of lag ``d`` matches for at least ``3 d`` words, so it is enough to look for a new
diagonal of that lag at every word whose number is a multiple of the greatest power of two
up to ``d``, and to open it only if the next ``2 d`` words match.  Few diagonals are then open
at any time, however often words occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

COPIES = 4
MIN_WORDS = 6


def find_runs(words: list, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and then period.

    A run is a stretch with smallest period ``period`` that has ``min_words`` words and four
    periods or more and that neither neighbouring word extends.
    """
    runs: list[tuple[int, int, int]] = []
    last: dict = {}
    earlier: list[int] = []  # where the word before had occurred last
    open_: dict[int, int] = {}  # lag: the word at which its matches were first seen
    for i, word in enumerate(words):
        if open_:
            ended = [lag for lag in open_ if words[i - lag] != word]
            if ended:
                _close(words, i, ended, open_, min_words, runs)
        at = last.get(word, -1)
        last[word] = i
        earlier.append(at)
        # lags below twice the greatest power of two that divides i, for which enough words are left
        nearest = max(-1, i - min(2 * (i & -i), (len(words) - i + 1) // 2))
        while at > nearest:
            lag = i - at
            for shorter, seen in open_.items():
                if lag % shorter == 0 and at >= seen - shorter:
                    break  # the same stretch, with its period taken several times
            else:
                if _matches(words, at, i, 2 * lag):
                    open_[lag] = i
            at = earlier[at]
    _close(words, len(words), list(open_), open_, min_words, runs)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _matches(words: list, one: int, other: int, length: int) -> bool:
    """Whether ``length`` words are the same from both places; most places differ soon."""
    size = min(8, length)
    while words[one : one + size] == words[other : other + size]:
        if size == length:
            return True
        size = min(8 * size, length)
    return False


def _close(words: list, end: int, ended: list[int], open_: dict[int, int], min_words: int, runs: list) -> None:
    """Take the diagonals that ended before word ``end`` off ``open_`` and add their runs."""
    found = set()
    for lag in sorted(ended):
        first = open_.pop(lag)
        needed = max(min_words, COPIES * lag)
        if end - first + 2 * lag <= needed:
            continue  # matches before the first one seen are fewer than the lag
        while first > lag and words[first - 1] == words[first - 1 - lag]:
            first -= 1
        start = first - lag
        if end - start >= needed and start not in found:  # else a smaller lag has the same stretch
            found.add(start)
            runs.append((start, end - start, lag))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, with only the first period of every run."""
    kept, at = [], 0
    for start, length, period in sorted(runs, key=lambda run: run[0] + run[2]):
        kept += words[at : start + period]
        at = max(at, start + length)
    return b" ".join(kept + words[at:])


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` and its text ``collapsed`` to one period of each.

    Words are what white space separates, compared as written.  ``runs`` are those of
    :func:`find_runs`.  A null or empty text has no run and collapses to an empty one.
    Repeated rows stay, and only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1).to_pylist():
                words = (text or "").encode("utf-8").split()
                runs = find_runs(words, min_words)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(collapse(words, runs).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, kind), pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"]
            )

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
