"""Grouping spelling variants: exact neighbours of words by pairs of trie nodes.

Every prefix of a word is a node of a trie, and every suffix a node of the trie of reversed
words.  Cutting a word in two gives a pair of nodes, and so does leaving out one letter
between them.  Two words that differ by one replaced letter share a pair with the same
letter left out.  If one has a letter more, leaving it out gives a cut of the other.
A node's number follows from its parent's number and its letter, so every task numbers the
tries alike without holding them, and neighbours meet by joining integers.

Words that share a pair differ in one letter, so a pair has few of them at any scale.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.session import stored

#: Letters of words in their lower-case form for a-z; the rest is taken as written.
LETTERS = "a-zÀ-ÿ"
HELD_WORDS = 200_000
BLOCK_LETTERS = 100_000
#: How a word has a pair: by one letter left out, by one left out that comes twice in a row, or by a cut.
LEFT_OUT, LEFT_OUT_DOUBLE, CUT = range(3)
FORWARD, BACKWARD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode("utf-8").lower().decode("utf-8")


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``: the words of ``min_letters`` letters or more that occur ``min_count`` times or more.

    Words are unbroken runs of letters, with A-Z lower-cased.  Tasks count before anything is
    shuffled, so frequent words cost no more than rare ones.  Only ``text`` is read.
    """
    pattern = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(pattern.findall(lower_ascii(text)))
                if len(counts) > HELD_WORDS:
                    yield from listed(counts)
                    counts.clear()
        yield from listed(counts)

    def listed(counts: Counter) -> Iterator[pa.RecordBatch]:
        rows = iter(counts.items())
        while some := list(islice(rows, 50_000)):
            words, numbers = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(numbers, pa.int64())], names=["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def node_pairs(words: list[str]) -> tuple[np.ndarray, ...]:
    """For each pair of nodes of each word: the word's place in ``words``, both numbers, and how it has the pair."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(word) for word in words], dtype=np.int64)
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - (ends - lengths)[word]
    powers = [np.multiply.accumulate(np.full(lengths.max() + 1, base)) for base in (FORWARD, BACKWARD)]
    marks = (letters ^ letters << np.uint64(21)) * FORWARD  # differ in many bits
    ahead = np.append(np.uint64(0), np.cumsum(marks * powers[0][place], dtype=np.uint64))
    behind = np.append(np.uint64(0), np.cumsum(marks * powers[1][lengths[word] - 1 - place], dtype=np.uint64))
    start, end = (ends - lengths)[word], ends[word]
    at = np.arange(len(letters))
    before, after = ahead[at] - ahead[start], behind[end] - behind[at + 1]  # the nodes on both sides of each letter
    double = (letters == np.append(letters[1:], 0)) & (at + 1 < end)
    whole = behind[end] - behind[at]  # the suffix that begins with this letter
    every = np.arange(len(words))
    full = ahead[ends] - ahead[ends - lengths]
    return (
        np.concatenate([word, word, every]),
        np.concatenate([before, before, full]).view(np.int64),
        np.concatenate([after, whole, np.zeros(len(words), dtype=np.uint64)]).view(np.int64),
        np.concatenate([np.where(double, LEFT_OUT_DOUBLE, LEFT_OUT), np.full(len(at) + len(words), CUT)]).astype(np.int8),
    )


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(2).to_pylist()
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        blocks = np.flatnonzero(np.diff(ends // BLOCK_LETTERS, append=-1)) + 1
        for first, last in zip([0, *blocks.tolist()], blocks.tolist()):
            rows, prefix, suffix, kind = node_pairs(words[first:last])
            ids, numbers = (batch.column(i)[first:last].take(pa.array(rows)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [ids, numbers, pa.array(prefix), pa.array(suffix), pa.array(kind)], names=["id", "n", "prefix", "suffix", "kind"]
            )


def nearest_words(words: DataFrame) -> DataFrame:
    """For ``words`` (``id``, ``n``, ``word``): ``id``, ``n_near``, and ``near_id``, ``near_n`` of the most frequent one.

    Near are words that differ by exactly one inserted, deleted or replaced letter.  Of equally
    frequent ones the smallest id is taken.  Words without any have no row.
    """
    pairs = words.select("id", "n", "word").mapInArrow(
        _paired, "id bigint, n bigint, prefix bigint, suffix bigint, kind tinyint"
    )
    group = Window.partitionBy("prefix", "suffix")
    ranked = group.orderBy(F.desc("n"), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first, second = (F.nth_value(F.struct((-F.col("n")).alias("minus_n"), "id"), i).over(ranked) for i in (1, 2))
    sharing = pairs.select(
        "id", "kind", first.alias("first"), second.alias("second"), F.count("*").over(ranked).alias("words"),
        F.max(F.col("kind") == LEFT_OUT_DOUBLE).over(ranked).alias("has_double"),
        F.max(F.col("kind") == CUT).over(ranked).alias("has_cut"),
    ).where("words > 1")
    # leaving out either of two equal neighbours gives the same word, which counts once, for the last of them
    again = F.when(F.col("kind") == CUT, F.col("has_double")).otherwise((F.col("kind") == LEFT_OUT_DOUBLE) & F.col("has_cut"))
    best = F.when(F.col("first.id") == F.col("id"), F.col("second")).otherwise(F.col("first"))
    found = sharing.groupBy("id").agg(F.sum(F.col("words") - 1 - again.cast("int")).alias("n_near"), F.min(best).alias("best"))
    return found.select("id", "n_near", F.col("best.id").alias("near_id"), (-F.col("best.minus_n")).alias("near_n"))


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """One row per word: ``word``, its usual ``form``, the ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it occurs
    ``times`` times as often or more, else null; ``root`` is where forms lead in the end, or
    the word itself.  See :func:`count_words` for what counts as a word.  Null and empty texts
    have none, and repeated rows count again.
    """
    counted = count_words(docs, min_letters, min_count)
    # sorted by word, so that ids are in code-point order
    words = counted.repartitionByRange("word").sortWithinPartitions("word")
    words = stored(words.select(F.monotonically_increasing_id().alias("id"), "n", "word"), "spelling-words")
    near = stored(nearest_words(words), "near-words").withColumnRenamed("n", "word_n")
    linked = near.join(words.select("id", "n"), "id").where(F.col("near_n") >= times * F.col("n"))
    roots = _last_forms(linked.select("id", F.col("near_id").alias("form_id"), F.col("near_n").alias("form_n")), words, times)
    names = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    root_names = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    named = roots.join(names, "form_id").join(root_names, "root_id").select("id", "form", "root", "form_n")
    return (
        words.join(near.select("id", "n_near"), "id", "left")
        .join(named, "id", "left")
        .select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n",
        )
    )


def _last_forms(forms: DataFrame, words: DataFrame, times: int) -> DataFrame:
    """``forms`` with ``root_id``, the end of the chain of forms that begins at ``id``.

    Each form is ``times`` times as frequent as the word before it, which bounds the chains.
    Their known length doubles in each round.
    """
    roots = stored(forms.withColumn("root_id", F.col("form_id")), "spelling-forms")
    most, known = words.agg(F.max("n")).first()[0] or 0, 1
    while times**known <= most:
        onward = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        roots = roots.join(onward, "root_id", "left").select(
            "id", "form_id", "form_n", F.coalesce("next_id", "root_id").alias("root_id")
        )
        roots = stored(roots, "spelling-forms")
        known *= 2
    return roots
