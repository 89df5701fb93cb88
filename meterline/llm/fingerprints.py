"""Near-duplicate documents by 64-bit SimHash fingerprints and pivot distance tables.

Copies of a text share one fingerprint, so only distinct fingerprints are compared.  The
bits are cut into blocks, of which ``d`` differing bits can spoil no more than ``d``.  Two
fingerprints that close agree on all others, which deals the work out to cells of
fingerprints sharing some blocks.  More fingerprints get longer shared parts, so that cells
stay small.  In a cell, every fingerprint's
distances to a set of reference fingerprints are laid down in a table.  By the triangle
inequality, a pair whose distances to any reference differ by more than ``d`` can't be
linked; only the others are compared bit by bit.  A cell that holds too many fingerprints
is cut into parts, and every two parts meet in a cell of their own.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import smallest_reachable
from meterline.session import stored

HASH_SEED = 42
BLOCK = 65_536
#: Comparing two fingerprints in a cell takes about this share of the work of dealing one to it.
PAIR_WORK = 0.001
REFERENCES = np.array([xxhash.xxh64_intdigest(f"reference {i}") for i in range(12)], dtype=np.uint64)


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 if it has no words.

    A-Z count as a-z.  A bit is set if it is set in over half the hashes of the text's
    shingles, repeats included.  A text shorter than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, BLOCK):
        block = hashes[start : start + BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, cell_rows: int = 4096) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest doc_id reachable by links.  Null, empty and blank texts
    have fingerprint zero and are linked like any other.  A document without an id gets the
    component of its fingerprint, or null if no document with an id shares it.
    Repeated rows stay repeated.  Only ``doc_id`` and ``text`` are read.
    """
    marked = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("bits")), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "distinct-fingerprints")
    links = _cells(distinct, max_bits, cell_rows).mapInArrow(_cell_links(max_bits), "a long, b long")
    roots = smallest_reachable(links)
    named = distinct.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return marked.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def shared_parts(fingerprints: int, max_bits: int) -> list[int]:
    """Sets of bits, as masks: two fingerprints within ``max_bits`` agree on all bits of one or more.

    Of the divisions into blocks, this takes the one with the least work for so many fingerprints.
    """

    def masks(blocks: int) -> list[int]:
        edges = [64 * i // blocks for i in range(blocks + 1)]
        block_masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
        return [sum(chosen) for chosen in combinations(block_masks, blocks - max_bits)]

    def work(parts: list[int]) -> float:
        return sum(1 + PAIR_WORK * fingerprints / 2 ** part.bit_count() for part in parts)

    return min((masks(max_bits + unspoilt) for unspoilt in range(1, 5)), key=work)


def _cells(distinct: DataFrame, max_bits: int, cell_rows: int) -> DataFrame:
    """Rows (``cell``, ``bits``, ``node``), each cell's rows together in one partition."""
    masks = np.array(shared_parts(distinct.count(), max_bits), dtype=np.uint64).astype(np.int64).tolist()
    bands = [
        F.struct(F.lit(i).alias("band"), F.col("bits").bitwiseAND(F.lit(mask).cast("long")).alias("value"))
        for i, mask in enumerate(masks)
    ]
    banded = distinct.select("bits", "node", F.inline(F.array(*bands)))
    crowded = banded.groupBy("band", "value").count().where(F.col("count") > cell_rows)
    parts = F.coalesce(F.ceil(F.col("count") / cell_rows), F.lit(1))
    own = F.pmod(F.xxhash64("bits"), F.col("parts"))
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("own"))
    ))
    return (
        banded.join(crowded, ["band", "value"], "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", other)
        .select(
            F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "bits", "node"
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
    )


def _cell_links(max_bits: int):
    """Reads cells one after another and yields links that connect what belongs together."""

    def run(batches):
        held = np.zeros((0, 3), dtype=np.int64)
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
            held = np.concatenate([held, rows])
            last = np.searchsorted(held[:, 0], held[-1, 0]) if len(held) else 0
            yield _links_of(held[:last], max_bits)
            held = held[last:]  # the last cell may go on in the next batch
        yield _links_of(held, max_bits)

    return run


def _links_of(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    found = [np.zeros((0, 2), dtype=np.int64)]
    if len(rows):
        starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[0, 0] - 1))
        ends = np.append(starts[1:], len(rows))
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            cell = rows[start:end]
            pairs = linked_pairs(cell[:, 1].astype(np.uint64), max_bits)
            if len(pairs):
                found.append(cell[:, 2][pairs])
    links = np.concatenate(found)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def linked_pairs(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of positions that connect all fingerprints within reach: a spanning forest.

    A fingerprint leaves the waiting list once it is reached, so a cell of near copies takes
    few comparisons and gives one pair for each of them, not one for every two.
    """
    table = np.bitwise_count(bits[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    waiting = np.arange(len(bits))
    pairs = []
    while len(waiting) > 1:
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            one = front.pop()
            near = (np.abs(table[waiting] - table[one]) <= max_bits).all(axis=1)
            near[near] = np.bitwise_count(bits[waiting[near]] ^ bits[one]) <= max_bits
            if near.any():
                reached = waiting[near]
                pairs += [(one, other) for other in reached]
                front += list(reached)
                waiting = waiting[~near]
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)
