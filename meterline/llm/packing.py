"""Packing token sequences: every document goes where the sum of squares stays smallest.

Among open sequences, N(g) counts those with g free tokens.  A piece of s tokens goes to
the free length g, or to a new sequence, for which the sum of N(g) squared over all g is
smallest afterwards.  That keeps a spread of free lengths, so later pieces find a fit.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tokens import TokenizerFile
from meterline.session import stored

GROUP_PIECES = 200_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: TokenizerFile, limit: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``limit`` ids; the last may be shorter.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` over the ids as
    little-endian unsigned 32-bit integers, and the ``ids`` themselves if asked for.  A null
    text counts as empty and gives one piece that holds ``end_id`` alone.
    """
    step = 4 * limit
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        encoder = tokenizer.encoder()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.ids_of_each(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4").tolist()) if keep_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            columns = zip(*rows) if rows else [()] * (5 + keep_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names[: 5 + keep_ids])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES + ", ids array<bigint>" * keep_ids)


def pack(pieces: DataFrame, limit: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``limit`` tokens.

    Pieces are dealt at random into groups of about ``group_pieces``, each packed on its own
    in one task; a group leaves a few sequences partly filled, out of many thousands.
    ``length`` must be between 1 and ``limit``.  Ties and repeated rows are packed like any
    other piece.
    """
    numbered = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    groups = numbered.count() // group_pieces + 1
    dealt = numbered.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "_row"), F.lit(groups))).drop("_row")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id bigint, offset bigint"

    def place_group(group: pa.Table) -> pa.Table:
        # the same mixed order in every run
        group = group.sort_by([("ids_crc32", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = place_tightly(group["length"].to_numpy(), limit)
        number = group["_group"][0].as_py()
        placed = group.drop_columns("_group").append_column("sequence_id", pa.array(sequence + (number << 32)))
        return placed.append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(place_group, schema)


def place_tightly(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Place long pieces in the order given and then short ones, which fill gaps, longest first.

    Sequences that end up partly filled are emptied, and their pieces placed again, longest
    first, where they leave the smallest gap.  While more sequences are used than the tokens
    need, ever more full ones are emptied with them.
    """
    short = lengths < limit // 16
    order = np.concatenate([np.flatnonzero(~short), _longest_first(lengths, np.flatnonzero(short))])
    sequences, offsets = np.empty_like(lengths), np.empty_like(lengths)
    sequences[order], offsets[order] = place(lengths[order], limit)
    fewest, emptied = -(-int(lengths.sum()) // limit), 0
    while (used := int(sequences.max(initial=-1)) + 1) > fewest and emptied < 2 * used:
        full = np.bincount(sequences, lengths) == limit
        opened = ~full | (np.cumsum(full) <= emptied)
        again = _longest_first(lengths, np.flatnonzero(opened[sequences]))
        new, at = place(lengths[again], limit, smallest_gap=True)
        if new.max() + 1 < opened.sum():
            sequences[again], offsets[again] = new + used, at
            sequences = np.unique(sequences, return_inverse=True)[1]
        emptied = 2 * emptied + 16
    return sequences, offsets


def _longest_first(lengths: np.ndarray, places: np.ndarray) -> np.ndarray:
    return places[np.argsort(-lengths[places], kind="stable")]


def place(lengths: np.ndarray, limit: int, smallest_gap: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, in the order given.

    Each goes where the sum of squares becomes smallest or, with ``smallest_gap``, where it
    leaves the fewest tokens free.
    """
    counts = np.zeros(limit + 1, dtype=np.int64)  # open sequences by free tokens; full ones don't count
    open_: list[list[int]] = [[] for _ in range(limit + 1)]
    sequences = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    made = 0
    for i, size in enumerate(lengths.tolist()):
        if smallest_gap:
            fits = counts[size:] > 0
            fits[-1] = True  # a new sequence
            left = int(np.argmax(fits))
        else:
            # moving one sequence from g to g - size changes the sum by 2 * (N(g - size) - N(g)) + 2
            change = 2 * (counts[: limit + 1 - size] - counts[size:]) + 2
            change[0] -= 1 + 2 * counts[0]  # a sequence that becomes full leaves the sum
            change[counts[size:] == 0] = np.iinfo(np.int64).max
            change[-1] = 2 * counts[limit - size] + 1 if size < limit else 0  # a new sequence
            left = int(np.argmin(change))
        free = left + size
        if left == limit - size:
            sequence, made = made, made + 1
        else:
            sequence = open_[free].pop()
            counts[free] -= 1
        if left:
            open_[left].append(sequence)
            counts[left] += 1
        sequences[i], offsets[i] = sequence, limit - free
    return sequences, offsets


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token sequences: ``sequence_id``, ``ids`` and the ``doc_ids`` in them, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
