"""Finding and removing benchmark passages in training documents.

Every batch of documents is a shard with an FM-index of its own over the words that the
benchmark uses.  Stretches of other words, and stretches too short to hold a phrase, can't
contain one and stay out of the index.  All phrases are searched backward at once, their
occurrences are located through the sampled suffix positions, and overlapping ones are
merged into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.fm_index import FMIndex
from meterline.session import stored

WINDOW_WORDS = 10
PART_BYTES = 32_000_000
#: Digits, letters and every byte above ASCII belong to words; A-Z count as a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

FOUND = "n_words bigint, spans array<struct<first:bigint,last:bigint>>, items array<string>"
ARROW_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(WORD_BYTES).split()


class Phrases:
    """Windows of consecutive item words, coded for the index."""

    def __init__(self, items: list[tuple], window: int):
        self.codes: dict[bytes, int] = {}
        self.items: list[str | None] = []
        seen = set()
        rows = []
        for item_id, text in items:
            words = [self.codes.setdefault(word, len(self.codes) + 1) for word in words_of(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                phrase = tuple(words[start : start + window])
                if (item_id, phrase) not in seen:
                    seen.add((item_id, phrase))
                    rows.append((0,) * (window - len(phrase)) + phrase)
                    self.items.append(item_id)
        self.table = np.array(rows, dtype=np.int32).reshape(-1, window)
        self.lengths = (self.table > 0).sum(axis=1)

    def scan(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set]]:
        """For each text: its number of words, its merged word spans, and the items found."""
        words = [words_of(text) for text in texts]
        counts = np.array([len(w) for w in words], dtype=np.int64)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set] = [set() for _ in texts]
        if not len(self.table) or not counts.sum():
            return counts, spans, items
        get = self.codes.get
        codes = np.fromiter((get(word, 0) for w in words for word in (*w, b"")), dtype=np.int32, count=int(counts.sum()) + len(texts))
        kept = _long_stretches(codes, int(self.lengths.min()))
        if not len(kept):
            return counts, spans, items
        index = FMIndex(np.where(kept < 0, 0, codes[kept]))
        low, high = index.search(self.table)
        number = high - low
        phrase = np.repeat(np.arange(len(number)), number)
        rows = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + np.repeat(low, number)
        first = kept[index.locate(rows)]
        text_start = np.concatenate([[0], np.cumsum(counts + 1)])
        text_of = np.searchsorted(text_start, first, side="right") - 1
        for text, item in np.unique(np.stack([text_of, phrase]), axis=1).T:
            items[text].add(self.items[item])
        for start, end in _merged(first, first + self.lengths[phrase]):
            text = int(np.searchsorted(text_start, start, side="right")) - 1
            spans[text].append((int(start - text_start[text]), int(end - text_start[text])))
        return counts, spans, items


def _long_stretches(codes: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of stretches of nonzero codes that have ``shortest`` words or more, with -1 between them."""
    edges = np.flatnonzero(np.diff((codes > 0).astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    long_ = ends - starts >= shortest
    starts, ends = starts[long_], ends[long_]
    sizes = ends - starts + 1
    total = int(sizes.sum())
    kept = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
    kept[np.cumsum(sizes) - 1] = -1
    return kept


def _merged(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Overlapping or touching ranges joined, in order."""
    if not len(first):
        return np.zeros((0, 2), dtype=np.int64)
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.concatenate([[True], first[1:] > reach[:-1]])
    return np.stack([first[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(first) - 1)]], axis=1)


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    raw = text.encode("utf-8")
    inside = np.frombuffer(raw.translate(WORD_BYTES), dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for first, last in spans:
        kept.append(raw[at : starts[first]])
        at = ends[last - 1]
    return b"".join([*kept, raw[at:]]).decode("utf-8")


def part_count(items: DataFrame, part_bytes: int) -> int:
    return (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1


def phrase_parts(items: DataFrame, window: int, parts: int) -> Iterator[Phrases]:
    """The phrases of all items, in parts that the driver and each task hold one at a time."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield Phrases([tuple(row) for row in rows], window)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    A phrase is ``window`` consecutive words of an item, or the whole item if it has fewer.
    ``spans`` are the merged word ranges (``last`` excluded) that phrases cover, and
    ``items`` the ids, as strings and sorted, of the items they come from.  Null texts have
    no words and items without words no phrases.  An item with a null id marks words but is
    not listed.  Repeated items count once, repeated documents keep their rows, and only
    ``doc_id`` and ``text`` are read.

    A benchmark of more than ``part_bytes`` is searched for part after part, in a pass over the
    documents each, with the same result.
    """
    parts = part_count(items, part_bytes)
    if parts == 1:
        id_type = docs.schema["doc_id"].dataType.simpleString()
        (phrases,) = phrase_parts(items, window, 1)
        return docs.select("doc_id", "text").mapInArrow(_found(phrases), f"doc_id {id_type}, {FOUND}")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "searched-texts")
    return rows.select("row", "doc_id").join(_found_in_parts(rows, items, window, parts), "row").drop("row")


def _found(phrases: Phrases):
    """Reads an id and a text; returns the id with what was found."""

    def run(batches):
        for batch in batches:
            counts, spans, items = phrases.scan(batch.column(1).to_pylist())
            ranges = [[{"first": a, "last": b} for a, b in some] for some in spans]
            listed = [sorted(x for x in ids if x is not None) for ids in items]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(ranges, ARROW_SPANS), pa.array(listed, pa.list_(pa.string()))],
                names=[batch.schema.names[0], "n_words", "spans", "items"],
            )

    return run


def _found_in_parts(texts: DataFrame, items: DataFrame, window: int, parts: int) -> DataFrame:
    """For ``row`` and ``text``: what all parts find in a text, put together by ``row``."""
    passes = [
        stored(texts.select("row", "text").mapInArrow(_found(phrases), f"row bigint, {FOUND}"), "passages")
        for phrases in phrase_parts(items, window, parts)
    ]
    together = reduce(DataFrame.unionAll, passes).groupBy("row").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return together.mapInArrow(_merge_spans, together.schema)


def _merge_spans(batches):
    for batch in batches:
        merged = []
        for spans in batch.column("spans").to_pylist():
            ranges = np.array([(s["first"], s["last"]) for s in spans], dtype=np.int64).reshape(-1, 2)
            merged.append([{"first": a, "last": b} for a, b in _merged(ranges[:, 0], ranges[:, 1]).tolist()])
        place = batch.schema.get_field_index("spans")
        yield batch.set_column(place, batch.schema.field(place), pa.array(merged, batch.schema.field(place).type))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with every phrase of ``items`` cut out of ``text``; all rows and columns stay.

    Phrases are those of :func:`find_passages`.  All that a text holds are cut at once.  That can
    bring words together that form another phrase, so cut texts are searched again until
    nothing is found.  The size of the benchmark changes how often texts are read, not the result.
    """
    parts = part_count(items, part_bytes)
    if parts == 1:
        (phrases,) = phrase_parts(items, window, 1)
        return docs.mapInArrow(_cut_all(phrases, docs.columns.index("text")), docs.schema)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "text", F.struct("*").alias("doc")), "searched-texts")
    open_, cuts = rows.select("row", "text"), []
    while True:
        hits = _found_in_parts(open_, items, window, parts).where(F.size("spans") > 0).select("row", "spans")
        open_ = stored(open_.join(hits, "row").mapInArrow(_cut_found, "row bigint, text string"), "cut-texts")
        if open_.isEmpty():
            break
        cuts.append(open_.select("row", F.struct(F.lit(len(cuts)).alias("pass"), "text").alias("cut")))
    if not cuts:
        return docs
    last = reduce(DataFrame.unionAll, cuts).groupBy("row").agg(F.max("cut").alias("cut"))
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.col("cut.text"))
    return rows.join(last, "row", "left").select(
        *[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    )


def _cut_found(batches):
    for batch in batches:
        texts = [
            cut(text, [(s["first"], s["last"]) for s in spans])
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())
        ]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def _cut_all(phrases: Phrases, column: int):
    def run(batches):
        for batch in batches:
            texts = batch.column(column).to_pylist()
            open_ = range(len(texts))
            while open_:
                spans = phrases.scan([texts[i] for i in open_])[1]
                hits = [(i, some) for i, some in zip(open_, spans) if some]
                for i, some in hits:
                    texts[i] = cut(texts[i], some)
                open_ = [i for i, _ in hits]
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    return run
