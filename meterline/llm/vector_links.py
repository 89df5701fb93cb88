"""Near-duplicate vectors by tiles of 8-bit products with proven error bounds.

Every unit vector x is stored as a scale times 8-bit integers q, and the length of what
that leaves out is kept.  A tile of integer products gives every pair's cosine up to a
bound that follows from those lengths.  Only pairs whose cosine could reach the threshold
are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import smallest_reachable
from meterline.session import stored

TILE_ROWS = 8192
#: Rows of a tile whose products are held at a time.
BLOCK_ROWS = 512


def near_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors with the same label and length are linked if their cosine is ``threshold``
    or more.  ``component_id`` is the smallest vec_id reachable by links, itself included,
    and ``kept`` marks that vector.  A vector that is null, empty or zero, or holds a null or
    a non-finite number, links with nothing, and so does one without a label or vec_id.
    Equal vectors are compared once and counted in full.  Other columns are not read.
    """
    usable = F.coalesce(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    content = F.sha2(F.concat_ws(" ", F.col("label").cast("string"), F.col("embedding").cast("string")), 256)
    rows = vectors.select("vec_id", "label", "embedding", F.when(usable, content).alias("content"))
    distinct = stored(
        rows.where("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("label").alias("label"),
             F.any_value("embedding").alias("vector")),
        "vectors",
    )
    found = stored(_tiles(distinct, tile_rows).groupBy("label", "size", "one", "other").applyInArrow(
        _compare(threshold), "node bigint, links bigint, root bigint"
    ), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = smallest_reachable(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    by_content = (
        distinct.select("content", "node", "copies")
        .join(links, "node", "left")
        .join(roots, "node", "left")
        .select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("root", "node").alias("root"))
    )
    component = F.coalesce("root", "vec_id")
    return rows.select("vec_id", "content").join(by_content, "content", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _tiles(distinct: DataFrame, tile_rows: int) -> DataFrame:
    """Each label's vectors dealt into parts of about ``tile_rows``; every two parts meet in one group."""
    sized = distinct.withColumn("size", F.size("vector"))
    parts = sized.groupBy("label", "size").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    return (
        sized.join(parts, ["label", "size"])
        .withColumn("part", F.pmod(F.xxhash64("content"), F.col("parts")))
        .withColumn("meets", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        .select("label", "size", F.least("part", "meets").alias("one"), F.greatest("part", "meets").alias("other"),
                "part", "node", "copies", "vector")
    )


def _compare(threshold: float):
    block_rows = BLOCK_ROWS

    def run(tile: pa.Table) -> pa.Table:
        node, copies, part, one = (tile.column(c).to_numpy() for c in ("node", "copies", "part", "one"))
        vectors = tile.column("vector").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        within = tile.column("other")[0].as_py() == one[0]
        first = np.flatnonzero(part == one)
        second = first if within else np.flatnonzero(part != one)
        links, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        for i, j in linked_pairs(vectors[first], None if within else vectors[second], threshold, block_rows):
            i, j = first[i], second[j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            root = _joined(root, i, j)
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "root": node[root[linked]]})

    return run


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, scales, and the length of each vector's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def linked_pairs(
    a: np.ndarray, b: np.ndarray | None, threshold: float, block_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i in ``a``, j in ``b``) whose cosine reaches the threshold; with no ``b``, i < j within ``a``.

    They come in one batch for each ``block_rows`` of ``a``, so that a group of many near vectors never fills the memory.
    """
    unit_a = _unit(a)
    unit_b = unit_a if b is None else _unit(b)
    (qa, sa, ea), (qb, sb, eb) = quantised(unit_a), quantised(unit_b)
    # sums of products of 8-bit integers are exact in this type
    exact = np.float32 if 127 * 127 * a.shape[1] < 2**24 else np.float64
    qb = qb.T.astype(exact)
    for start in range(0, len(a), block_rows):
        rows, after = slice(start, start + block_rows), start if b is None else 0
        about = (qa[rows].astype(exact) @ qb[:, after:]) * sa[rows, None] * sb[after:]
        # x.y = (x - dx).(y - dy) + dx.y + (x - dx).dy, with |y| = 1 and |x - dx| <= 1 + |dx|
        about += ea[rows, None] + (1 + ea[rows, None]) * eb[after:]
        i, j = np.nonzero(about >= threshold - 1e-9)
        i, j = i + start, j + after
        if b is None:
            i, j = i[i < j], j[i < j]
        sure = np.zeros(len(i), dtype=bool)
        for some in range(0, len(i), 1 << 16):
            pairs = slice(some, some + (1 << 16))
            sure[pairs] = np.einsum("ij,ij->i", unit_a[i[pairs]], unit_b[j[pairs]]) >= threshold
        yield i[sure], j[sure]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` gives each position the smallest one it is connected to; the same with the pairs (i, j) added."""
    while len(i):
        i, j = root[i], root[j]
        apart = i != j
        i, j = i[apart], j[apart]
        new = root.copy()
        np.minimum.at(new, np.maximum(i, j), np.minimum(i, j))
        while (new != new[new]).any():
            new = new[new]
        root = new
    return root
