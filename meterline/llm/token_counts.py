"""Token counts that are computed once per distinct text and kept in a cache.

The cache is a folder of Parquet files with a text's digest, its tokenizer's digest and its
number of tokens.  A run joins the digests of its texts to it, encodes only what is missing,
once for each distinct text, and appends those counts for the next run.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.tokens import TokenizerFile
from meterline.operators.lookup import fits_broadcast
from meterline.session import stored

CACHE = "digest string, n_tokens bigint, tokenizer string"


def normalised(text: Column, tokenizer: TokenizerFile) -> Column:
    """The text up to differences that can't change its tokens; a null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    if tokenizer.drops_white_space:
        return F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "))
    return text


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: str, limit: int) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    No begin, end or other special tokens are added, and no text is cut or padded.  Null and
    empty texts have no tokens.  Repeated rows stay.  Only ``doc_id`` and ``text`` are read.
    The append is one Spark write: a run that fails leaves the cache as it was, and two runs
    that add the same digest do no harm.
    """
    digest = F.sha2(normalised(F.col("text"), tokenizer), 256)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    marked = stored(docs.select("doc_id", n_bytes.alias("n_bytes"), digest.alias("digest")), "text-digests")
    texts = docs.select(digest.alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    known = read_cache(docs, tokenizer, cache)
    if known is None:
        missing = _one_of_each(texts)
    else:
        new = stored(marked.select("digest").distinct().join(known, "digest", "left_anti"), "missing-digests")
        if fits_broadcast(new):  # then only the missing texts are shuffled
            missing = _one_of_each(texts.join(F.broadcast(new), "digest"))
        else:
            missing = _one_of_each(texts).join(new, "digest", "left_semi")
    counted = missing.mapInArrow(_count(tokenizer), "digest string, n_tokens bigint")
    counted.withColumn("tokenizer", F.lit(tokenizer.version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    counts = read_cache(docs, tokenizer, cache)
    return marked.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def _one_of_each(texts: DataFrame) -> DataFrame:
    return texts.groupBy("digest").agg(F.first("text").alias("text"))


def read_cache(docs: DataFrame, tokenizer: TokenizerFile, cache: str) -> DataFrame | None:
    """The counts stored for this tokenizer, one row per digest; None if there is no cache yet."""
    try:
        stored = docs.sparkSession.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.where(F.col("tokenizer") == tokenizer.version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _count(tokenizer: TokenizerFile):
    def run(batches):
        encoder = tokenizer.encoder()
        for batch in batches:
            counts = [len(ids) // 4 for ids in encoder.ids_of_each(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return run
