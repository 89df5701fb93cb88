"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents its predecessor kept and the folder of source
tables, and returns a DataFrame.  ``run`` writes every stage's result as Parquet and reads
it back for the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import decontaminate, fingerprints, packing, queries
from meterline.session import new_run_dir, steps_removed, stored
from meterline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely below the good grade than at it or above."""
    model = queries.fit_quality(spark, data_dir)
    grade = model.grade_columns(F.col("text"), queries.GOOD_GRADE)
    return docs.where(grade["tail_probability"] >= queries.KEEP_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier marks."""
    model = queries.fit_toxicity(spark, data_dir)
    return docs.where(model.score_column(F.col("text")) < queries.TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near copies, keep one: the document with the smallest id.

    Rows are told apart by a number of their own, so documents without an id are compared too,
    and different texts under one id both stay.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    groups = fingerprints.near_duplicates(texts, shingle_words=4, max_bits=4).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("kept")).select("kept._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    items = read_table(spark, data_dir, "benchmark")
    cleaned = decontaminate.remove_passages(docs, items)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of fixed length."""
    pieces = packing.token_pieces(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS)
    return packing.pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("simhash near-dedup", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences.  What a stage wrote goes when the next one's result is written; the last one's stays."""
    docs, written = read_table(spark, data_dir, "documents"), []
    for name, stage in STAGES:
        with steps_removed(spark) as steps:
            result = stage(spark, docs, data_dir)
            folder = new_run_dir(spark, name.replace(" ", "-"))
            result.write.parquet(folder)
            steps += written
        docs, written = spark.read.schema(result.schema).parquet(folder), [folder]
    return docs
