"""The operators applied to whole tables of a data folder, each as a job of its own.

Each job takes a session and the folder of Parquet tables and returns one row per record.
Jobs that need token ids read the tokenizer file from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import chat, decontaminate, fingerprints, packing, periodic_runs, quality, repetition, sharding
from meterline.llm import token_counts, toxicity, url_rules, vector_links
from meterline.llm.tokens import TokenizerFile
from meterline.session import new_run_dir
from meterline.sources.tables import read_table

SEQUENCE_TOKENS = 2048
TOXIC_FROM = 0.7
GOOD_GRADE = 1
KEEP_FROM = 0.5
MIN_TEXT_WORDS = 10
REPEATED_PERCENT = 20
REPEATED_WORDS = 50
SHARDS = 16
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> TokenizerFile:
    return TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], name))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, picked by their id, from whose labels nothing is learnt."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def learning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontaminate.find_passages(docs, items)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["last"] - span["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), learning_labels(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, by a classifier that ignores which group it mentions."""
    model = fit_toxicity(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score_column(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of fixed length."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def fit_quality(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    return quality.fit_quality(read_table(spark, data_dir, "documents"), learning_labels(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected quality grade of every document, its chance to be good, and whether to keep it."""
    model = fit_quality(spark, data_dir)
    graded = read_table(spark, data_dir, "documents").select(
        "doc_id", model.grade_columns(F.col("text"), GOOD_GRADE).alias("grade")
    )
    return graded.select("doc_id", "grade.*").withColumn("kept", F.col("tail_probability") >= KEEP_FROM)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of almost parallel embeddings under one label, and the one of each to keep."""
    return vector_links.near_vectors(read_table(spark, data_dir, "embeddings"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by their address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one shard more."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.with_slots(rows, "shard", "doc_id", "text_crc32", "size")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document.  Each run fills a cache of its own."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file(), new_run_dir(spark, "token-counts"), SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near copies."""
    return fingerprints.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples and read them back as counts and digests."""
    return chat.digests(chat.training_examples(turns))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: those long enough that say little twice and nothing long."""
    measured = repetition.repetition(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < MIN_TEXT_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    kept = ~failed & repetition.says_little_twice(REPEATED_PERCENT, REPEATED_WORDS)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), kept.alias("kept"), "longest_repeat",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests of them all."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("_longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", (-F.col("_longest.col2")).alias("start"), F.col("_longest.length"), (-F.col("_longest.col3")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.col3")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
