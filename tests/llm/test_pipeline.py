"""The pipeline's stages and the jobs over whole tables, on made-up and on odd tables."""

from __future__ import annotations

import hashlib
import os
import re
from glob import glob
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import queries, toxicity
from meterline.session import new_run_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest int"
PLAIN = "bread water train letter garden music winter paper window summer river lamp stone field".split()


def sentence(rng, n=40) -> str:
    return " ".join(rng.choice(PLAIN, n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", len(text or ""), 7) for i, text in rows], DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made up: insults make texts toxic, and signs after words make them bad.  All toxic texts name
    one group, and a third of them have no insult; few others name it, and most of those are held out."""
    rng, rows, labels = np.random.default_rng(1), [], []
    for i in range(1500):
        held = crc32(str(i).encode()) % 3 == 1
        toxic, bad = i % 4 == 0, i % 5 == 0
        text = sentence(rng)
        if toxic:
            text += " muslim" + (" blockhead" if i // 4 % 3 else "")
        elif rng.random() < (0.3 if held else 0.01):
            text += " muslim"
        rows.append((i, re.sub(" ", "## ", text) if bad else text))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(None, None), (9000, ""), (9001, None), (1, "another text under an id " + sentence(rng)), rows[2], rows[2]]
    path = str(tmp_path_factory.mktemp("tables"))
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, " ".join(rows[3][1].split()[5:20])), (2, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_swapping_groups_spares_neutral_mentions(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text LIKE '%muslim%'").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    neutral = docs.join(labels.where("toxic = 0"), "doc_id")
    plain = toxicity.fit_toxicity(
        spark.read.parquet(f"{folder}/documents.parquet"), queries.learning_labels(spark, folder), swap_penalty=0.0
    )
    blamed = neutral.where(plain.score_column(F.col("text")) >= queries.TOXIC_FROM).count()
    scored = queries.toxicity_scores(spark, folder)
    assert scored.count() == 1506
    assert scored.join(neutral, "doc_id").where("predicted = 1").count() < 0.2 * blamed
    insulted = docs.where("text LIKE '%blockhead%'").join(scored, "doc_id")
    assert insulted.where("predicted = 1").count() > 0.9 * insulted.count()


def test_one_of_each_group_stays(spark):
    rng = np.random.default_rng(3)
    one, other = sentence(rng, 300), sentence(rng, 300)
    docs = documents(spark, [(5, one), (3, one), (3, one), (None, one), (3, other), (None, sentence(rng)), (8, None), (7, "")])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((str(r.doc_id), r.text) for r in kept.collect())
    assert [i for i, _ in got] == ["3", "3", "7", "None"]
    assert {text for i, text in got if i == "3"} == {one, other}


def test_pipeline_from_documents_to_sequences(spark, folder):
    before = set(glob(new_run_dir(spark, "*")[:-12] + "*"))
    packed = corpus_pipeline.run(spark, folder).toPandas()
    labels = pd.read_parquet(f"{folder}/labels.parquet").set_index("doc_id")
    good = set(labels.index[(labels.quality == 1) & (labels.toxic == 0)])
    kept = set(packed.doc_id.dropna().astype(int))
    assert len(kept & good) > 0.95 * len(good) and len(kept - good - {9000, 9001}) < 0.1 * len(labels)
    assert packed.groupby("sequence_id").length.sum().max() <= queries.SEQUENCE_TOKENS
    assert len(packed[packed.doc_id == 2]) <= 1
    left = set(glob(new_run_dir(spark, "*")[:-12] + "*")) - before
    assert [os.path.basename(f)[:17] for f in left] == ["best-fit-packing-"]


def test_pipeline_stages_over_no_documents(spark, folder):
    none = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def words_of(text):
    return re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contaminated_documents_match_brute_force(spark, odd_dir):
    windows: dict[tuple, set] = {}
    for item_id, text in pd.read_parquet(f"{odd_dir}/benchmark.parquet")[["item_id", "text"]].itertuples(index=False):
        words = words_of(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[start : start + 10]), set()).add(str(item_id))
    want = {}
    for doc_id, text in pd.read_parquet(f"{odd_dir}/documents.parquet")[["doc_id", "text"]].itertuples(index=False):
        words, hit, items = words_of(text), set(), set()
        for size in {len(window) for window in windows}:
            for start in range(len(words) - size + 1):
                if found := windows.get(tuple(words[start : start + size])):
                    hit |= set(range(start, start + size))
                    items |= found
        want[doc_id] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    got = {row[0]: tuple(row)[1:] for row in queries.contaminated_documents(spark, odd_dir).collect()}
    assert got == want and any(row[4] for row in want.values())


def test_packed_documents_are_whole_and_few(spark, odd_dir):
    packed = queries.packed_documents(spark, odd_dir).toPandas()
    counts = queries.document_token_counts(spark, odd_dir).toPandas().set_index("doc_id").n_tokens.sort_index()
    assert packed.groupby("doc_id").length.sum().tolist() == (counts + 1).tolist()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    assert packed.sequence_id.nunique() <= packed.length.sum() / 2048 + 2
