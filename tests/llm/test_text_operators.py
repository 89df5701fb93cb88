"""Operators on document texts, against brute force over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash

from meterline.llm import decontaminate, fingerprints, packing, token_counts
from meterline.llm.fm_index import FMIndex
from meterline.llm.tokens import TokenizerFile

DOCS = "doc_id bigint, text string, n_words int, items string, bits int, digest int"


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 7, "x", 7, 7) for i, text in rows], DOCS)


def made_up_texts(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    words = ["River", "stone,", "lamp", "été", "seven", "42", "moss.", "a", "gate"]
    return [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(n)]


# Index and passages ----------------------------------------------------------------------


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 4, 600)
    codes[:40] = 1  # a long run of one word
    index = FMIndex(codes)
    phrases = np.array([[0, a, b] if a else [0, 0, b] for a in range(5) for b in range(1, 5)])
    low, high = index.search(phrases)
    for phrase, start, end in zip(phrases, low, high):
        wanted = phrase[phrase > 0]
        expected = [i for i in range(len(codes) - len(wanted) + 1) if (codes[i : i + len(wanted)] == wanted).all()]
        assert sorted(index.locate(np.arange(start, end))) == expected


def brute_force_passages(text, items, window):
    words_of = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        phrase_words = words_of(item)
        for start in range(max(1, len(phrase_words) - window + 1) if phrase_words else 0):
            phrase = phrase_words[start : start + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at : at + len(phrase)] == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    found.add(item_id)
    return len(words), hit, {str(x) for x in found if x is not None}


def test_passages_match_brute_force(spark):
    texts = [*made_up_texts(1, 60), None, "", "...", "River stone lamp " * 400]
    items = [(1, "river STONE lamp gate"), (2, "a gate"), (2, "a gate"), (3, None), (4, ""), (None, "seven 42"), (10, "Été, été lamp")]
    rows = [(i // 2, text) for i, text in enumerate(texts)]  # ids come twice
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.find_passages(documents(spark, rows), benchmark, window=3).collect()
    assert len(got) == len(rows)
    expected = []
    for doc_id, text in rows:
        n, hit, found = brute_force_passages(text, items, 3)
        expected.append((doc_id, n, sorted(hit), sorted(found)))
    seen = [(r.doc_id, r.n_words, [w for s in r.spans for w in range(s["first"], s["last"])], r["items"]) for r in got]
    assert sorted(seen) == sorted(expected)


def test_removal_leaves_no_passage_and_keeps_clean_texts(spark):
    items = [(1, "river stone lamp")]
    rows = [(1, "Go, river river stone lamp stone lamp! Stay."), (2, "river of stone"), (3, None), (3, None), (4, "")]
    docs = documents(spark, rows)
    cleaned = decontaminate.remove_passages(docs, spark.createDataFrame(items, "item_id bigint, text string"), window=3)
    assert cleaned.schema == docs.schema
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts == {1: "Go, ! Stay.", 2: "river of stone", 3: None, 4: ""}
    assert cleaned.count() == 5


def test_passages_with_empty_tables(spark):
    no_items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_passages(documents(spark, [(1, "a b")]), no_items).first()["spans"] == []
    assert decontaminate.find_passages(documents(spark, []), no_items).count() == 0


def nested_phrases(seed: int) -> tuple[list[str], list[str]]:
    """Phrases of three words, and texts in which some phrases stand inside others."""
    rng = np.random.default_rng(seed)
    phrases = [" ".join(rng.choice(list("abcdefgh"), 3)) for _ in range(40)]
    texts = []
    for _ in range(50):
        text = ["x"]
        for phrase in rng.choice(phrases, 5):
            at = rng.integers(0, len(text) + 1)
            text[at:at] = phrase.split()
        texts.append(" ".join(text))
    return phrases, texts


def test_benchmark_in_several_parts_gives_the_same(spark):
    phrases, texts = nested_phrases(4)
    docs = documents(spark, [*((i // 2, text) for i, text in enumerate(texts)), (None, "a"), (7, None)])
    items = spark.createDataFrame(list(enumerate(phrases)), "item_id bigint, text string")
    assert decontaminate.part_count(items, 50) > 3
    by_text = lambda df: sorted(map(repr, df.collect()))
    for operator in (decontaminate.find_passages, decontaminate.remove_passages):
        assert by_text(operator(docs, items, window=3, part_bytes=50)) == by_text(operator(docs, items, window=3))
    cleaned = decontaminate.remove_passages(docs, items, window=3, part_bytes=50)
    assert cleaned.columns == docs.columns and cleaned.count() == 52
    assert all(not found.spans for found in decontaminate.find_passages(cleaned, items, window=3).collect())


def test_several_parts_without_a_passage(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    items = spark.createDataFrame([(1, "c d"), (2, "e f")], "item_id bigint, text string")
    assert sorted(map(repr, decontaminate.remove_passages(docs, items, part_bytes=2).collect())) == sorted(map(repr, docs.collect()))


# Tokens ----------------------------------------------------------------------------------

ODD_TEXTS = [
    None, "", "  ", "It's 3.14, isn't it?...", "<|endoftext|> x<|endoftext|>", "É\u0301cole \u0130. \u03a3\u03a3. \u0958.",
    "a_.b ,, .\x1c. \u3000no\u0085 yes", "word " * 5000, "漢字 naïve NAÏVE",
]


def test_word_memory_gives_the_library_ids(tokenizer, library):
    encoder = tokenizer.encoder()
    rng = np.random.default_rng(0)
    parts = ["a", "É", "é", "\u03a3", ".", " ", ",", "'s", "\n", "1", "½", "»", "_", "\x1c", "<|endoftext|>", "<|", "\u0130", "क़", "the "]
    fuzz = ["".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(3000)]
    for text in [*ODD_TEXTS, *fuzz]:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_use_the_library_alone(name):
    file = TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert not file.drops_white_space
    assert len(file.encoder().ids("two  spaces")) > len(file.encoder().ids("two"))
    assert file.encoder().ids(None) == b""


def test_token_counts_and_cache(spark, tokenizer, library, tmp_dir):
    rows = [(i, text) for i, text in enumerate([*ODD_TEXTS, "again", "again", " again\n"])] + [(None, "x"), (0, None)]
    cache = f"{tmp_dir}/cache"
    expected = sorted(
        (str(i), len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 100) for i, t in rows
    )
    for _ in range(2):
        got = token_counts.count_tokens(documents(spark, rows), tokenizer, cache, limit=100).collect()
        assert sorted((str(r[0]), *r[1:]) for r in got) == expected
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count() == len({" ".join((t or "").split(" ")).strip() for t in {
            re.sub(r"[ \t\n\x0b\f\r]+", " ", t or "").strip(" ") for _, t in rows}})  # the second run added nothing
    assert token_counts.count_tokens(documents(spark, []), tokenizer, f"{tmp_dir}/none", 100).count() == 0


# Packing ---------------------------------------------------------------------------------


def test_packed_sequences_hold_every_document(spark, tokenizer, library):
    rows = [(i, text) for i, text in enumerate([*made_up_texts(4, 80), *ODD_TEXTS])] + [(3, "twice"), (3, "twice"), (None, "no id")]
    pieces = packing.token_pieces(documents(spark, rows), tokenizer, limit=64, keep_ids=True)
    packed = packing.pack(pieces, 64)
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            expected.append((str(doc_id), piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), part))
    placed = packed.collect()
    assert sorted((str(r[0]), *r[1:6]) for r in placed) == sorted(expected)
    sequences = packing.sequences(packed).collect()
    assert sum(len(r.ids) for r in sequences) == sum(len(e[5]) for e in expected)
    assert max(len(r.ids) for r in sequences) <= 64
    for r in placed:
        whole = next(s.ids for s in sequences if s.sequence_id == r.sequence_id)
        assert whole[r.offset : r.offset + r.length] == r.ids


def test_packing_keeps_large_ids_beside_a_null_one(spark, tokenizer):
    rows = [(2**60 + 1, "a"), (2**60 + 3, "b"), (None, "c")]
    packed = packing.pack(packing.token_pieces(documents(spark, rows), tokenizer, limit=64), 64).collect()
    assert {row.doc_id for row in packed} == {2**60 + 1, 2**60 + 3, None}


def test_each_piece_goes_where_the_squares_stay_smallest():
    rng = np.random.default_rng(3)
    lengths, limit = rng.integers(1, 21, 300), 20
    sequences, offsets = packing.place(lengths, limit)
    free: dict[int, int] = {}

    def squares(state):
        values = [v for v in state.values() if v]
        return sum(values.count(v) ** 2 for v in set(values))

    for size, sequence, offset in zip(lengths.tolist(), sequences.tolist(), offsets.tolist()):
        choices = [squares({**free, s: v - size}) for s, v in free.items() if v >= size] + [squares({**free, -1: limit - size})]
        assert offset == limit - free.get(sequence, limit)
        free[sequence] = free.get(sequence, limit) - size
        assert squares(free) == min(choices)


def test_packing_wastes_little():
    lengths = np.random.default_rng(8).integers(1, 1500, 5000)
    sequences, _ = packing.place_tightly(lengths, 2048)
    assert np.bincount(sequences, lengths).max() <= 2048
    assert len(np.unique(sequences)) <= 1.01 * lengths.sum() / 2048


# Fingerprints ----------------------------------------------------------------------------


def brute_force_simhash(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


@pytest.mark.parametrize("cell_rows", [4096, 5])
def test_near_duplicates_match_brute_force(spark, cell_rows):
    long_text = " ".join(made_up_texts(6, 40))
    near = [long_text + f" end {i}" for i in range(40)]  # a large group of near copies
    texts = [*made_up_texts(7, 60), *near, None, "", "  ", "One word", "one  WORD", long_text * 30]
    rows = [(i, text) for i, text in enumerate(texts)] + [(5, texts[5]), (5, texts[5])]
    bits = {i: brute_force_simhash(text, 4) for i, text in rows}
    root = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 4:
                    root[a] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root) and all(
            root[a] == root[b] for a in bits for b in bits if (bits[a] ^ bits[b]).bit_count() <= 4
        ):
            break
    got = fingerprints.near_duplicates(documents(spark, rows), 4, 4, cell_rows=cell_rows).collect()
    assert sorted(map(tuple, got)) == sorted((i, format(bits[i], "016x"), root[i]) for i, _ in rows)


@pytest.mark.parametrize("fingerprints_held", [10, 10**8, 10**10, 10**13])
def test_close_fingerprints_share_a_part(fingerprints_held):
    masks = fingerprints.shared_parts(fingerprints_held, 4)
    rng = np.random.default_rng(fingerprints_held)
    for _ in range(500):
        difference = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(not difference & mask for mask in masks)
    assert sum(fingerprints_held / 2 ** mask.bit_count() for mask in masks) < 1e6


@pytest.mark.parametrize("held", [10**8, 10**10])
def test_longer_shared_parts_find_the_same(spark, monkeypatch, held):
    base = " ".join(made_up_texts(6, 40))
    docs = documents(spark, list(enumerate([*made_up_texts(7, 60), *[f"{base} end {i}" for i in range(40)]])))
    expected = sorted(fingerprints.near_duplicates(docs).collect())
    masks = fingerprints.shared_parts(held, 4)
    assert len(masks) > 5
    monkeypatch.setattr(fingerprints, "shared_parts", lambda n, max_bits: masks)
    assert sorted(fingerprints.near_duplicates(docs).collect()) == expected


def test_near_duplicates_without_ids_or_rows(spark):
    got = fingerprints.near_duplicates(documents(spark, [(None, "alone here"), (None, "a"), (4, "a")])).collect()
    assert sorted(str(r.component_id) for r in got) == ["4", "4", "None"]
    assert fingerprints.near_duplicates(documents(spark, [])).count() == 0
