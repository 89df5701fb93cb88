"""Repetition, periodic runs and spelling variants, against brute force over made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from meterline.llm import periodic_runs, queries, repetition, spelling

DOCS = "doc_id bigint, text string, n int, word string, id int, runs string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 7, "x", 7, "x") for i, text in rows], DOCS)


def made_up_words(rng: random.Random) -> list[str]:
    """Phrases of few words, some of them several times in a row."""
    words = []
    for _ in range(rng.randrange(5)):
        phrase = [rng.choice("abcd"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 9))]
        words += phrase * rng.randrange(1, 7) + phrase[: rng.randrange(len(phrase))]
    return words


# Repetition ------------------------------------------------------------------------------


def repeats_by_brute_force(words, min_words):
    covered, longest = set(), 0
    for one in range(len(words)):
        for other in range(one + 1, len(words)):
            size = 0
            while other + size < len(words) and words[one + size] == words[other + size]:
                size += 1
            if size >= min_words:
                longest = max(longest, size)
                covered |= {*range(one, one + size), *range(other, other + size)}
    return covered, longest


@pytest.mark.parametrize("min_words", [1, 2, 3, 5, 8])
def test_repeats_match_brute_force(min_words):
    rng = random.Random(min_words)
    texts = [[w.encode() for w in made_up_words(rng)] for _ in range(60)]
    covered, longest, spans = repetition.repeated_spans(texts, min_words)
    for words, size, most, found in zip(texts, covered, longest, spans):
        wanted, wanted_most = repeats_by_brute_force(words, min_words)
        assert {i for span in found for i in range(span["first"], span["last"])} == wanted
        assert (size, most) == (len(wanted), wanted_most)


def test_repetition_measures_each_document(spark):
    rows = [
        (1, "One two, three #1.\n \nx <b>\nOne two, three #1."), (2, None), (2, ""), (None, "a b"),
        (3, "same " * 30_000), (3, "été\u00a0été été"),
    ]
    got = repetition.repetition(documents(spark, rows), min_words=3).collect()
    measured = sorted(tuple(row)[1:7] for row in got)
    assert measured == sorted([
        (10, 34, 4, 1, 8, 4), (0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0), (2, 2, 0, 0, 0, 0),
        (30_000, 120_000, 0, 0, 30_000, 29_999), (2, 10, 0, 0, 0, 0),
    ])
    assert repetition.repetition(documents(spark, [])).count() == 0


def test_repetition_verdicts_over_the_odd_tables(spark, odd_dir):
    got = {row.doc_id: row for row in queries.repetition_verdicts(spark, odd_dir).collect()}
    texts = pd.read_parquet(f"{odd_dir}/documents.parquet")[["doc_id", "text"]]
    assert len(got) == len(texts)
    for doc_id, text in texts.itertuples(index=False):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        row = got[doc_id]
        assert tuple(row)[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed,
        )
        assert row.kept == (not failed and row.longest_repeat <= 50)


# Periodic runs ---------------------------------------------------------------------------


def runs_by_brute_force(words, min_words=6):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(min_words, 4 * period):
                found.setdefault((start, length), period)  # the smallest comes first
            at += 1
    return sorted([(start, length, period) for (start, length), period in found.items()], key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(3000):
        words = made_up_words(rng)
        assert periodic_runs.find_runs(words) == runs_by_brute_force(words)


def test_runs_of_long_texts_take_little_time():
    for words in (["x"] * 50_000, (["x"] * 500 + ["y"]) * 60, [str(i % 700) for i in range(50_000)]):
        assert periodic_runs.find_runs(words)[-1][1] > 450


def test_run_digests(spark):
    rows = [(1, "go  go go\ngo go go now a b a b a b a b c"), (2, None), (2, ""), (None, "go go go"), (3, "x " * 7)]
    got = {(row.doc_id, row.n_runs): row for row in queries.run_digests(documents(spark, rows)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1, 2])[2:] == (7, 8, 2, 4000, sha("0,6,1\n7,8,2\n"), sha("go now a b c"))
    assert tuple(got[2, 0])[2:] == (None, None, None, None, sha(""), sha(""))
    assert got[None, 0].collapsed_sha256 == sha("go go go")
    assert tuple(got[3, 1])[2:] == (0, 7, 1, 7000, sha("0,7,1\n"), sha("x"))
    assert queries.run_digests(documents(spark, [])).count() == 0


# Spelling variants -----------------------------------------------------------------------


def variants_by_brute_force(texts, min_letters, min_count, times):
    counts = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= min_letters)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    sharing = defaultdict(set)
    for word in counts:
        sharing[word].add(word)
        for i in range(len(word)):
            sharing[word[:i] + word[i + 1 :]].add(word)
            sharing[i, word[:i] + word[i + 1 :]].add(word)
    near = defaultdict(set)
    for shared, words in sharing.items():
        for word in words:
            near[word] |= words - {word} if isinstance(shared, tuple) else {shared} & counts.keys() - {word}
            if not isinstance(shared, tuple) and shared in counts and shared != word:
                near[shared].add(word)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= times * counts[word]:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, [1.02**-i for i in range(400)], k=60)) for _ in range(80)]
    texts += [None, "", "AAbÉ aab-aab 12aab", "aab " * 4000, "b" * 30_000, "b" * 30_000]
    docs = documents(spark, enumerate(texts))
    got = sorted(map(tuple, spelling.spelling_variants(docs, min_letters=3, min_count=2, times=3).collect()))
    assert got == variants_by_brute_force(texts, 3, 2, 3)
    assert any(form and root != form for _, form, root, *_ in got)


def test_spelling_variants_of_nothing(spark):
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
    assert spelling.spelling_variants(documents(spark, [(1, None), (2, "once upon")])).count() == 0
