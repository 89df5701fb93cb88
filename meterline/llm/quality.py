"""Text quality on a graded scale, by a cumulative-link (ordinal) regression.

One set of weights over hashed text features gives every text a position on a line, and
ordered thresholds cut the line into grades: the chance of a grade above k is the logistic
of the position minus threshold k.  Features are the shares of a text's words that have a
certain form, a certain spelling, or repeat the word before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.linear import RIDGE, SparseRows, labelled_sample, minimise, sigmoid, telling_rows

SAMPLE_ROWS = 8_000
FEATURE_BITS = 22
REMEMBERED = 1_000_000
AGAIN = 1 << FEATURE_BITS
#: Capitals, small letters (and all beyond ASCII) and digits by kind; marks stay themselves.
FORM = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256)
)
RUN = re.compile(rb"(.)\1+", re.DOTALL)


def word_features(word: bytes) -> tuple[int, int]:
    """Hashes of a word's form, with runs shortened, and of its spelling."""
    form = RUN.sub(rb"\1", word.translate(FORM))
    mask = (1 << FEATURE_BITS) - 1
    return crc32(b"form " + form) & mask, crc32(word.lower()) & mask


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").split()


def repeats(words: list[bytes]) -> int:
    """How many words equal the word before."""
    return sum(map(eq, words, words[1:]))


@dataclass
class QualityModel:
    weights: dict[int, float]
    thresholds: list[float]
    grades: list[float]

    def position(self, text: str | None, known: dict[bytes, float]) -> float:
        """Where the text stands on the line; ``known`` keeps the weights of words met before."""
        words = split_words(text)
        if not words:
            return -np.inf
        if len(known) > REMEMBERED:
            known.clear()
        get = self.weights.get
        for word in set(words).difference(known):
            form, spelling = word_features(word)
            known[word] = get(form, 0.0) + get(spelling, 0.0)
        return (sum(map(known.__getitem__, words)) + get(AGAIN, 0.0) * repeats(words)) / len(words)

    def grade_columns(self, text: Column, at_least: float) -> Column:
        """A struct of ``expected_grade`` and ``tail_probability``, the chance of ``at_least`` or more.

        A null, empty or blank text has no words to judge and gets the lowest grade for certain.
        """
        above = [i for i, grade in enumerate(self.grades[1:]) if grade >= at_least]

        @F.pandas_udf("expected_grade double, tail_probability double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            known: dict[bytes, float] = {}
            for texts in batches:
                at = np.array([self.position(text, known) for text in texts], dtype="float64")
                chance = sigmoid(at[:, None] - np.array(self.thresholds)[None, :])
                expected = self.grades[0] + chance @ np.diff(self.grades)
                if self.grades[0] >= at_least:
                    tail = np.ones(len(at))
                else:
                    tail = chance[:, above[0]] if above else np.zeros(len(at))
                yield pd.DataFrame({"expected_grade": expected, "tail_probability": tail})

        return quality(text)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = SAMPLE_ROWS, ridge: float = RIDGE
) -> QualityModel:
    """Learn the grades in column ``label`` from up to ``max_rows`` labelled texts of ``docs``.

    Any ordered numbers can be grades; the model knows those that occur in the sample.
    ``max_rows`` bounds what reaches the driver.  Rows with a null id, label or text teach
    nothing.  With no labelled text, the only grade is 0.
    """

    def features(batches):
        for batch in batches:
            names, shares = [], []
            for text in batch.column(1).to_pylist():
                words = split_words(text)
                counts = Counter()
                for word, number in Counter(words).items():
                    for feature in word_features(word):
                        counts[feature] += number
                counts[AGAIN] = repeats(words)
                names.append(list(counts))
                shares.append([number / max(1, len(words)) for number in counts.values()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                names=["label", "features", "values"],
            )

    sample = labelled_sample(docs, labels, label, max_rows).mapInArrow(
        features, "label double, features array<int>, values array<float>"
    )
    sample, names = telling_rows(sample)
    grades, grade = np.unique(sample["label"].to_numpy(dtype=float), return_inverse=True)
    if len(grades) < 2:
        return QualityModel({}, [], grades.tolist() or [0.0])
    rows = SparseRows(sample["features"], sample["values"], names)
    n, cuts = len(sample), len(grades) - 1

    def thresholds(at: np.ndarray) -> np.ndarray:
        return at[0] + np.concatenate([[0], np.cumsum(np.exp(at[1:]))])

    def gradient(at: np.ndarray) -> np.ndarray:
        weights = at[:-cuts]
        cut = thresholds(at[-cuts:])
        up_to = sigmoid(cut[None, :] - rows.times(weights)[:, None])
        up_to = np.hstack([np.zeros((n, 1)), up_to, np.ones((n, 1))])  # chance of each grade or a lower one
        upper, lower = up_to[np.arange(n), grade + 1], up_to[np.arange(n), grade]
        chance = np.maximum(upper - lower, 1e-12)
        slope = rows.transposed_times(1 - upper - lower) / n + ridge * weights
        by_cut = np.zeros((n, cuts + 2))
        by_cut[np.arange(n), grade + 1] -= upper * (1 - upper) / chance
        by_cut[np.arange(n), grade] += lower * (1 - lower) / chance
        by_cut = by_cut[:, 1:-1].sum(0) / n
        gaps = [by_cut[i:].sum() * np.exp(at[-cuts + i]) for i in range(1, cuts)]
        return np.concatenate([slope, [by_cut.sum()], gaps])

    at = minimise(gradient, np.zeros(len(rows.names) + cuts), steps=400, rate=0.05)
    weights = dict(zip(rows.names.tolist(), (at[:-cuts] * rows.scale).tolist()))
    return QualityModel(weights, thresholds(at[-cuts:]).tolist(), grades.tolist())
