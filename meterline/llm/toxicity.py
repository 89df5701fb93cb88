"""A toxicity classifier that does not react to which group a text mentions.

A logistic model over words and word beginnings learns from labelled texts.  Every such text
that names a group is also written with each other term of the same kind in its place, and
the squared change of its score is added to what the fit minimises.  A neutral mention of a
group then adds nothing to a score, even where toxic texts mention it often.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.decontaminate import words_of
from meterline.llm.linear import RIDGE, SparseRows, labelled_sample, minimise, sigmoid, telling_rows

SAMPLE_ROWS = 8_000
FEATURE_BITS = 22
REMEMBERED = 1_000_000
SWAPS = pa.list_(pa.list_(pa.struct([("feature", pa.int32()), ("change", pa.int32())])))
#: Terms that can stand for one another in a sentence without making it more or less toxic.
IDENTITY_GROUPS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"), ("female", "male"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("immigrant", "refugee", "foreigner", "citizen"), ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic"),
    ("muslime", "christen", "juden", "hindus"), ("frau", "mann"), ("frauen", "männer"),
    ("musulman", "chrétien", "juif", "hindou"), ("femme", "homme"), ("femmes", "hommes"),
    ("musulmán", "cristiano", "judío", "hindú"), ("mujer", "hombre"), ("mujeres", "hombres"),
)


def word_features(word: bytes) -> list[int]:
    """Hashes of a word and of its first four, five and six bytes."""
    return [crc32(part) & ((1 << FEATURE_BITS) - 1) for part in (b"=" + word, word[:4], word[:5], word[:6])]


def distinct_words(text: str | None) -> set[bytes]:
    return set(words_of((text or "").lower()))


@dataclass
class ToxicityModel:
    weights: dict[int, float]
    bias: float

    def score(self, text: str | None, known: dict[bytes, float]) -> float:
        """From 0 to 1; ``known`` keeps the weights of words met before."""
        words = distinct_words(text)
        if len(known) > REMEMBERED:
            known.clear()
        for word in words.difference(known):
            known[word] = sum(map(self.weights.get, word_features(word), repeat(0.0)))
        return float(sigmoid(self.bias + sum(map(known.__getitem__, words))))

    def score_column(self, text: Column) -> Column:
        """The score of each text; null and empty texts get the score of a text without words."""

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[bytes, float] = {}
            for texts in batches:
                yield pd.Series([self.score(text, known) for text in texts], dtype="float64")

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    identity_groups=IDENTITY_GROUPS,
    swap_penalty: float = 10.0,
    max_rows: int = SAMPLE_ROWS,
    ridge: float = RIDGE,
) -> ToxicityModel:
    """Learn from up to ``max_rows`` of the texts in ``docs`` that ``labels`` marks with 1 or 0.

    ``max_rows`` bounds what reaches the driver.  Rows with a null id, label or text teach
    nothing.  With no labelled text at all, every score is 0.5.
    """
    others = {
        term.encode(): [other.encode() for other in group if other != term] for group in identity_groups for term in group
    }

    def features(batches):
        for batch in batches:
            words = [distinct_words(text) for text in batch.column(1).to_pylist()]
            counts = [Counter(f for word in some for f in word_features(word)) for some in words]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                    pa.array([list(c.values()) for c in counts], pa.list_(pa.float32())),
                    pa.array([swapped_texts(some, others) for some in words], SWAPS),
                ],
                names=["label", "features", "values", "swaps"],
            )

    sample = labelled_sample(docs, labels, label, max_rows).mapInArrow(
        features, "label double, features array<int>, values array<float>, swaps array<array<struct<feature:int,change:int>>>"
    )
    sample, names = telling_rows(sample)
    if sample.empty:
        return ToxicityModel({}, 0.0)
    target = sample["label"].to_numpy()
    rows = SparseRows(sample["features"], sample["values"], names)
    text_of, swaps = _changes(sample["swaps"], rows)
    share_of_text = 1 / np.bincount(text_of, minlength=len(sample))[text_of]

    def gradient(at: np.ndarray) -> np.ndarray:
        weights, bias = at[:-1], at[-1]
        logit = rows.times(weights) + bias
        score = sigmoid(logit)
        error = (score - target) / len(target)
        swapped = sigmoid(logit[text_of] + swaps.times(weights))
        change = 2 * swap_penalty / len(target) * share_of_text * (score[text_of] - swapped)
        of_swapped = -change * swapped * (1 - swapped)
        error += np.bincount(text_of, change * (score * (1 - score))[text_of] + of_swapped, len(target))
        slope = rows.transposed_times(error) + swaps.transposed_times(of_swapped) + ridge * weights
        return np.append(slope, error.sum())

    share = np.clip(target.mean(), 0.001, 0.999)
    at = minimise(gradient, np.append(np.zeros(len(rows.names)), np.log(share / (1 - share))), steps=300, rate=0.05)
    return ToxicityModel(dict(zip(rows.names.tolist(), (at[:-1] * rows.scale).tolist())), float(at[-1]))


def swapped_texts(words: set[bytes], others: dict[bytes, list[bytes]]) -> list[list[dict]]:
    """For each way to put another group's term in a text: how that changes the counts of its features."""
    swaps = []
    for term in sorted(words & others.keys()):
        for other in others[term]:
            change = Counter(() if other in words else word_features(other))
            change.subtract(word_features(term))
            swaps.append([{"feature": feature, "change": by} for feature, by in change.items() if by])
    return swaps


def _changes(swaps: pd.Series, rows: SparseRows) -> tuple[np.ndarray, SparseRows]:
    """The text that each swap belongs to, and the swaps as rows scaled like the texts themselves."""
    known = set(rows.names.tolist())
    text_of, features, values = [], [], []
    for text, of_text in enumerate(swaps):
        for swap in of_text:
            kept = [(change["feature"], change["change"]) for change in swap if change["feature"] in known]
            text_of.append(text)
            features.append([feature for feature, _ in kept])
            values.append([by for _, by in kept])
    return np.array(text_of, dtype=np.int64), SparseRows(features, values, rows.names, rows.scale)
