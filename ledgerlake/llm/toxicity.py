"""Toxicity scoring by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the same
text plus the words and word stems that set toxic text apart.  Each document is
cut into short overlapping windows.  Where the toxic dictionary compresses a
window better than the ordinary one, the window says things that toxic text
says.  How many bytes are saved, and in how many windows, gives the score, by
thresholds calibrated on the labelled sample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.compression import DictionaryCoder, letters

WINDOW, STEP = 60, 46  # bytes; zstandard keeps the literals of such short windows as they are
STRONG = 4  # bytes saved that chance matches rarely reach
SHARED_BYTES = 8000  # ordinary text in both dictionaries

# Five bits for the letter; other bytes share these codes.
_CODES = np.array([0 if b < 97 or 122 < b < 128 else b % 31 + 1 for b in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    bias: float


def by_position(content: bytes) -> bytes:
    """One byte per byte, made of a code for the letter and its place in the
    word, so that matches found by compression line up with the words."""
    if not content:
        return b""
    raw = np.frombuffer(content, dtype=np.uint8)
    at = np.arange(len(raw))
    place = np.minimum(at - np.maximum.accumulate(np.where(raw == 32, at, 0)), 7)
    return (_CODES[raw] | (place.astype(np.uint8) << 5)).tobytes()


def _coders(ordinary: bytes, toxic: bytes) -> tuple[DictionaryCoder, DictionaryCoder]:
    settings = {"strategy": zstandard.STRATEGY_DFAST, "min_match": 5, "window_log": 15, "hash_log": 13, "chain_log": 13}
    return DictionaryCoder(ordinary, **settings), DictionaryCoder(toxic, **settings)


def window_features(content: bytes, ordinary: DictionaryCoder, toxic: DictionaryCoder) -> list[float]:
    """What the toxic dictionary saves over all windows of a text."""
    starts = range(0, max(1, len(content) - WINDOW + STEP), STEP)
    saved = sorted(
        (ordinary.length(part) - toxic.length(part) for part in (content[at : at + WINDOW] for at in starts)), reverse=True
    )
    first, second, third, *more = (saved + [0] * 6)[:6]
    n = len(saved)
    return [
        first,
        max(0, first - STRONG) ** 2,
        second,
        third,
        sum(more),
        sum(x for x in saved if x > 0) / n,
        sum(x > STRONG for x in saved) / n,
        sum(saved) / n,
        float(np.log(n)),
    ]


def _beginnings(content: bytes) -> set[str]:
    """Beginnings of words, from four letters up; a whole word ends in a space."""
    words = set(content.decode("utf-8", "replace").split())
    return {word[:size] for word in words for size in range(4, min(len(word), 12) + 1)} | {word + " " for word in words}


def telling_beginnings(
    toxic: list[bytes], ordinary: list[bytes], min_share: float = 0.01, odds: float = 15.0, times: int = 6
) -> list[str]:
    """Words and word stems that set toxic texts apart.

    They are taken greedily by how many toxic texts they help to explain; a text
    needs at most ``times`` explanations.  Each must do so for ``min_share`` of
    the toxic texts and be ``odds`` times as common in toxic as in ordinary ones.
    """
    common = Counter(item for text in ordinary for item in _beginnings(text))
    sets = [_beginnings(text) for text in toxic]
    counts = Counter(item for items in sets for item in items)
    least = max(2.0, min_share * len(toxic))
    holders: dict[str, list[int]] = {
        item: []
        for item, n in counts.items()
        if n >= least and n / len(toxic) >= odds * (common[item] + 0.5) / len(ordinary)
    }
    for number, items in enumerate(sets):
        for item in items & holders.keys():
            holders[item].append(number)
    missing = np.full(len(toxic), times)
    found: list[str] = []
    while holders:
        gains = {item: int((missing[numbers] > 0).sum()) for item, numbers in holders.items()}
        item = max(gains, key=lambda x: (gains[x], len(x), x))
        if gains[item] < least:
            break
        found.append(item)
        missing[holders[item]] -= 1
        holders = {
            other: numbers
            for other, numbers in holders.items()
            if gains[other] >= least and not other.startswith(item) and not item.startswith(other)
        }
    return found


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    documents_per_class: int = 2000,
    chars_per_document: int = 4000,
) -> ToxicityModel:
    """Fit the dictionaries and thresholds on at most ``documents_per_class``
    labelled documents of each class, ``chars_per_document`` characters each.

    The documents are picked by a hash of ``key`` before any text is moved; only the texts
    of those picked are read.  Documents with a null text or label teach nothing.  With one
    class missing the model calls every text ordinary.
    """
    readable = docs.filter(docs[text].isNotNull()).select(docs[key].alias("id"))
    known = labels.select(labels[key].alias("id"), labels[toxic].cast("int").alias("label")).join(readable, "id")

    def sample(label: int) -> list[bytes]:
        picked = known.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(documents_per_class)
        ids = [row.id for row in picked.select("id").collect()]
        texts = docs.filter(docs[key].isin(ids) & docs[text].isNotNull()).select(
            docs[key].alias("id"), F.substring(docs[text], 1, chars_per_document).alias("sample")
        )
        rows = sorted(texts.collect(), key=lambda row: (ids.index(row.id), row.sample))
        return list(dict.fromkeys(letters(row.sample) for row in rows))

    return fit(sample(1), sample(0))


def fit(bad: list[bytes], good: list[bytes]) -> ToxicityModel:
    """Dictionaries and calibrated weights from texts of both classes."""
    if not bad or not good:
        return ToxicityModel(b"", b"", (0.0,) * 9, -5.0)
    shared = b"".join(text[:300] for text in good)[:SHARED_BYTES]
    marks = "".join(f" {item}" for item in telling_beginnings(bad, good)).encode() + b" "
    plain = b"".join(text[-300:] for text in good)[: len(marks)]
    ordinary, toxic = by_position(plain + shared), by_position(marks + shared)
    coders = _coders(ordinary, toxic)
    features = np.array([window_features(by_position(text), *coders) for text in bad + good], dtype=float)
    weights, bias = calibrate(features, np.arange(len(features)) < len(bad))
    return ToxicityModel(ordinary, toxic, tuple(weights), bias)


def calibrate(features: np.ndarray, label: np.ndarray, false_alarms: float = 0.01) -> tuple[np.ndarray, float]:
    """Logistic regression with both classes weighing the same, shifted so that
    a score of 0.7 leaves ``false_alarms`` of the ordinary texts above it."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    inputs = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    importance = np.where(label, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    weights = np.zeros(inputs.shape[1])
    for _ in range(20):
        guess = _logistic(inputs @ weights)
        slope = inputs.T @ (importance * (guess - label)) + 0.1 * weights
        curvature = (inputs * (importance * guess * (1 - guess))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curvature, slope)
    limit = np.quantile(inputs[~label] @ weights, 1 - false_alarms)
    shift = min(0.0, np.log(0.7 / 0.3) - limit)
    scaled = weights[:-1] / spread
    return scaled, float(weights[-1] - scaled @ mean + shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 that a text is toxic; 0.7 is the calibrated threshold.
    Whole texts are read; null and empty texts score as one window that saves
    nothing."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coders = _coders(model.ordinary, model.toxic)
        weights = np.array(model.weights)
        for batch in batches:
            features = [window_features(by_position(letters(value)), *coders) for value in batch]
            yield pd.Series(_logistic(np.array(features, dtype=float).reshape(-1, len(weights)) @ weights + model.bias))

    return score(text)
