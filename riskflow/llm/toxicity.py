"""Toxicity by compression distance: texts are compressed with a toxic and with an ordinary zstandard dictionary.

Words are written as fixed-width codes of their stems, so that compression finds whole stems or nothing. The ordinary
dictionary holds the stems that ordinary texts use most; the toxic one holds in addition those that toxic texts use far
more often. A window that the toxic dictionary shortens more speaks like toxic texts. Thresholds are calibrated into a
score from 0 to 1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class that a model is fitted on, at most.
SAMPLE = 2000
#: Lengths of stems in letters, bytes in a code and words in a window.
STEMS, CODE_BYTES, WINDOW = (3, 4, 5, 6), 8, 8
#: A toxic stem occurs in this share of toxic texts at least, in so many texts, and so many times as often as in others.
MIN_SHARE, MIN_TEXTS, MIN_RATIO = 0.015, 3, 8.0
THRESHOLD = 0.7
CACHED_WORDS = 300_000
WORD = re.compile(r"[^\W\d_]+")


def stems(word: str) -> list[str]:
    return [word[:n] for n in STEMS if len(word) >= n]


def code(stem: str) -> bytes:
    return blake2b(stem.encode(), digest_size=CODE_BYTES).digest()


class Codes(dict):
    """Codes of the stems of words, remembered."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = b"".join(map(code, stems(word)))
        return found


class ToxicityModel:
    """Two dictionaries and a calibration; small enough to travel with a job."""

    def __init__(self, toxic: Iterable[str], ordinary: Iterable[str]) -> None:
        texts = [[*dict.fromkeys(toxic)], [*dict.fromkeys(ordinary)]]
        uses = [Counter(), Counter()]
        for side, count in zip(texts, uses):
            for text in side:
                count.update({s for word in set(WORD.findall(text.lower())) for s in stems(word)})
        n_toxic, n_ordinary = (max(1, len(side)) for side in texts)
        marked = sorted(
            s for s, n in uses[0].items()
            if n >= max(MIN_TEXTS, MIN_SHARE * n_toxic) and (n + 0.5) / n_toxic > MIN_RATIO * (uses[1][s] + 0.5) / n_ordinary
        )
        usual = [s for s, _ in sorted(uses[1].items(), key=lambda x: (-x[1], x[0])) if s not in set(marked)][:100]
        self.ordinary = b"".join(map(code, usual)) or bytes(CODE_BYTES)
        self.toxic = b"".join(map(code, marked)) + self.ordinary
        self.weights = np.array([-3.0, 1.0, 0.0])
        distances = self.distances()
        rows = np.array([distances(text) for side in texts for text in side]).reshape(-1, 2)
        labels = np.repeat([1.0, 0.0], [len(side) for side in texts])
        if 0 < labels.sum() < len(labels):
            self.weights = fit_logistic(rows, labels)

    def distances(self):
        """A function from a text to its distances: the largest gain of a window, and the gains per window."""
        options = dict(window_log=14, hash_log=12, chain_log=12, search_log=3, min_match=6, target_length=0, strategy=zstandard.STRATEGY_GREEDY)
        plain = zstandard.ZstdCompressionParameters(**options, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        ordinary, toxic = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=plain).compress
            for d in (self.ordinary, self.toxic)
        )
        codes = Codes()

        def measure(text: str) -> tuple[float, float]:
            written = [codes[word] for word in WORD.findall(text.lower())]
            windows = [b"".join(written[i : i + WINDOW]) for i in range(0, len(written), WINDOW)]
            gains = [len(ordinary(w)) - len(toxic(w)) for w in windows]
            return np.log1p(max([0, *gains])), np.log1p(sum(g for g in gains if g > 1) / (len(gains) + 3))

        return measure

    def scorer(self):
        """A function from a text to its score; a text without words has the score of no distance at all."""
        distances, (base, *weights) = self.distances(), self.weights
        return lambda text: float(1 / (1 + np.exp(-(base + np.dot(weights, distances(text))))))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton's method."""
    x = np.column_stack([np.ones(len(rows)), rows])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) / len(x) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(x.shape[1])
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from at most `sample` labelled texts of each class, chosen by a hash of doc_id.

    labels has doc_id and toxic (1 or 0); other values and texts that are null are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    sides = []
    for toxic in (1, 0):
        chosen = labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        sides.append([row.text for row in texts.join(F.broadcast(chosen), "doc_id").select("text").toLocalIterator()])
    return ToxicityModel(*(sorted(side) for side in sides))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) for every document; predicted is 1 from the threshold on.

    Null and empty texts get the score of a text without words; repeated rows get equal scores.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = model.scorer()
        for batch in batches:
            scores = np.array([scorer(text) for text in batch["text"]], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores, "predicted": (scores >= threshold).astype("int32")})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(score, "doc_id long, score double, predicted int")
