"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a vector of simple statistics, transformed so that a
normal distribution describes them. Good and bad documents get a mean and a
covariance each; a covariance is drawn towards the one of both classes together
and towards a round one, so that few or alike examples still give a usable
model. A score compares how well the two distributions explain a document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.llm.batches import durable, id_and_text, utf8

POOLED_SHARE = 0.1
ROUND_SHARE = 0.02
KEEP_SCORE = 0.7

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CLASSES = {
    "upper": [*range(65, 91)],
    "digit": [*range(48, 58)],
    "mark": [*b".,;:'\"?()-"],
    "symbol": [b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:'\"?()-"],
    "line": [10],
    "other": [b for b in range(32) if b not in (9, 10, 13)] + [127],
}
FEATURES = (
    "length", "letters", *_CLASSES, "word_length", "long_words", "distinct_words",
    "commonest_word", "distinct_pairs", "repeated_lines",
)
# The ordinary text that is added to each document: its size and its shares.
USUAL_CHARS, USUAL_WORDS = 200, 35
_USUAL_SHARE = {"upper": 0.02, "digit": 0.001, "mark": 0.02, "symbol": 0.0, "line": 0.002, "other": 0.0}


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one text, in the order of ``FEATURES``.

    Shares are taken as if some ordinary text had been added, so that a few
    words don't look extreme only because they are few.
    """
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    commonest = Counter(words).most_common(1)[0][1] if words else 0
    chars = lambda n, usual: float(np.log((n + USUAL_CHARS * usual) / (len(text) + USUAL_CHARS) + 0.002))
    per_word = lambda n, usual: (n + USUAL_WORDS * usual) / (len(words) + USUAL_WORDS)
    return [
        float(np.log(len(words) + USUAL_WORDS)),
        chars(count[_LETTERS].sum(), 0.82),
        *(chars(count[c].sum(), _USUAL_SHARE[k]) for k, c in _CLASSES.items()),
        float(np.log(per_word(lengths.sum(), 5.5))),
        float(np.log(per_word((lengths > 20).sum(), 0) + 0.002)),
        float(np.log(len(set(words)) + USUAL_WORDS) / np.log(len(words) + USUAL_WORDS)),
        float(np.log(per_word(commonest, 0.05))),
        float(per_word(len(set(zip(words, words[1:]))), 1)),
        float(np.log((len(lines) - len(set(lines)) + 0.2) / (len(lines) + 4))),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``x``, the statistics, of every row."""
    schema = pa.schema([("doc_id", pa.int64()), ("x", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([statistics(t) for t in utf8(batch["text"])], type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["id"], x], schema=schema)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, x array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Two normal distributions, each as its mean, inverse Cholesky factor and log volume."""

    means: np.ndarray
    whiten: np.ndarray
    log_volume: np.ndarray
    log_odds: float

    @classmethod
    def from_sums(cls, n: np.ndarray, first: np.ndarray, second: np.ndarray) -> Discriminant:
        """Fit from each class's count, sum and sum of outer products; a class without rows copies the other."""
        k = first.shape[1]
        if n.sum() == 0:
            n, first, second = np.ones(2), np.zeros((2, k)), np.stack([np.eye(k)] * 2)
        odds = float(np.log(n[1] + 1) - np.log(n[0] + 1))
        for c in (0, 1):
            if n[c] == 0:
                n, first, second = (np.stack([v[1 - c]] * 2) for v in (n, first, second))
        means = first / n[:, None]
        own = second / n[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = (own * n[:, None, None]).sum(0) / n.sum()
        spread = np.sqrt(np.maximum(np.diag(pooled), 1e-6))
        # shrink on a common scale, so that no statistic counts more for its unit
        scale = spread[:, None] * spread[None, :]
        mixed = (1 - POOLED_SHARE - ROUND_SHARE) * own / scale + POOLED_SHARE * pooled / scale + ROUND_SHARE * np.eye(k)
        factors = np.linalg.cholesky(mixed)
        return cls(means, np.linalg.inv(factors) / spread, np.log(np.einsum("cii->ci", factors)).sum(1), odds)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of the good class for rows of statistics."""
        distance = [np.square((x - self.means[c]) @ self.whiten[c].T).sum(1) for c in (0, 1)]
        gap = self.log_odds + (distance[0] - distance[1]) / 2 + self.log_volume[0] - self.log_volume[1]
        return 1 / (1 + np.exp(-np.clip(gap, -500, 500)))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of all ids, by checksum."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def fit(stats: DataFrame, labels: DataFrame, label_col: str = "quality") -> Discriminant:
    """Learn from all labelled documents that are not held out.

    Spark adds up the moments; only those reach the driver, whatever the number
    of documents. Ids with labels that contradict each other are left out.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("other")
    ).filter("label = other and label in (0, 1)")
    rows = stats.filter(~held_out()).join(known.select("doc_id", "label"), "doc_id")
    k = len(FEATURES)
    products = F.flatten(F.transform("x1", lambda a: F.transform("x1", lambda b: a * b)))
    terms = rows.select("label", F.concat(F.array(F.lit(1.0)), "x").alias("x1")).select("label", F.posexplode(products).alias("at", "v"))
    sums = np.zeros((2, (k + 1) ** 2))
    for label, at, v in terms.groupBy("label", "at").agg(F.sum("v")).collect():
        sums[label, at] = v
    sums = sums.reshape(2, k + 1, k + 1)
    return Discriminant.from_sums(sums[:, 0, 0], sums[:, 0, 1:], sums[:, 1:, 1:])


def classify(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_score: float = KEEP_SCORE
) -> DataFrame:
    """Score every whole text with a model learnt from the labels.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Returns one row
    per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from ``keep_score`` on). Null texts are scored as empty
    ones; null ids stay null and are never learnt from; without any labels
    every score is 0.5.
    """
    stats = durable(document_statistics(docs, id_col, text_col))
    model = fit(stats, labels)
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(x))], schema=schema)

    scored = stats.mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= keep_score).cast("int").alias("predicted")
    )
