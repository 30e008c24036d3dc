"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after another, and each classifier also sees
the probabilities of the categories before it.  While training, those are
out-of-fold predictions, made by classifiers that have not seen the row, so a
later classifier learns how far to trust an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.llm.links import hashed_sample
from headline_engine.llm.words import pieces, word_hashes
from headline_engine.session import configure, ship_package
from headline_engine.sources.tables import read_table

# Training reads at most this many labelled texts, chosen by a hash of the id.
TRAINING_TEXTS = 8_000
FOLDS = 4
# A word is used when it is tied to a category by at least so many standard deviations.
LEAST_TIE = 5.0
SLOTS = 1 << 20


def _slots(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the slot of every distinct word of every text."""
    words, rows = word_hashes(text, plain=True)
    owner = np.repeat(np.arange(len(text), dtype=np.int64), np.diff(rows))
    both = np.unique(owner * SLOTS + (words % np.uint64(SLOTS)).astype(np.int64))
    return both // SLOTS, both % SLOTS


class Chain:
    """One logistic classifier per category on word presence and the earlier categories' probabilities."""

    def __init__(self, categories: list[str]):
        self.categories = categories
        self.place = np.full(SLOTS, -1, np.int32)
        self.used = 0
        self.weights: list[np.ndarray] = []

    def features(self, owner: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries whose words are used, with the words' places among the weights."""
        held = self.place[slots]
        return owner[held >= 0], held[held >= 0]

    def _score(self, weights: np.ndarray, owner: np.ndarray, held: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        words = np.bincount(owner, weights[held], len(earlier))
        return 1 / (1 + np.exp(-np.clip(words + earlier @ weights[self.used : -1] + weights[-1], -30, 30)))

    def _fit(self, owner: np.ndarray, held: np.ndarray, earlier: np.ndarray, truth: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Logistic regression with a small quadratic penalty on the chosen rows, by Adam."""
        weights = np.zeros(self.used + earlier.shape[1] + 1)
        first, second = np.zeros_like(weights), np.zeros_like(weights)
        inside = rows[owner]
        owner, held = owner[inside], held[inside]
        for step in range(1, 301):
            error = np.where(rows, self._score(weights, owner, held, earlier) - truth, 0) / max(rows.sum(), 1)
            slope = np.concatenate([np.bincount(held, error[owner], self.used), earlier.T @ error, [error.sum()]])
            slope[:-1] += 1e-4 * weights[:-1]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        return weights

    def fit(self, owner: np.ndarray, slots: np.ndarray, truth: np.ndarray) -> None:
        """Choose the words, then train the categories in order on ``truth`` (rows by categories)."""
        count = np.bincount(slots, minlength=SLOTS)
        tie = np.zeros(SLOTS)
        for column in truth.T:
            rate = column.mean()
            seen = np.bincount(slots, column[owner], SLOTS)
            spread = np.sqrt(count * rate * (1 - rate)) + 1.0
            tie = np.maximum(tie, np.abs(seen - count * rate) / spread)
        chosen = np.flatnonzero(tie >= LEAST_TIE)
        self.place[chosen], self.used = np.arange(len(chosen)), len(chosen)
        owner, held = self.features(owner, slots)
        earlier = np.zeros((len(truth), 0))
        folds = np.arange(len(truth)) % FOLDS
        for column in truth.T:
            self.weights.append(self._fit(owner, held, earlier, column, np.ones(len(truth), bool)))
            unseen = np.zeros(len(truth))
            for fold in range(FOLDS):
                weights = self._fit(owner, held, earlier, column, folds != fold)
                unseen[folds == fold] = self._score(weights, owner, held, earlier)[folds == fold]
            earlier = np.column_stack([earlier, unseen])

    def predict(self, text: pa.Array) -> np.ndarray:
        """Probabilities of all categories for each text."""
        owner, held = self.features(*_slots(text))
        earlier = np.zeros((len(text), 0))
        for weights in self.weights:
            earlier = np.column_stack([earlier, self._score(weights, owner, held, earlier)])
        return earlier


def train(documents: DataFrame, labels: DataFrame, categories: list[str], texts: int = TRAINING_TEXTS) -> Chain | None:
    """Train on documents that have a label in every category; None when there are none.

    Reads at most ``texts`` labelled documents, the smallest by a hash of the id.
    """
    known = labels.where(" and ".join(f"`{c}` is not null" for c in categories)).select("doc_id", *categories)
    chosen = hashed_sample(known, "doc_id", texts)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    kinds = ", ".join(f"label_{n} double" for n in range(len(categories)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            owner, slots = _slots(piece.column("text"))
            parts = np.split(slots, np.searchsorted(owner, np.arange(1, piece.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(parts, pa.list_(pa.int64())), *(piece.column(c).cast(pa.float64()) for c in categories)],
                ["doc_id", "slots", *(f"label_{n}" for n in range(len(categories)))],
            )

    ship_package(documents.sparkSession)
    table = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *categories).mapInArrow(
        features, f"doc_id long, slots array<long>, {kinds}"
    ).toArrow().sort_by("doc_id").combine_chunks()
    if not table.num_rows:
        return None
    slots = table["slots"].combine_chunks()
    owner = np.repeat(np.arange(table.num_rows), pa.compute.list_value_length(slots).to_numpy())
    truth = np.column_stack([(table[f"label_{n}"].to_numpy() > 0).astype(float) for n in range(len(categories))])
    chain = Chain(categories)
    chain.fit(owner, slots.flatten().to_numpy(), truth)
    return chain


def score_toxicity(documents: DataFrame, chain: Chain) -> DataFrame:
    """Rows (doc_id, one probability per category) for every document.

    Only ``doc_id`` and ``text`` are read, whole.  Null and empty texts get the
    probabilities of a text without any telling word.
    """
    ship_package(documents.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = chain.predict(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *(pa.array(column) for column in found.T)], ["doc_id", *chain.categories]
            )

    shape = "doc_id long, " + ", ".join(f"`{c}` double" for c in chain.categories)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scored, shape)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and toxicity of all stored documents, and whether each counts as toxic."""
    configure(spark)
    documents = read_table(spark, tables_dir, "documents")
    chain = train(documents, read_table(spark, tables_dir, "labels"), ["quality", "toxic"])
    if chain is None:
        return documents.select("doc_id", *(F.lit(0.0).alias(c) for c in ("quality_score", "toxic_score")), F.lit(False).alias("toxic"))
    return score_toxicity(documents, chain).select(
        "doc_id", F.col("quality").alias("quality_score"), F.col("toxic").alias("toxic_score"), (F.col("toxic") >= 0.5).alias("toxic")
    )
