"""Language identification by a byte-level convolutional network trained here.

A window of text bytes is embedded, filters of several widths slide over it,
each filter keeps its largest response, and a softmax layer turns those into
language probabilities.  The network is trained with numpy on labelled texts.
A document's whole text is cut into windows of fixed length, and its language
is the one with the highest mean probability over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headline_engine.llm.links import having_ids
from headline_engine.llm.words import mix, pieces, text_bytes
from headline_engine.session import checkpoint_root, configure, ship_package
from headline_engine.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 4
# Training takes at most this many labelled texts of each language, and of all
# windows of these whole texts at most this many; both are chosen by a hash.
TRAINING_TEXTS = 1_000
TRAINING_WINDOWS = 3_000
# Windows judged in one array operation.
BLOCK = 64
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits, ASCII punctuation and control characters all count as a space.
_LOWER[[b for b in range(128) if not chr(b).isalpha()]] = 32


def windows(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each row's bytes into windows, padded with spaces; returns them and each window's row."""
    counts = -(-np.diff(bounds) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    starts = bounds[:-1][owner] + (np.arange(len(owner)) - first[owner]) * WINDOW
    held = np.concatenate([_LOWER[raw], np.full(WINDOW, 32, np.uint8)])
    cut = np.lib.stride_tricks.sliding_window_view(held, WINDOW)[starts] if len(starts) else np.zeros((0, WINDOW), np.uint8)
    short = np.flatnonzero(bounds[1:][owner] - starts < WINDOW)
    for n in short.tolist():
        cut[n, bounds[owner[n] + 1] - starts[n] :] = 32
    return cut, owner


class ByteNetwork:
    """Byte embedding, filters of several widths, max pooling over the window, softmax."""

    def __init__(self, languages: list[str], seed: int = 3):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.embedding = draw.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        self.filters = [draw.normal(0, 1 / np.sqrt(w * EMBEDDING), (w * EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = np.zeros((len(WIDTHS) * FILTERS + 1, len(languages)), np.float32)

    def pooled(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response per window, and where it was."""
        held = self.embedding[cut].reshape(len(cut), -1)
        best, places = [], []
        for width, weights in zip(WIDTHS, self.filters):
            spans = np.lib.stride_tricks.sliding_window_view(held, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
            spans = spans[:, : WINDOW - max(WIDTHS) + 1]
            found = spans.reshape(-1, width * EMBEDDING) @ weights
            found = found.reshape(len(cut), -1, FILTERS)
            places.append(found.argmax(axis=1))
            best.append(np.take_along_axis(found, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), np.concatenate(places, axis=1)

    def responses(self, cut: np.ndarray) -> np.ndarray:
        """``pooled`` without the places: all filters, padded to the widest, in one product."""
        widest = max(WIDTHS)
        padded = [np.pad(weights, ((0, widest * EMBEDDING - len(weights)), (0, 0))) for weights in self.filters]
        planes = np.zeros((widest, EMBEDDING, cut.size), np.float32)
        np.take(self.embedding.T, cut.reshape(-1), axis=1, out=planes[0])
        for k in range(1, widest):
            planes[k, :, :-k] = planes[0, :, k:]
        found = np.concatenate(padded, axis=1).T @ planes.reshape(widest * EMBEDDING, -1)
        return found.reshape(-1, *cut.shape)[:, :, : WINDOW - widest + 1].max(axis=2).T

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.output[:-1] + self.output[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, cut: np.ndarray, labels: np.ndarray, passes: int = 6, batch: int = 64, seed: int = 5) -> None:
        """Minimise the cross entropy with Adam; each language weighs the same."""
        draw = np.random.default_rng(seed)
        share = np.bincount(labels, minlength=len(self.languages))
        weight = (len(labels) / np.maximum(share, 1) / len(self.languages)).astype(np.float32)
        held = [self.embedding, *self.filters, self.output]
        first, second, step = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held], 0
        for _ in range(passes):
            order = draw.permutation(len(cut))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                some, truth = cut[chosen], labels[chosen]
                pooled, places = self.pooled(some)
                error = self.probabilities(pooled)
                error[np.arange(len(some)), truth] -= 1
                error *= weight[truth][:, None] / len(some)
                slopes = [np.zeros_like(self.embedding)]
                back = (error @ self.output[:-1].T) * (pooled > 0)
                for n, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
                    mine = back[:, n * FILTERS : (n + 1) * FILTERS]
                    where = places[:, n * FILTERS : (n + 1) * FILTERS, None] + np.arange(width)
                    bytes_seen = some[np.arange(len(some))[:, None, None], where]
                    seen = self.embedding[bytes_seen].reshape(len(some), FILTERS, -1)
                    slopes.append(np.einsum("nfd,nf->df", seen, mine))
                    down = mine[:, :, None] * weights.T[None]
                    np.add.at(slopes[0], bytes_seen.reshape(-1), down.reshape(-1, EMBEDDING))
                active = np.maximum(pooled, 0)
                slopes.append(np.concatenate([active.T @ error, error.sum(axis=0, keepdims=True)]))
                step += 1
                for p, g, m, v in zip(held, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def _lettered() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of the texts that hold more than spaces, with a hash of the id and the place in the text."""
    for piece in pieces(batches, "text"):
        cut, owner = windows(*text_bytes(piece.column("text")))
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        held = np.flatnonzero((cut != 32).any(axis=1))
        turn = mix(mix(piece.column("turn").to_numpy().view(np.uint64))[owner[held]] + place[held].astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [piece.column("lang").take(pa.array(owner[held])), pa.array(turn.view(np.int64)), pa.array([row.tobytes() for row in cut[held]], pa.binary())],
            ["lang", "turn", "window"],
        )


def _first(df: DataFrame, rows: int, *order: str) -> DataFrame:
    """The first ``rows`` rows of each language; no task passes on more of one."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return df.withColumn("place", place).where(F.col("place") <= rows).drop("place")


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS, most: int = TRAINING_WINDOWS) -> ByteNetwork | None:
    """Train on the columns (doc_id, text, lang); None when there is no labelled text.

    Of each language it takes at most ``texts`` texts with a letter, cuts them
    whole into windows and learns from at most ``most`` of these.
    """
    ship_package(labelled.sparkSession)
    checkpoint_root(labelled.sparkSession)
    known = labelled.where(F.col("lang").isNotNull() & _lettered()).withColumn("turn", F.xxhash64("doc_id"))
    chosen = _first(known.select("lang", "turn"), texts, "turn").select("turn").distinct()
    cut = having_ids(known.select("turn", "lang", "text"), chosen.checkpoint(), "turn").select("lang", "turn", "text")
    sample = _first(cut.mapInArrow(_cut, "lang string, turn long, window binary"), most, "turn", "window").collect()
    if not sample:
        return None
    sample.sort(key=lambda row: (row["lang"], row["turn"], row["window"]))
    languages = sorted({row["lang"] for row in sample})
    network = ByteNetwork(languages)
    windows_seen = np.frombuffer(b"".join(row["window"] for row in sample), np.uint8).reshape(-1, WINDOW)
    network.fit(windows_seen, np.searchsorted(languages, [row["lang"] for row in sample]))
    return network


def _judged(network: ByteNetwork, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        cut, owner = windows(*text_bytes(piece.column("text")))
        sums = np.zeros((piece.num_rows, len(network.languages)))
        for at in range(0, len(cut), BLOCK):
            found = network.probabilities(network.responses(cut[at : at + BLOCK]))
            # A window counts by its letters, so padding and tables of figures weigh little.
            np.add.at(sums, owner[at : at + BLOCK], found * ((cut[at : at + BLOCK] != 32).sum(axis=1) + 1e-3)[:, None])
        share = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-12)
        best = share.argmax(axis=1)
        yield pa.RecordBatch.from_arrays(
            [
                piece.column("doc_id"),
                pa.array([network.languages[b] for b in best], pa.string()),
                pa.array(np.clip(share.max(axis=1), 0, 1), pa.float64()),
            ],
            ["doc_id", "lang_pred", "score"],
        )


def identify(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Rows (doc_id, lang_pred, score) for every document; ``und`` with score 0 when it has no letter.

    Only ``doc_id`` and ``text`` are read, and the id is only passed through.
    Null and empty texts have no letter.  Without a trained network all are ``und``.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.when(_lettered(), F.col("text")).alias("text")
    )
    shape = "doc_id long, lang_pred string, score double"
    if network is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # Texts without a letter reach the network as null, whose probabilities are all zero.
    found = texts.mapInArrow(lambda batches: _judged(network, batches), shape)
    return found.select("doc_id", F.when(F.col("score") > 0, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), "score")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: the CRC-32 of its id's text has remainder 2 by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of all stored documents, learnt from those not held out."""
    documents = read_table(configure(spark), tables_dir, "documents")
    network = train(documents.where(~held_out()))
    return identify(documents, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
