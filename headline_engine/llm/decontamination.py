"""Finding benchmark items inside documents, also when a few words were changed.

Every position of a document starts a window of words as long as a benchmark
item.  A random walk over the window's words turns edit distance into Hamming
distance: at each step the current word is written down, and a random bit
chosen by the step and the word decides whether to move to the next word.  Two
texts that differ by an inserted, dropped or changed word soon walk in step
again, so their written rows differ in few places.  Samples of a few places of
the row are then equal for an item and its altered copy in at least one of many
repetitions, and every position that agrees with an item in a sample is checked
by exact edit distance.  Walks start only where a window holds as many words and
pairs of neighbouring words of the benchmark as the edits allowed must leave.
How many walks it takes depends on the item's length and is found by walking
made-up items with as many edits as are allowed.  Long items are looked up by
segments: if few enough of all words were changed, then the same holds for at
least one segment, and the whole item is checked from there.

Documents are only read and never shuffled.  The benchmark is handled in blocks
of bounded size, each sent to every executor, so its size has no limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.llm.words import mix, pieces, word_hashes
from headline_engine.session import configure, ship_package
from headline_engine.sources.tables import read_table

# Share of an item's words that may be inserted, dropped or replaced.
MOST_EDITS = 0.2
# Shorter items are not looked for: any text may hold them by chance.
LEAST_WORDS = 3
# Words of the longest segment that is looked up as one.
SEGMENT_WORDS = 96
# Share of the items with the most edits allowed that must be found; items with fewer edits are found more surely.
RECALL = 0.99
# Samples taken from each walk, and places in a sample.
SAMPLES = 24
PLACES = 4
# Made-up items that the number of walks is tried on, and the walks after which trying ends.
TRIALS = 1000
MOST_WALKS = 64
# Benchmark text and items sent to the executors at once; so many items take about 200 MB there.
BLOCK_CHARS = 8_000_000
BLOCK_ITEMS = 20_000


@lru_cache(maxsize=256)
def walks_needed(least: int, size: int, most_edits: float) -> int:
    """Walks over ``least`` words that find items of ``size`` words with the most edits allowed at the rate ``RECALL``."""
    draw = np.random.default_rng(size)
    room = 2 * least + 2

    def fresh(count: int) -> np.ndarray:
        return draw.integers(1, 1 << 63, count, dtype=np.uint64)

    items, copies, firsts = [], [], []
    for _ in range(TRIALS):
        item = fresh(size)
        copy = item.tolist()
        for place in sorted(draw.choice(size, int(most_edits * size), replace=False).tolist(), reverse=True):
            # Replaces, drops or inserts a word.
            copy[place : place + draw.integers(2)] = fresh(draw.integers(2)).tolist()
        # Windows start at words that the benchmark knows.
        changed = np.array(copy, np.uint64)
        firsts.append(int(np.append(np.isin(changed, item), True).argmax()))
        items.append(np.append(item, np.zeros(room, np.uint64)))
        copies.append(np.concatenate([changed, fresh(room)]))

    def walked(held: list[np.ndarray], first: np.ndarray | int) -> Iterator[np.ndarray]:
        words, starts = np.concatenate(held), np.cumsum([0, *map(len, held[:-1])]) + first
        return Probe.samples(words, (Probe.coin(words, walk) for walk in range(MOST_WALKS)), starts, least)

    met = np.zeros(TRIALS, bool)
    for n, (one, two) in enumerate(zip(walked(items, 0), walked(copies, np.array(firsts))), 1):
        met |= one == two
        if n % SAMPLES == 0 and met.mean() >= RECALL:
            return n // SAMPLES
    raise ValueError(f"items of {size} words cannot be found reliably with a share of {most_edits} changed")


class Probe:
    """Samples of the walks of benchmark items, looked up for every window of a document."""

    def __init__(self, items: list[tuple[int, np.ndarray]], most_edits: float):
        self.items, self.most_edits = items, most_edits
        self.known = self.marked(np.concatenate([words for _, words in items]))
        self.classes = []
        # Item, first word in it, and words of everything that is looked up.
        self.segments: list[tuple[int, int, np.ndarray]] = []
        for n, (_, words) in enumerate(items):
            parts = np.array_split(words, ceil(len(words) / SEGMENT_WORDS))
            self.segments += zip(repeat(n), np.cumsum([0, *map(len, parts)]).tolist(), parts)
        sizes = np.array([len(words) for _, _, words in self.segments])
        # Segments are walked as far as the shortest of their class (lengths within a factor of about 1.4) reaches.
        scale = (2 * np.log2(sizes)).astype(int)
        for power in np.unique(scale):
            chosen = np.flatnonzero(scale == power)
            least = int(sizes[chosen].min())
            held = np.concatenate([np.append(self.segments[n][2], np.zeros(2 * least, np.uint64)) for n in chosen])
            ends = np.cumsum(sizes[chosen] + 2 * least)
            starts = np.concatenate(([0], ends[:-1]))
            longest, tables = int(sizes[chosen].max()), []
            walks = max(walks_needed(least, size, most_edits) for size in {least, longest})
            for key in self.samples(held, (self.coin(held, walk) for walk in range(walks)), starts, least):
                order = np.argsort(key, kind="stable")
                tables.append((self.marked(key), key[order], chosen[order]))
            paired = self.marked(np.concatenate([self.pairs(self.segments[n][2]) for n in chosen]))
            self.classes.append((least, longest, paired, tables))

    @staticmethod
    def marked(keys: np.ndarray) -> np.ndarray:
        """A table that is true at the low bits of every key; its size follows the number of keys."""
        table = np.zeros(1 << max(16, 5 + len(keys).bit_length()), bool)
        table[keys & np.uint64(len(table) - 1)] = True
        return table

    @staticmethod
    def pairs(words: np.ndarray) -> np.ndarray:
        """One key for each word and the word after it."""
        return words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]

    @staticmethod
    def coin(words: np.ndarray, walk: int) -> np.ndarray:
        """A walk's random bits of every word; bit n decides whether step n moves on."""
        return mix(words, 77 + walk)

    @staticmethod
    def samples(words: np.ndarray, coins: Iterable[np.ndarray], starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """For each walk and sample, one key per start for windows of ``length`` words."""
        steps = max(1, 2 * length - 4)
        for walk, bits in enumerate(coins):
            draw = np.random.default_rng(1000 * walk + length)
            written: dict[int, list[tuple[int, np.uint64]]] = {}
            for sample in range(SAMPLES):
                for n, step in enumerate(draw.choice(steps, min(PLACES, steps), replace=False).tolist()):
                    written.setdefault(step, []).append((sample, np.uint64(2 * n + 0x9E3779B97F4A7C15)))
            keys = np.zeros((SAMPLES, len(starts)), np.uint64)
            at = starts.copy()
            for step in range(max(written) + 1):
                if step and step % 64 == 0:
                    bits = mix(bits, step)
                if step in written:
                    seen = words[at]
                    for sample, factor in written[step]:
                        keys[sample] += seen * factor
                at += (bits[at] >> np.uint64(step % 64)).view(np.int64) & 1
            yield from keys

    def matches(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, edits, first word) of the best place of each item found in each row."""
        shared = self.known[words & np.uint64(len(self.known) - 1)]
        counts = np.concatenate(([0], np.cumsum(shared)))
        longest = max(longest for _, longest, _, _ in self.classes)
        held = np.concatenate([words, np.zeros(2 * longest + 2, np.uint64)])
        pairs = self.pairs(held[: len(words) + 1])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        tried: set[tuple[int, int, int]] = set()
        for least, most, paired, tables in self.classes:
            allowed = int(self.most_edits * most)
            # A window within reach of an item holds at least its unchanged words.
            ends = np.minimum(np.arange(len(words)) + least, len(words))
            starts = np.flatnonzero(shared & (counts[ends] - counts[:-1] >= least - allowed))
            # Each edit parts at most two pairs of neighbouring words.
            whole = np.concatenate(([0], np.cumsum(paired[pairs & np.uint64(len(paired) - 1)])))
            starts = starts[whole[np.minimum(starts + least - 1, len(words))] - whole[starts] >= least - 1 - 2 * allowed]
            if not len(starts):
                continue
            # Walks see only the words that they can reach from these starts.
            reached = np.zeros(len(held), bool)
            for step in range(2 * least):
                reached[starts + step] = True
            near = np.flatnonzero(reached)
            seen = held[near]
            coins = (self.coin(seen, walk) for walk in range(len(tables) // SAMPLES))
            keys = self.samples(seen, coins, np.searchsorted(near, starts), least)
            for key, (marks, sorted_keys, owners) in zip(keys, tables):
                maybe = np.flatnonzero(marks[key & np.uint64(len(marks) - 1)])
                low = np.searchsorted(sorted_keys, key[maybe], "left")
                high = np.searchsorted(sorted_keys, key[maybe], "right")
                hits = np.flatnonzero(high > low)
                places = starts[maybe[hits]]
                holders = np.searchsorted(rows, places, "right") - 1
                for found_at, row, first, last in zip(*(x.tolist() for x in (places, holders, low[hits], high[hits]))):
                    for segment in owners[first:last].tolist():
                        item, offset, _ = self.segments[segment]
                        start = found_at - offset
                        # Neighbouring starts look at the same words, so each stretch is checked once.
                        if (row, start // 4, item) in tried or best.get((row, item), (1,))[0] == 0:
                            continue
                        tried.add((row, start // 4, item))
                        found = self.edits(words[rows[row] : rows[row + 1]], start - int(rows[row]), item)
                        if found is not None and found < best.get((row, item), (1 << 60, 0)):
                            best[row, item] = found
        for (row, item), (edits, place) in best.items():
            yield row, item, edits, place

    def edits(self, words: np.ndarray, start: int, item: int) -> tuple[int, int] | None:
        """Fewest word edits between the item and any run of words near ``start``, and where that run ends."""
        pattern = self.items[item][1]
        size = len(pattern)
        most = int(self.most_edits * size)
        begin = max(0, start - most - 4)
        where: dict[int, int] = {}
        for n, word in enumerate(pattern.tolist()):
            where[word] = where.get(word, 0) | 1 << n
        # Bit-parallel edit distance: bit n holds whether the n-th cell of the column grows or falls.
        full, top = (1 << size) - 1, 1 << (size - 1)
        grows, falls, score, best = full, 0, size, (size + 1, 0)
        for place, word in enumerate(words[begin : max(0, start + size + most + 5)].tolist(), begin):
            same = where.get(word, 0)
            diagonal = (((same & grows) + grows) ^ grows) | same | falls
            up, down = falls | ~(diagonal | grows) & full, grows & diagonal
            score += bool(up & top) - bool(down & top)
            up, down = up << 1 & full, down << 1 & full
            grows, falls = down | ~(diagonal | up) & full, up & diagonal
            best = min(best, (score, place))
        return best if best[0] <= most else None


def _found(probe: Probe, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        ids = piece.column("doc_id").to_pylist()
        found = [
            (ids[row], probe.items[item][0], edits, len(probe.items[item][1]), place)
            for row, item, edits, place in probe.matches(*word_hashes(piece.column("text"), plain=True))
        ]
        columns = zip(*found) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in columns], ["doc_id", "item_id", "edits", "item_words", "last_word"]
        )


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """Rows (doc_id, item_id, edits, item_words, last_word) for every benchmark item found in a document.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; further columns are ignored.  An item is found when at most
    ``most_edits`` of its words were changed (of those with just so many edits, about 1% are missed); case, punctuation and markup characters do not count.  Null and empty
    texts match nothing, nor do items of one or two words; those of three or four
    must occur unchanged.  An item given twice under one id is reported once per text of it.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shape = "doc_id long, item_id long, edits long, item_words long, last_word long"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
    chars, count = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count("*")).first()
    blocks = max(ceil(chars / BLOCK_CHARS), ceil(count / BLOCK_ITEMS))
    matches = spark.createDataFrame([], shape)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        words, bounds = word_hashes(pa.array([row["text"] for row in rows], pa.string()), plain=True)
        held = [(row["item_id"], words[a:b]) for row, a, b in zip(rows, bounds[:-1], bounds[1:]) if b - a >= LEAST_WORDS]
        if held:
            probe = Probe(held, most_edits)
            matches = matches.union(texts.mapInArrow(lambda batches, probe=probe: _found(probe, batches), shape))
    return matches


def without_benchmark(documents: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """Documents in which no benchmark item is found, with their columns; null ids stay."""
    leaked = benchmark_matches(documents, benchmark, most_edits).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored benchmark item found in a stored document."""
    configure(spark)
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
