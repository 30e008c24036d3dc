"""Token ids of documents in Arrow files of equal-length sequences.

A data file holds record batches with three columns of fixed-size lists: ``ids``,
the token ids of its documents one after another, cut into sequences of equal
length; ``mask``, true where an id is no padding; and ``last``, true at the last
id of a document.  The files are neither compressed nor nested, so a
memory-mapped file gives any sequence and its mask without copying.  Beside each
data file lies an index with the id and token count of every document in it.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headline_engine.llm.links import written
from headline_engine.llm.words import pieces
from headline_engine.session import configure, scratch_path, ship_package
from headline_engine.sources.tables import read_table

LENGTH = 2048
# Sequences of one record batch.
BATCH = 256
END_ID = 1
# Text encoded at once, and words that a worker remembers with their ids (about 50 MB).
HELD_BYTES = 8 << 20
KNOWN_WORDS = 1 << 20

_FILES = "part int, file string, tokens long, documents long"
LISTED = pa.schema({"part": pa.int32(), "file": pa.string(), "tokens": pa.int64(), "documents": pa.int64()})
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or a URI that Hadoop knows, and the path in it."""
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(path).path
    return fs.FileSystem.from_uri("s3" + path[path.index(":") :] if scheme in ("s3a", "s3n") else path)


class Encoder:
    """Encodes texts, each followed by an end id.

    ``by_word`` is for tokenizers that drop white space: no token reaches over
    it, so a word has the same ids wherever it stands.  Words met before are then
    looked up; when there are more than ``KNOWN_WORDS`` of them, all are forgotten.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int, by_word: bool):
        self.tokenizer, self.end_id, self.by_word = tokenizer, end_id, by_word
        self.kind = pa.uint16() if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else pa.uint32()
        self._forget()

    def _forget(self) -> None:
        # The end id is the first entry, under null, which is no word.
        self.known, self.ids, self.ends = pa.array([None], pa.string()), np.array([self.end_id], np.uint32), np.array([1])

    def _places(self, units: pa.Array) -> np.ndarray:
        """Where the ids of each distinct text are kept; new ones are encoded."""
        found = pc.index_in(units, value_set=self.known)
        if len(self.known) + found.null_count > KNOWN_WORDS and len(self.known) > 1:
            self._forget()
            return self._places(units)
        if not found.null_count:
            return found.to_numpy()
        new = units.filter(found.is_null())
        held = [e.ids for e in self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, held), np.int64, len(held))
        places = found.fill_null(-1).to_numpy().copy()
        places[places < 0] = np.arange(len(self.known), len(self.known) + len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(held), np.uint32, sizes.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's number of ids, the end id included."""
        texts = texts.fill_null("")
        if self.by_word:
            split = pc.ascii_split_whitespace(texts)
            units, counts = pc.list_flatten(split).dictionary_encode(), pc.list_value_length(split).to_numpy()
        else:
            self._forget()
            units, counts = texts.dictionary_encode(), np.ones(len(texts), np.int64)
        order = np.insert(self._places(units.dictionary)[units.indices.to_numpy()], np.cumsum(counts), 0)
        sizes = np.diff(self.ends, prepend=0)[order]
        ends = np.cumsum(sizes)
        lengths = np.diff(ends[np.cumsum(counts + 1) - 1], prepend=0)
        return self.ids[np.repeat(self.ends[order] - ends, sizes) + np.arange(sizes.sum())], lengths


@lru_cache(maxsize=2)
def _kept(name: str) -> list[Encoder]:
    """Where a Python worker keeps the encoder called ``name`` between tasks."""
    return []


def _encoder(definition: str, end_id: int, by_word: bool) -> Encoder:
    # Spark already runs a worker for every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    kept = _kept(f"{hashlib.sha256(definition.encode()).hexdigest()} {end_id} {by_word}")
    if not kept:
        kept.append(Encoder(Tokenizer.from_str(definition), end_id, by_word))
    return kept[0]


class TokenWriter:
    """Writes one data file and its index."""

    def __init__(self, path: str, kind: pa.DataType, length: int = LENGTH):
        self.length, self.tokens, self.documents = length, 0, 0
        lists = {"ids": kind, "mask": pa.bool_(), "last": pa.bool_()}
        self.schema = pa.schema({name: pa.list_(inner, length) for name, inner in lists.items()})
        self.index_schema = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
        system, place = file_system(path)
        system.create_dir(place.rsplit("/", 1)[0])
        self.sinks = [system.open_output_stream(place), system.open_output_stream(index_path(place))]
        self.data, self.index = (pa.ipc.new_file(s, t) for s, t in zip(self.sinks, (self.schema, self.index_schema)))
        self.ids, self.last = np.zeros(0, kind.to_pandas_dtype()), np.zeros(0, bool)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents with at least one id each."""
        last = np.zeros(len(ids), bool)
        last[np.cumsum(lengths) - 1] = True
        self.index.write_batch(pa.record_batch([doc_ids, pa.array(lengths)], schema=self.index_schema))
        self.tokens += len(ids)
        self.documents += len(lengths)
        self.ids, self.last = np.concatenate([self.ids, ids.astype(self.ids.dtype)]), np.concatenate([self.last, last])
        step = self.length * BATCH
        whole = len(self.ids) // step * step
        for start in range(0, whole, step):
            self._write(self.ids[start : start + step], np.ones(step, bool), self.last[start : start + step])
        self.ids, self.last = self.ids[whole:], self.last[whole:]

    def _write(self, *columns: np.ndarray) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(part), self.length) for part in columns]
        self.data.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if len(self.ids):
            missing = -len(self.ids) % self.length
            self._write(*(np.pad(part, (0, missing)) for part in (self.ids, np.ones(len(self.ids), bool), self.last)))
        for opened in (self.data, self.index, *self.sinks):
            opened.close()


class TokenFile:
    """Random access to the sequences of one data file; local files are mapped into memory."""

    def __init__(self, path: str):
        self.data, self.index = _opened(path), _opened(index_path(path))

    def sequence(self, number: int) -> tuple[pa.Array, pa.Array, pa.Array]:
        """The ids of one sequence, its mask and its document ends, all as views of the file."""
        batch, row = divmod(number, BATCH)
        return tuple(column[row].values for column in self.data.get_batch(batch).columns)

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """The id of each document, the ids before it in this file, and its own ids."""
        start, batch, held, begun = 0, 0, np.zeros(0, np.uint32), 0
        for n in range(self.index.num_record_batches):
            part = self.index.get_batch(n)
            for doc_id, size in zip(part.column("doc_id").to_pylist(), part.column("n_tokens").to_pylist()):
                parts = [held[start - begun : start - begun + size]]
                missing = size - len(parts[0])
                while missing:
                    begun += len(held)
                    held = self.data.get_batch(batch).column("ids").flatten().to_numpy()
                    batch += 1
                    parts.append(held[:missing])
                    missing -= len(parts[-1])
                yield doc_id, start, np.concatenate(parts) if len(parts) > 1 else parts[0]
                start += size


def index_path(path: str) -> str:
    """Where the index of a data file lies."""
    return path.removesuffix(".arrow") + ".documents.arrow"


def _opened(path: str) -> pa.ipc.RecordBatchFileReader:
    system, place = file_system(path)
    local = isinstance(system, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(place) if local else system.open_input_file(place))


def _writing(
    folder: str, definition: str, end_id: int, by_word: bool, length: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        # A task that runs again writes files of its own; only those of the attempt that counts are listed.
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
        writer = None
        for piece in pieces(batches, "text", HELD_BYTES):
            encoder = _encoder(definition, end_id, by_word)
            writer = writer or TokenWriter(path, encoder.kind, length)
            writer.add(piece.column("doc_id"), *encoder.encode(piece.column("text")))
        if writer:
            writer.close()
            row = {"part": part, "file": path, "tokens": writer.tokens, "documents": writer.documents}
            yield pa.RecordBatch.from_pylist([row], LISTED)

    return write


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, by_word: bool = False, length: int = LENGTH
) -> DataFrame:
    """Encode the columns (doc_id, text) into token files in ``folder``; return the list of files.

    Documents lie in ascending order of doc_id (null first; of equal ids in the
    order of a hash of their texts), the files in the order of ``part``.  Every
    document ends with ``end_id``, also one whose text is null or empty.  Each
    file ends with a padded sequence.  ``by_word`` makes encoding faster for
    tokenizers that drop white space.  ``tokenizer_file`` is read by the driver.
    Returns part, file, tokens and documents; an empty table gives no files.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    order = ["doc_id", "turn"]
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("turn")
    )
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    return written(ordered.mapInArrow(_writing(folder, definition, end_id, by_word, length), _FILES), "token-file-list")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _DOCUMENTS.split(", ")]
    for batch in batches:
        for row in batch.to_pylist():
            found = [
                (doc_id, row["before"] + start, len(ids), zlib.crc32(ids.astype("<u4")))
                for doc_id, start, ids in TokenFile(row["file"]).documents()
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)


def read_token_documents(files: DataFrame) -> DataFrame:
    """Read listed token files back: per document its place in all ids, its number of ids and their CRC-32."""
    before, listed = 0, []
    # One row per file.
    for row in files.orderBy("part").collect():
        listed.append((row["part"], row["file"], before))
        before += row["tokens"]
    spread = files.sparkSession.createDataFrame(listed, "part int, file string, before long")
    return spread.repartitionByRange(max(len(listed), 1), "part").mapInArrow(_read_back, _DOCUMENTS)


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All stored documents written as token files and read back.

    ``tokenizer_dir`` holds word_bpe_49k.json and defaults to TOKENIZER_DIR.
    """
    documents = read_table(configure(spark), tables_dir, "documents")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_documents(write_token_files(documents, scratch_path(spark, "token-files"), tokenizer, by_word=True))
