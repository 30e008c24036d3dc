"""Token files of small made-up documents against encoding each text on its own."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from headline_engine.llm import token_files
from headline_engine.llm.token_files import Encoder, TokenFile, read_token_documents, write_token_files
from headline_engine.session import scratch_path

SHAPE = "n_tokens int, doc_id long, text string, file string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts(seed, count):
    draw = random.Random(seed)
    parts = ["Hello", "don't", "x'll'd", "Ünïcode", "é", "́", "日本語", "한국", "하", "12345", "<|endoftext|>", "<|end", "oftext|>"]
    parts += ["!!?", "ΣΑΣ", "İ", " ", " ", "\x1c", "\x85", "😀👍🏽", "a" * 50, '"', "\x00"]
    gaps = [" ", "  ", "\n", "\t", "\r\n", "", "\x0b", "\x0c"]
    texts = ["".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randrange(12))) for _ in range(count)]
    return [None, "", " ", " \n", " Hello "] + texts


def encoded(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("remembered", [1 << 20, 40])
def test_ids_equal_those_of_each_whole_text(tokenizer_file, by_word, remembered, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", remembered)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = Encoder(tokenizer, 1, by_word)
    for seed in range(6):
        texts = made_up_texts(seed, 150)
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        want = [encoded(tokenizer, t) for t in texts]
        assert lengths.tolist() == list(map(len, want))
        assert ids.tolist() == [i for one in want for i in one]


@pytest.mark.parametrize("length", [7, 2048])
def test_files_give_every_document_back(spark, tokenizer_file, length):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [(1, 3 * n - 40, t, "clash") for n, t in enumerate(made_up_texts(2, 90))]
    rows += [(1, None, "no id", "clash"), (1, 5000, "word " * 300_000, "clash"), (1, 5001, "twice", "clash"), (1, 5001, "twice", "clash")]
    random.Random(3).shuffle(rows)
    frame = spark.createDataFrame(rows, SHAPE).repartition(3)
    files = write_token_files(frame, scratch_path(spark, "tokens"), tokenizer_file, by_word=True, length=length)
    got = {}
    for row in read_token_documents(files).collect():
        got.setdefault(row["doc_id"], []).append(tuple(row)[1:])
    start = 0
    for _, doc_id, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        ids = np.array(encoded(tokenizer, text), "<u4")
        assert (start, len(ids), zlib.crc32(ids)) in got[doc_id]
        start += len(ids)
    assert sum(map(len, got.values())) == len(rows)

    for row in files.collect():
        opened = TokenFile(row["file"])
        whole = np.concatenate([ids for _, _, ids in opened.documents()])
        count = -(-len(whole) // length)
        ends = 0
        for n in range(count) if count < 2000 else {0, count // 2, count - 1}:
            ids, mask, last = opened.sequence(n)
            here = whole[n * length : (n + 1) * length].tolist()
            assert ids.to_pylist()[: len(here)] == here
            assert mask.to_pylist() == [True] * len(here) + [False] * (length - len(here))
            ends += last.true_count
        assert ends == row["documents"] or count >= 2000
        before = pa.total_allocated_bytes()
        views = opened.sequence(0)
        assert len(views[0]) == length and pa.total_allocated_bytes() == before


def test_an_empty_table_gives_no_files(spark, tokenizer_file):
    files = write_token_files(spark.createDataFrame([], SHAPE), scratch_path(spark, "tokens"), tokenizer_file)
    assert files.count() == 0 and read_token_documents(files).count() == 0


def test_places_of_files_on_other_systems():
    system, place = token_files.file_system("file:///data/a b.arrow")
    assert isinstance(system, pa.fs.LocalFileSystem) and place == "/data/a b.arrow"
    assert token_files.file_system("/data/x.arrow")[1] == "/data/x.arrow"
    assert token_files.index_path("/data/x.arrow") == "/data/x.documents.arrow"
