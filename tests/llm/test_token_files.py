"""Files of token ids: coding of boundaries, ids as the library gives them, and the round trip through the files."""

import os
import random
import zlib

import numpy as np
import pytest

from dunlin.llm import token_files
from dunlin.llm.elias_fano import EliasFano
from dunlin.llm.word_bpe import WordBpe

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY)


@pytest.mark.parametrize("size", [0, 1, 255, 257, 70_000])
@pytest.mark.parametrize("top", [0, 300, 1 << 40, 1 << 62])
def test_sorted_integers_come_back(size, top):
    rng = random.Random(size)
    values = sorted(rng.randint(0, top) for _ in range(size))
    coded, _ = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    assert list(coded) == values
    for i in [*range(min(size, 3)), *(rng.randrange(size) for _ in range(50 if size else 0))]:
        assert coded[i] == values[i]


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000)).astype(np.uint64)
    assert 8 * len(EliasFano.of(ends).to_bytes()) / len(ends) < 13  # ten bits for the average gap, and two to three more


def test_ids_equal_the_library(library):
    rng = random.Random(1)
    own = WordBpe(VOCABULARY)
    letters = "abcdeiothnsrABCΣσς 's't're  \n\t\x1c\x85\xa0.,!?;-_'\"<|>endoftext123²½ éÉüß日本한국🤖́ 　İıſﬁՙԽ"
    texts = ["", " ", "a<|endoftext|>b <|STARTOFTEXT|>", "日本" * 3000, "x" * 3000]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(5000)]
    texts += [f"a{chr(c)}b{chr(c)}{chr(c)} {chr(c)}1" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    for text in texts:
        ids = np.frombuffer(own.encode(text), own.id_type).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_forgotten_between_documents_do_not_change_ids(library, monkeypatch):
    monkeypatch.setattr("dunlin.llm.word_bpe.KNOWN_PIECES", 5)
    own = WordBpe(VOCABULARY)
    for text in ["one two three", "four five six seven one", "one two eight nine", "one " * 9]:
        assert np.frombuffer(own.encode(text), own.id_type).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file_tokens", [40, 1 << 26])
def test_documents_come_back_in_order(spark, library, tmp_path, file_tokens):
    rng = random.Random(2)
    rows = [(rng.randint(-(2**63), 2**63 - 1), "word " * rng.randint(0, 30) + str(i), i) for i in range(60)]
    rows += [(5, None, 0), (6, "", 0), (None, "no id", 0), (None, "no id", 0), (7, "same row", 0), (7, "same row", 0), (8, "long text " * 20_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    token_files.write_token_files(docs, f"{tmp_path}/out", file_tokens=file_tokens)
    found = token_files.read_documents(spark, f"{tmp_path}/out").collect()

    encoded = [(d, np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")) for d, t, _ in rows]
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == sorted((str(d), len(x), zlib.crc32(x.tobytes())) for d, x in encoded)
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    in_order = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert in_order == sorted((d for d, _, _ in rows), key=lambda d: (d is not None, d or 0))

    files = spark.read.parquet(f"{tmp_path}/out/files").orderBy("first_token").collect()
    last = token_files.read_ids(f"{tmp_path}/out", files[-1].name, files[-1].n_documents - 1)
    want = max((r for r in found), key=lambda r: r.start)
    assert zlib.crc32(last.astype("<u4").tobytes()) == want.ids_crc32


def test_an_empty_table_gives_no_documents(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/out")
    assert token_files.read_documents(spark, f"{tmp_path}/out").count() == 0
