"""A corpus as files of token ids, in the order of the document ids.

A folder holds numbered pairs of files and a table that lists them:

* ``*.ids``: the ids of all documents of the file, end tokens included, one after
  another as little-endian 16-bit integers (32-bit for larger vocabularies).
  Trainers can map it into memory as one array.
* ``*.index``: where each document ends and which id it has, both Elias-Fano coded.
* ``files``: Parquet rows (name, n_documents, n_tokens, first_token), in order.

Files are written by the tasks and count once the table names them, so a task
that is run again after a lost executor leaves at most a file that nobody reads.
The folder must be on storage that all executors reach and Arrow can write.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.elias_fano import EliasFano
from dunlin.llm.frames import documents, map_rows
from dunlin.llm.word_bpe import WordBpe

# First bytes of an index: a mark, the bytes of an id, documents without an id (they come first), the smallest id.
HEAD = struct.Struct("<4sIQq")
MARK = b"TKF1"
FILE_TOKENS = 1 << 26
FILES = "name string, n_documents long, n_tokens long, part int, number int"


def _filesystem(path: str):
    """Arrow's filesystem for a path or URI, and the path there."""
    from pyarrow.fs import FileSystem

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path)


class Index:
    """Where the documents of one file begin and end, and their ids."""

    def __init__(self, raw: bytes):
        mark, self.id_bytes, self.without_id, self.first_id = HEAD.unpack_from(raw)
        if mark != MARK:
            raise ValueError("not an index of token ids")
        self.ends, at = EliasFano.from_bytes(raw, HEAD.size)
        self.ids, _ = EliasFano.from_bytes(raw, at)

    @staticmethod
    def pack(id_bytes: int, ends: array, ids: array, without_id: int) -> bytes:
        first = ids[0] if ids else 0
        gaps = np.array(ids, np.int64).view(np.uint64) - np.array([first], np.int64).view(np.uint64)
        head = HEAD.pack(MARK, id_bytes, without_id, first)
        return head + EliasFano.of(np.array(ends, np.uint64)).to_bytes() + EliasFano.of(gaps).to_bytes()

    def span(self, i: int) -> tuple[int, int]:
        """First and last place (exclusive) of document ``i`` in the array of ids."""
        return self.ends[i - 1] if i else 0, self.ends[i]

    def doc_ids(self) -> Iterator[int | None]:
        yield from (None for _ in range(self.without_id))
        for gap in self.ids:
            yield (self.first_id + gap + (1 << 63)) % (1 << 64) - (1 << 63)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None, end_id: int = 1, file_tokens: int = FILE_TOKENS
) -> None:
    """Encode whole texts, end each with ``end_id`` and write all ids under ``folder``.

    Documents follow each other by ascending id, those without one first.  A NULL
    or empty text is its end token alone; repeated rows are written as often as
    they occur.  A file ends with the document that fills ``file_tokens``.  An
    empty table gives a folder without files of ids.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def rows(docs: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = _filesystem(folder)
        bpe = WordBpe(tokenizer)
        end = np.array([end_id], bpe.id_type).tobytes()
        part, number, doc = TaskContext.get().partitionId(), 0, next(docs, None)
        while doc:
            name, total, without_id, ends, ids = f"{part:06}-{number:04}-{uuid.uuid4().hex}", 0, 0, array("Q"), array("q")
            with fs.open_output_stream(f"{root}/{name}.ids") as out:
                while doc and total < file_tokens:
                    doc_id, text = doc
                    encoded = bpe.encode(text) + end
                    out.write(encoded)
                    total += len(encoded) // len(end)
                    ends.append(total)
                    if doc_id is None:
                        without_id += 1
                    else:
                        ids.append(doc_id)
                    doc = next(docs, None)
            with fs.open_output_stream(f"{root}/{name}.index") as out:
                out.write(Index.pack(len(end), ends, ids, without_id))
            yield name, len(ends), total, part, number
            number += 1

    fs, root = _filesystem(folder)
    fs.create_dir(root)
    order = ["doc_id", F.xxhash64("text")]  # the text parts a repeated id between tasks
    ordered = documents(docs).repartitionByRange(*order).sortWithinPartitions("doc_id")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = map_rows(ordered, rows, FILES).withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    files.drop("part", "number").write.parquet(f"{folder}/files")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` from its files: where its ids start in the whole corpus, how many they are, and their checksum.

    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(f"{folder}/files")

    def rows(files: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = _filesystem(folder)
        for name, start in files:
            with fs.open_input_stream(f"{root}/{name}.index") as f:
                index = Index(f.read())
            at = 0
            with fs.open_input_stream(f"{root}/{name}.ids", buffer_size=1 << 20) as f:
                for doc_id, end in zip(index.doc_ids(), index.ends, strict=True):
                    ids = np.frombuffer(f.read((end - at) * index.id_bytes), f"<u{index.id_bytes}")
                    yield doc_id, start + at, end - at, zlib.crc32(ids.astype("<u4").tobytes())
                    at = end

    each = files.select("name", "first_token").repartition(max(files.count(), 1))
    return map_rows(each, rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_ids(folder: str, name: str, i: int) -> np.ndarray:
    """The ids of document ``i`` of one file, without reading the others."""
    fs, root = _filesystem(folder)
    with fs.open_input_stream(f"{root}/{name}.index") as f:
        index = Index(f.read())
    first, last = index.span(i)
    with fs.open_input_file(f"{root}/{name}.ids") as f:
        f.seek(first * index.id_bytes)
        return np.frombuffer(f.read((last - first) * index.id_bytes), f"<u{index.id_bytes}")
