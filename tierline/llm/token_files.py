"""Token ids in compact binary files from which any single document can be read.

A data loader reads documents in random order, and most are short. So every document is
compressed on its own, and what short id arrays have in common sits in one zstandard
dictionary that all files share. A file holds

* the documents' compressed ids, one zstandard frame after the other, in id order;
* an index as an Arrow table (doc_id, offset, n_tokens), whose metadata name the
  dictionary by its SHA-256 and tell how many bytes an id has;
* the length of the index as 8 bytes, little endian, and the four bytes ``IDS1``.

The folder also holds the dictionary, and ``files.parquet``, which lists the files with the
ids of their first and last documents and the number of ids in all files before them.
Only files in that list count: a task that is run again writes a file of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.tables import read_table
from tierline.sources.workspace import new_run_folder

MAGIC = b"IDS1"
END_ID = 0  # closes every document
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2_000, 10_000  # texts that train the dictionary: how many, and the longest
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
READ_BYTES = 4_000_000  # compressed ids read at once
KNOWN_WORDS, LONGEST_KNOWN = 1_000_000, 40  # remembered for each Python worker, and their most characters

_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Latin letters with a line break before or punctuation behind them: such tokenizers always split there.
_PLAIN = re.compile(r"(\n?)( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,;:!?]*)")
# How byte-level tokenizers write a byte: printable Latin-1 characters stand for themselves, the others follow from 256 on.
_PRINTABLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
_BYTE_SIGNS = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512)))

_FILES = "part long, file string, first_doc_id long, last_doc_id long, documents long, tokens long"


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _merger(vocabulary: dict[str, int]):
    """Merges the bytes of one word as the vocabulary's model does, whose ids follow the order of its merges.

    ``tiktoken`` does this several times as fast as ``tokenizers``, which counts for words seen once.
    """
    import tiktoken

    byte_of = {chr(sign): byte for byte, sign in _BYTE_SIGNS.items()} | {chr(b): b for b in _PRINTABLE}
    ranks = {bytes(map(byte_of.get, piece)): i for piece, i in vocabulary.items() if all(c in byte_of for c in piece)}
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class TextEncoder:
    """Encodes texts as the ``tokenizers`` library does, remembering the ids of frequent words.

    Byte-level tokenizers split a text before each run of white space at least, so words
    with the white space before them encode independently. Other tokenizers get whole
    texts. The names of special tokens count as ordinary text.
    """

    def __init__(self, tokenizer: str):
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(tokenizer)
        splits = spec.get("pre_tokenizer") or {}
        self._by_word = (spec.get("normalizer") is None and splits.get("type") == "ByteLevel"
                         and not splits.get("add_prefix_space") and splits.get("use_regex", True))
        self._known: dict[str, bytes] = {}

        self._merge = _merger(spec["model"]["vocab"]) if self._by_word else None

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _encode_word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain is None:
            return self._encode(word)
        head, stem, tail = plain.groups()
        if head or tail:
            return b"".join([self._ids(part) for part in plain.groups() if part])
        return array("H" if self.dtype.itemsize == 2 else "I", self._merge(stem)).tobytes()

    def _ids(self, word: str) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            ids = self._encode_word(word)
            if len(word) <= LONGEST_KNOWN:
                if len(self._known) >= KNOWN_WORDS:
                    self._known.clear()
                self._known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, each as ``dtype``."""
        if not self._by_word:
            return self._encode(text)
        known = self._known.get
        return b"".join([known(word) or self._ids(word) for word in _WORDS.findall(text)])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> TextEncoder:
    return TextEncoder(tokenizer)


def _dictionary(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data) if data else None


def train_dictionary(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> bytes:
    """A zstandard dictionary for the ids of the documents; empty if there are too few to learn from.

    It is trained on a bounded sample, spread over the table by a hash of the rows. Long
    texts gain nothing from a dictionary and take no part.
    """
    import zstandard

    encode = F.arrow_udf(lambda texts: pa.array([_encoder(tokenizer).encode(t.as_py()) for t in texts], pa.binary()), "binary")
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    chosen = docs.where(F.xxhash64(doc_id, text).bitwiseAND((1 << 53) - 1) < share * (1 << 53)).where(
        F.length(text).between(1, SAMPLE_CHARACTERS)).limit(2 * SAMPLE_DOCUMENTS)
    samples = chosen.select(encode(text).alias("ids")).toArrow()["ids"].to_pylist()
    if sum(map(len, samples)) < 8 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location; Arrow knows Hadoop's name for S3 under the plain one."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri)) if "://" in uri or uri.startswith("file:") else (
        fs.LocalFileSystem(), os.path.abspath(uri))


class TokenFile:
    """One file of token ids. ``index`` tells the documents in it; ``ids`` reads one of them."""

    def __init__(self, folder: str, name: str):
        import zstandard

        store, path = _open(folder)
        self._file = store.open_input_file(f"{path}/{name}")
        end = self._file.size() - 12
        length, magic = self._file.read_at(12, end)[:8], self._file.read_at(4, end + 8)
        if magic != MAGIC:
            raise ValueError(f"{name} is no complete file of token ids")
        size = int.from_bytes(length, "little")
        self.index = pa.ipc.open_stream(self._file.read_at(size, end - size)).read_all()
        self._ends = np.append(self.index["offset"].to_numpy()[1:], end - size)
        about = self.index.schema.metadata
        self._dtype, key = np.dtype(about[b"id"].decode()), about[b"dictionary"].decode()
        data = b""
        if key:
            with store.open_input_file(f"{path}/{key}.dictionary") as shared:
                data = shared.read()
            if hashlib.sha256(data).hexdigest() != key:
                raise ValueError(f"the dictionary of {name} is damaged")
        self._decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(data))

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at this place of the index, the end id included."""
        return next(self.documents(place, place + 1))

    def documents(self, first: int = 0, last: int | None = None) -> Iterator[np.ndarray]:
        """The ids of neighbouring documents, all by default; the file is read piece by piece."""
        starts, ends = self.index["offset"].to_numpy(), self._ends
        last = len(starts) if last is None else last
        while first < last:
            until = max(first + 1, min(last, int(np.searchsorted(ends, starts[first] + READ_BYTES, side="right"))))
            piece, base = memoryview(self._file.read_at(int(ends[until - 1] - starts[first]), int(starts[first]))), starts[first]
            for i in range(first, until):
                yield np.frombuffer(self._decompressor.decompress(piece[starts[i] - base : ends[i] - base]), self._dtype)
            first = until

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids to files in ``folder``, in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a tokenizer file. Null and empty texts hold the end id
    only. Null document ids come first; documents that share an id are ordered by a hash
    of their texts. An empty table gives an empty list of files. Other columns are not read.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, dictionary := train_dictionary(docs, spec, doc_id, text)))
    key = hashlib.sha256(dictionary).hexdigest() if dictionary else ""
    store, path = _open(folder)
    store.create_dir(path)
    if dictionary:
        with store.open_output_stream(f"{path}/{key}.dictionary") as out:
            out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        rows, offsets, counts, at, out = [], [], [], 0, None
        for batch in batches:
            if out is None:
                encoder = _encoder(shared.value[0])
                compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(shared.value[1]))
                end = np.array([end_id], encoder.dtype).tobytes()
                store, path = _open(folder)
                out = store.open_output_stream(f"{path}/{(name := uuid.uuid4().hex + '.ids')}")
            rows.append(batch.column(0))
            for value in batch.column(1):
                ids = encoder.encode(value.as_py() or "") + end
                frame = compressor.compress(ids)
                offsets.append(at)
                counts.append(len(ids) // encoder.dtype.itemsize)
                at += out.write(frame)
        if out is None:
            return
        keys = pa.concat_arrays(rows)
        index = pa.table({"doc_id": keys, "offset": pa.array(offsets, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
        index = index.replace_schema_metadata({"dictionary": key, "id": encoder.dtype.str})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_table(index)
        footer = sink.getvalue()
        out.write(footer)
        out.write(footer.size.to_bytes(8, "little") + MAGIC)
        out.close()
        yield pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "file": name, "first_doc_id": keys[0].as_py(), "last_doc_id": keys[-1].as_py(),
            "documents": len(keys), "tokens": sum(counts)}], pa.schema([
                ("part", pa.int64()), ("file", pa.string()), ("first_doc_id", pa.int64()), ("last_doc_id", pa.int64()),
                ("documents", pa.int64()), ("tokens", pa.int64())]))

    order = [F.col("doc_id"), F.col("mark")]
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("mark"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    ordered.mapInArrow(write, _FILES).write.parquet(f"{folder}/written.parquet")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one small row for each file
    files = docs.sparkSession.read.schema(_FILES).parquet(f"{folder}/written.parquet")
    files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/files.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it. ``ids`` are unsigned 32-bit
    numbers, little endian: ``numpy.frombuffer(ids, "<u4")``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                keys, counts = file.index["doc_id"].combine_chunks(), file.index["n_tokens"].to_numpy()
                starts = row["start"] + np.cumsum(counts) - counts
                first, held, size = 0, [], 0
                for i, ids in enumerate(file.documents(), 1):
                    held.append(ids.astype("<u4").tobytes())
                    size += len(held[-1])
                    if size > READ_BYTES or i == len(counts):
                        yield pa.RecordBatch.from_arrays(
                            [keys[first:i], pa.array(starts[first:i]), pa.array(counts[first:i]), pa.array(held, pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])
                        first, held, size = i, [], 0
                file.close()

    files = spark.read.parquet(f"{folder}/files.parquet").select("file", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of every document to token files; tell from the files where each document lies."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
