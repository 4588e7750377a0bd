"""SentencePiece BPE encoding and decoding of whole texts.

A BPE encoding has a useful property: every prefix of a text has exactly one
last token, namely the piece that ends there and may follow the last token of
the prefix before it. So the encoder keeps a table with the last token of each
prefix. An Aho-Corasick automaton names the pieces that end at a position, and
a pair test, remembered per pair, picks the one that fits. The ids are then
read off backwards. The work is linear in the length of the text, however long
a text without spaces may be.
"""

from __future__ import annotations

import hashlib
import heapq
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.pieces import CACHE_ENTRIES, LONGEST_KNOWN, SPACE, PieceVocabulary, default_model, load_processor, read_model
from tierline.llm.tables import read_table

PAIRS_PER_PIECE = 1_000  # remembered pair tests of one piece before they are emptied


class PieceEncoder(PieceVocabulary):
    """Encodes texts as the SentencePiece library does for a BPE model."""

    def __init__(self, model: bytes):
        super().__init__(model)
        # With each piece goes its length and which tokens may stand before it ("": the start).
        self._found = self.automaton({p: (len(p), p, {}) for p in self.ids})
        self._packed = {p: array("i", [i]).tobytes() for p, i in self.ids.items()}
        self._known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE: merge the best-scored neighbours first, the leftmost on ties."""
        parts, scores = list(text), self.scores
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (score := scores.get(parts[i] + parts[j])) is not None:
                heapq.heappush(queue, (-score, i, j, len(parts[i]) + len(parts[j])))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, size = heapq.heappop(queue)
            if not parts[i] or not parts[j] or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p]

    def _test(self, left: str, right: str, after: dict[str, bool]) -> bool:
        """Whether ``right`` stays apart from ``left`` when their joined text is encoded; remembered in ``after``."""
        if len(after) >= PAIRS_PER_PIECE:
            after.clear()
        fits = after[left] = self.merge(left + right) == ([left, right] if left else [right])
        return fits

    def tokens(self, chunk: str) -> list[str]:
        """The tokens of a chunk, from the last token of each of its prefixes."""
        if chunk.startswith(SPACE * 2):
            # Runs of spaces share one score, so which spaces join depends on the whole run.
            return self.merge(chunk)
        last: list[str | None] = [None] * (len(chunk) + 1)
        last[0] = ""
        for end, (size, piece, after) in self._found.iter(chunk):
            end += 1
            if last[end] is None:
                left = last[end - size]
                if left is None:  # a character outside the vocabulary stands alone
                    left = last[end - size] = chunk[end - size - 1]
                fits = after.get(left)
                if fits or fits is None and self._test(left, piece, after):
                    last[end] = piece
        out, at = [], len(chunk)
        while at:
            out.append(token := last[at] or chunk[at - 1])
            at -= len(token)
        out.reverse()
        return out

    def _bytes(self, character: str) -> bytes:
        return array("i", [self.byte_ids[b] for b in character.encode()]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """The packed ids of a chunk that is not among the known ones."""
        stem = self.stem(chunk)
        if stem != chunk:
            return b"".join([self._known.get(x) or self._chunk(x) for x in (stem, chunk[len(stem):])])
        packed = self._packed
        ids = b"".join([packed.get(t) or self._bytes(t) for t in self.tokens(chunk)])
        if len(chunk) <= LONGEST_KNOWN:
            if len(self._known) >= CACHE_ENTRIES:
                self._known.clear()
            self._known[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        known = self._known
        return b"".join([known.get(chunk) or self._chunk(chunk) for chunk in self.chunks(text)])


_ENCODERS: dict[bytes, PieceEncoder] = {}  # one per model and Python worker


def _encoder(model: bytes) -> PieceEncoder:
    key = hashlib.sha256(model).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def encode_text(text: Column, model: bytes) -> Column:
    """Token ids of a text column, with the end id last. A null text encodes as an empty one."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        end = array("i", [encoder.processor.eos_id()]).tobytes()
        offsets, parts, at = array("i", [0]), [], 0
        for value in texts:  # one text at a time as a Python string
            ids = encoder.encode(value.as_py() or "")
            parts += (ids, end)
            at += len(ids) // 4 + 1
            offsets.append(at)
        values = pa.Array.from_buffers(pa.int32(), at, [None, pa.py_buffer(b"".join(parts))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    # Not marked as repeatable, so that the ids are made once however many columns use them.
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text of a column of token ids. Null ids decode as an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        processor, flat = load_processor(model), lists.flatten().to_numpy()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        return pa.array([processor.decode(ids.tolist()) for ids in np.split(flat, ends[:-1])][: len(lists)], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add (or replace) the column ``ids`` with the token ids of each whole text.

    All other columns stay as they are. An empty or null text has the end id only;
    an empty table stays empty.
    """
    return docs.withColumn(ids, encode_text(docs[text], read_model(model_path)))


def token_digests(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text.

    Two stores that were tokenized apart can be compared by these digests without
    moving their token ids.
    """
    model_path = model_path or default_model()
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, model_path).select("doc_id", "ids")
    decoded = encoded.withColumn("decoded", decode_ids(F.col("ids"), read_model(model_path)))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
