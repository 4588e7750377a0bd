"""Token counts of whole texts under a unigram vocabulary, without making the tokens.

A unigram tokenizer picks the segmentation with the highest total score. To
count tokens, it is enough to carry the best score and its number of pieces
along the text. An Aho-Corasick automaton lists the pieces that end at each
position. Ties follow the public unigram tokenizers: of equally good pieces
that end at one position, the one that starts first wins. A character that no
piece covers counts as its UTF-8 bytes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.pieces import CACHE_ENTRIES, LONGEST_KNOWN, PieceVocabulary, default_model, read_model
from tierline.llm.tables import read_table

UNKNOWN_PENALTY = 10.0  # how far below the lowest piece an uncovered character scores


class UnigramCounter(PieceVocabulary):
    """Counts the pieces of the best segmentation of a text."""

    def __init__(self, model: bytes):
        super().__init__(model)
        self._found = self.automaton({p: (len(p), score, 1) for p, score in self.scores.items()})
        self._single = {p for p in self.scores if len(p) == 1}
        self._unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self._known: dict[str, int] = {}

    def count_chunk(self, chunk: str) -> int:
        steps = self._found.iter(chunk)  # by end; at one end, the longest piece first
        if not self._single.issuperset(chunk):
            unknown = [(i, (1, self._unknown, len(c.encode()))) for i, c in enumerate(chunk) if c not in self._single]
            steps = sorted([*steps, *unknown], key=lambda step: (step[0], -step[1][0]))
        best: list[float | None] = [0.0] + [None] * len(chunk)
        count = [0] * (len(chunk) + 1)
        for end, (size, score, tokens) in steps:
            end += 1
            score += best[end - size]
            if best[end] is None or score > best[end]:
                best[end], count[end] = score, count[end - size] + tokens
        return count[-1]

    def _chunk(self, chunk: str) -> int:
        """The count of a chunk that is not among the known ones."""
        stem = self.stem(chunk)
        if stem != chunk:
            return sum([self._known.get(x) or self._chunk(x) for x in (stem, chunk[len(stem):])])
        n = self.count_chunk(chunk)
        if len(chunk) <= LONGEST_KNOWN:
            if len(self._known) >= CACHE_ENTRIES:
                self._known.clear()
            self._known[chunk] = n
        return n

    def count(self, text: str) -> int:
        known = self._known
        return sum([known.get(chunk) or self._chunk(chunk) for chunk in self.chunks(text)])


_COUNTERS: dict[bytes, UnigramCounter] = {}  # one per model and Python worker


def _counter(model: bytes) -> UnigramCounter:
    key = hashlib.sha256(model).digest()
    if key not in _COUNTERS:
        _COUNTERS[key] = UnigramCounter(model)
    return _COUNTERS[key]


def count_tokens(text: Column, model: bytes) -> Column:
    """Number of unigram tokens of a text column; 0 for empty and null texts."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(model)
        return pa.array([counter.count(x.as_py() or "") for x in texts], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """The number of tokens of every document, to size a training run before tokenizing."""
    model_path = model_path or default_model()
    docs = read_table(spark, source_dir, "documents")
    return docs.select("doc_id", count_tokens(docs["text"], read_model(model_path)).alias("n_tokens"))
