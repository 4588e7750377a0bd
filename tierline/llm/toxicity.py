"""Toxicity scores that see through disguised spelling.

Writers hide abusive words with look-alike digits and signs, with spaces or dots
between letters, and with drawn-out letters. The scorer treats such a word as the
noisy form of an ordinary one. All characters that each sign may stand for, its
absence, and a word break in its place form a lattice; a character language model, counted over the whole corpus,
finds the likeliest path by Viterbi decoding. What is scored is the restored text.
In a run of single letters any gap may be a word break; word frequencies decide which are.

The stems of abusive words are learned from labelled documents: word beginnings that
cover the toxic ones while clean ones lack them. A document's score rises with each
different stem it holds, and its length doesn't dilute it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.labelled import SAMPLE_DOCUMENTS, held_out, training_sample
from tierline.llm.tables import read_table

REJECT_FROM = 0.5  # score from which a document counts as toxic
SYMBOLS = 64  # of the language model: 0 is no letter, then a-z, then the accented Latin-1 letters, then all others
KNOWN_WORDS = 200_000  # words remembered per Python worker before they are emptied

# Letters that a digit or sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
# Negative log probabilities of the channel: a look-alike, a sign that stands for nothing
# though it could be a letter, any other sign, and a letter drawn out.
LOOKALIKE_COST, LOST_SIGN_COST, SEPARATOR_COST, REPEAT_COST = 1.0, 9.0, 0.5, 0.5
BREAK_COST = 0.5  # likewise, of a sign that stands between two words
COVERS = 3  # stems looked for in each toxic text
STEM_LENGTHS = range(4, 9)
HASHES, ALIKE = 16, 11  # of a training text's word set, and how many of them near copies share
LONGEST_WORD = 24  # letters of a word within a spelled-out run
LETTER_COST = float(np.log(SYMBOLS))  # of each letter, and of the end, of a word that no frequency is known for
ABUSE_COST = 7.0  # at most, of an abusive stem: more of the spelled-out words are abusive than of others

# Single characters with gaps between them; quotes and closing punctuation may stand around the run.
_SPACED = re.compile(r"(?<![^\W_])[^\s._-](?:[\s._-]{1,3}[^\s._-]){2,}(?![^\W_])")
_GAP = re.compile(r"[\s._-]+")
_OPENING = "\"'()[]{}<>.,;:?#%&*-_=/\\~`…«»“”„"
_CLOSING = "\"'()[]{}<>.,;:?!#%&*|$-_=+/\\~`…«»“”„"
_DRAWN_OUT = re.compile(r"(.)\1\1")
_DOUBLED = re.compile(r"(.)\1+")


def _symbol(letter: str) -> int:
    code = ord(letter)
    if 97 <= code <= 122:
        return code - 96
    if 0xDF <= code <= 0xFF:
        return code - 0xDF + 27
    return SYMBOLS - 1 if letter.isalpha() else 0


_SYMBOL_OF = np.array([_symbol(chr(c)) for c in range(0x10000)], np.uint8)


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each three neighbouring symbols occur in all texts, as a cube.

    Every task sends its own sums, at most SYMBOLS ** 3 rows, whatever the corpus' size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for value in batch.column(0):
                codes = np.frombuffer((value.as_py() or "").lower().encode("utf-32-le"), np.uint32)
                s = np.concatenate([[0], _SYMBOL_OF[np.minimum(codes, 0xFFFF)], [0]]).astype(np.int32)
                if len(s) > 2:
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["gram", "n"])

    sums = docs.select(text).mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    cube = np.zeros(SYMBOLS**3)
    cube[sums["gram"].to_numpy()] = sums["n"].to_numpy()
    return cube.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of a symbol after the two before it, smoothed by shorter contexts."""
    single = counts.sum((0, 1)) + 1
    single = single / single.sum()
    pairs = counts.sum(0)
    pairs = (pairs + 5 * single) / (pairs.sum(1, keepdims=True) + 5)
    return -np.log((counts + 5 * pairs) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


class Restorer:
    """Restores disguised words by Viterbi decoding under a character language model."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs

    def restore(self, word: str) -> str:
        """The likeliest plain words, joined by spaces, of a lower-case word; for a spelled-out run, its joined letters."""
        core = word.replace(" ", "").lstrip(_OPENING).rstrip(_CLOSING)
        plain = core.isalpha() and not _DRAWN_OUT.search(core)
        return core if plain or not any(map(str.isalpha, core)) else self.decode(core)

    def decode(self, noisy: str) -> str:
        # A state is the last two symbols; it keeps its cheapest path, as a chain of letters.
        costs = self._costs
        states = {(0, 0, ""): (0.0, None)}
        for c in noisy:
            options = [(c, 0.0)] if c.isalpha() else [(x, LOOKALIKE_COST) for x in LOOKALIKES.get(c, "")]
            reached: dict = {}
            for (a, b, last), (cost, path) in states.items():
                steps = [((b, s := _symbol(x), x), cost + extra + costs[a, b, s], (path, x)) for x, extra in options]
                if not c.isalpha() or c == last:
                    dropped = REPEAT_COST if c == last else LOST_SIGN_COST if options else SEPARATOR_COST
                    steps.append(((a, b, last), cost + dropped, path))
                if b and not c.isalnum():
                    steps.append(((b, 0, " "), cost + BREAK_COST + costs[a, b, 0], (path, " ")))
                for state, total, way in steps:
                    if state not in reached or total < reached[state][0]:
                        reached[state] = (total, way)
            states = reached
        _, path = min(((cost + costs[a, b, 0], path) for (a, b, _), (cost, path) in states.items()), key=lambda x: x[0])
        out = []
        while path:
            path, x = path
            out.append(x)
        return "".join(reversed(out))

    def words(self, text: str) -> set[str]:
        """The distinct lower-case words of a text as written, and its spelled-out runs with a space in each gap."""
        text = text.lower()
        return set(text.split()).union(_GAP.sub(" ", m[0]) for m in _SPACED.finditer(text))


def word_costs(texts: Iterable[Iterable[str]]) -> dict[str, float]:
    """Negative log share of each word that at least three texts hold."""
    seen = Counter(w for words in texts for w in words if 0 < len(w) <= LONGEST_WORD)
    total = seen.total()
    return {w: float(np.log(total / n)) for w, n in seen.items() if n > 2}


def split_words(letters: str, costs: dict[str, float]) -> list[str]:
    """The likeliest words that joined letters are made of."""
    best = [(0.0, 0)]  # of each length: the cost, and where the last word starts
    for end in range(1, len(letters) + 1):
        best.append(min((best[start][0] + costs.get(letters[start:end], LETTER_COST * (end - start + 1)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(letters)
    while end:
        start = best[end][1]
        words.append(letters[start:end])
        end = start
    return words[::-1]


def stems(word: str) -> set[str]:
    """The beginnings of a word, and the whole word with an end mark, all with doubled letters written once."""
    word = _DOUBLED.sub(r"\1", word)
    return {word[:n] for n in STEM_LENGTHS if n <= len(word)} | {word + "$"}


def without_near_copies(texts: list[tuple[tuple[str, ...], int]]) -> list[tuple[tuple[str, ...], int]]:
    """Leave out each labelled word set that nearly equals an earlier one of the same label.

    Otherwise the odd words of a text that was copied many times would look like widespread
    abuse. Sets whose smallest hashes agree in ``ALIKE`` of ``HASHES`` rounds are near copies.
    """
    odd = np.random.default_rng(7).integers(1, 2**62, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
    holders: dict[tuple[int, int, int], list[int]] = {}
    kept = []
    for words, label in texts:
        codes = np.fromiter((crc32(w.encode()) + 1 for w in words), np.uint64, len(words))
        least = [int(((codes * o) >> np.uint64(20)).min()) for o in odd] if words else []
        keys = [(label, i, h) for i, h in enumerate(least)]
        shared = Counter(k for key in keys for k in holders.get(key, ()))
        if not shared or shared.most_common(1)[0][1] < ALIKE:
            for key in keys:
                holders.setdefault(key, []).append(len(kept))
            kept.append((words, label))
    return kept


@dataclass
class ToxicityModel:
    """Abusive stems with the log odds each adds, the log odds without any, and the costs of letters and words."""

    stems: dict[str, float]
    base: float
    costs: np.ndarray
    words: dict[str, float]
    _clean: set = field(default_factory=set, repr=False)
    _found: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.stems, self.base, self.costs, self.words

    def __setstate__(self, state):
        self.__init__(*state)

    def score(self, text: str) -> float:
        restorer, found = Restorer(self.costs), set()
        for word in restorer.words(text) - self._clean:
            hits = self._found.get(word)
            if hits is None:
                plain = restorer.restore(word)
                parts = plain.split()
                if " " in word:
                    parts += split_words("".join(parts), self.words)
                hits = {s for part in parts for s in stems(part) if s in self.stems}
                if hits:
                    self._found[word] = hits
                else:
                    self._clean.add(word)
            found.update(hits)
        if len(self._clean) + len(self._found) > KNOWN_WORDS:
            self._clean.clear()
            self._found.clear()
        odds = self.base + sum(self.stems[s] for s in found)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit(texts: list[tuple[str, ...]], labels: list[int], costs: np.ndarray) -> ToxicityModel:
    """Learn the abusive stems from each text's distinct restored words.

    Stems are taken one by one: always the one found in the most toxic texts that still
    lack ``COVERS`` stems, and of equals the longest. A stem must add three texts and one
    in a hundred; of the texts that have it, at most one in twenty may be clean.
    """
    words = word_costs(texts)
    counted = without_near_copies(list(zip(texts, labels, strict=True)))
    toxic = [w for w, y in counted if y]
    clean = [w for w, y in counted if not y]
    base = float(np.log((0.5 + 0.02 * len(toxic)) / (len(clean) + 1)))
    least = max(3, len(toxic) / 100)
    # Counted first, as most stems are in too few texts for a list of them to be worth its memory.
    spread: Counter[str] = Counter()
    for text in toxic:
        spread.update(set().union(*map(stems, text)))
    holders: dict[str, set[int]] = {s: set() for s, n in spread.items() if n >= least}
    del spread
    for i, text in enumerate(toxic):
        for stem in set().union(*map(stems, text)):
            if stem in holders:
                holders[stem].add(i)
    seen: Counter[str] = Counter()
    known: dict[str, tuple[str, ...]] = {}
    for text in clean:
        for word in text:
            if word not in known:
                known[word] = tuple(s for s in stems(word) if s in holders)
        seen.update(set().union(*[known[w] for w in text]))
    holders = {s: who for s, who in holders.items() if seen[s] * 19 <= len(who)}
    learned: dict[str, float] = {}
    lacking = np.full(len(toxic), COVERS)
    while holders:
        gain = {s: int((lacking[list(who)] > 0).sum()) for s, who in holders.items()}
        stem = max(holders, key=lambda s: (gain[s], len(s), s))
        if gain[stem] < least:
            break
        who = holders[stem]
        lacking[list(who)] -= 1
        learned[stem] = float(np.log((len(who) + 0.5) / (seen[stem] + 0.5))) - base
        # Longer and shorter forms of a stem say the same once more.
        holders = {s: w for s, w in holders.items() if not s.startswith(stem.rstrip("$")) and not stem.startswith(s)}
    abusive = {s.rstrip("$") for s in learned} | {w for w in words if not learned.keys().isdisjoint(stems(w))}
    words |= {w: min(words.get(w, ABUSE_COST), ABUSE_COST) for w in abusive}
    return ToxicityModel(learned, base, costs, words)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Count letters over all texts; learn the abusive stems from at most ``documents`` labelled texts."""
    costs = letter_costs(letter_counts(docs))

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Restorer(costs)
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):  # word sets take much memory
            found = [own.words(t) for t in batch.column("text").to_pylist()]
            words = [sorted({part for w in ws if " " not in w for part in own.restore(w).split()}) for ws in found]
            runs = [sorted({own.restore(w).replace(" ", "") for w in ws if " " in w}) for ws in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.list_(pa.string())), pa.array(runs, pa.list_(pa.string())), batch.column("label")],
                ["words", "runs", "label"])

    sample = training_sample(docs, labels, label, documents).mapInArrow(
        restored, "words array<string>, runs array<string>, label int").toArrow()
    one: dict[str, str] = {}
    texts = [[one.setdefault(w, w) for w in words.as_py()] for words in sample["words"]]
    known = word_costs(texts)
    for words, runs in zip(texts, sample["runs"].to_pylist(), strict=True):
        words.extend({w for run in runs for w in split_words(run, known)}.difference(words))
    texts = {(tuple(sorted(words)), y) for words, y in zip(texts, sample["label"].to_pylist(), strict=True)}
    del sample, one, known
    ordered = sorted(texts)
    return fit([w for w, _ in ordered], [y for _, y in ordered], costs)


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row. Null and empty texts get the score of a text without abuse."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py() or "") for t in texts], pa.float64())

    return docs.withColumn("score", score(docs[text]))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, source_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
