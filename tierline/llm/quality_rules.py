"""Quality rules for documents, run as a cascade that stops at the first rejection.

A document is kept when no rule rejects it, whatever the order of the rules. The
order only decides how much work a rejected document costs. So each rule's cost
and rejections are measured on a sample of the corpus, and the rule with the most
rejections per second goes first, then the best of the rest on what is left.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
SAMPLE_DOCUMENTS = 1_000  # for the order of the rules only; every document is judged whole
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Measured:
    """A text, its words and the measures that every document gets."""

    def __init__(self, text: str):
        self.text = text
        self.words = text.encode().split()  # bytes split at ASCII white space only
        self.n_words = len(self.words)
        self.word_chars = len(text) - sum(map(text.count, SPACES))
        self.n_symbols = sum(map(text.count, SYMBOLS))
        self.lines = [line for line in text.split("\n") if line.strip(SPACES)]
        self.n_dup_lines = len(self.lines) - len(set(self.lines))
        self.n_repeat_words = repeated_words(self.words)

    @property
    def base_failed(self) -> bool:
        """Too short, or mostly made of repeated passages."""
        return self.n_words < 50 or 100 * self.n_repeat_words > 50 * self.n_words


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs more than once."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:  # else three numbers fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(ids), bool)
    for first in (order[1:][same], order[:-1][same]):
        again[first] = again[first + 1] = again[first + 2] = True
    return int(again.sum())


@dataclass(frozen=True)
class Rule:
    """A named test that is true for documents to reject."""

    name: str
    rejects: Callable[[Measured], bool]


def _many_symbols(d: Measured) -> bool:
    return d.n_symbols > 0.1 * d.n_words


def _shouting(d: Measured) -> bool:
    letters = [w for w in d.words if w.lower() != w.upper()]
    return sum(w == w.upper() for w in letters) > 0.5 * len(letters)


def _exclaiming(d: Measured) -> bool:
    return d.text.count("!") > 0.3 * d.n_words


def _odd_word_length(d: Measured) -> bool:
    return not 2 * d.n_words <= d.word_chars <= 20 * d.n_words


def _few_letters(d: Measured) -> bool:
    return sum(w.lower() != w.upper() or max(w) > 127 for w in d.words) < 0.7 * d.n_words


def _repeated_lines(d: Measured) -> bool:
    if not d.n_dup_lines:
        return False
    return sum((n - 1) * len(line) for line, n in Counter(d.lines).items()) > 0.3 * len(d.text)


def _one_word_dominates(d: Measured) -> bool:
    return Counter(d.words).most_common(1)[0][1] > 0.3 * d.n_words


def _cut_off_lines(d: Measured) -> bool:
    return sum(line.rstrip(SPACES).endswith(("...", "…")) for line in d.lines) > 0.3 * len(d.lines)


RULES = (
    Rule("many symbols", _many_symbols),
    Rule("mostly capitals", _shouting),
    Rule("many exclamation marks", _exclaiming),
    Rule("odd word length", _odd_word_length),
    Rule("few words with letters", _few_letters),
    Rule("repeated lines", _repeated_lines),
    Rule("one word dominates", _one_word_dominates),
    Rule("lines cut off", _cut_off_lines),
)


def trial(rules: tuple[Rule, ...], text: str) -> list[tuple[float, bool]] | None:
    """The seconds that each rule takes on a text, and whether it rejects it; None if no rule would run on it."""
    document = Measured(text)
    if document.base_failed:
        return None
    out = []
    for rule in rules:
        began = time.perf_counter()
        rejected = bool(rule.rejects(document))
        out.append((time.perf_counter() - began, rejected))
    return out


def in_order(rules: tuple[Rule, ...], trials: list[list[tuple[float, bool]]]) -> tuple[Rule, ...]:
    """The rules in the order that rejects the bad documents of the trials at the least cost."""
    hits = {rule: {i for i, t in enumerate(trials) if t[k][1]} for k, rule in enumerate(rules)}
    cost = {rule: sum(t[k][0] for t in trials) + 1e-9 for k, rule in enumerate(rules)}
    order, gone = [], set()
    while len(order) < len(rules):
        best = max((r for r in rules if r not in order), key=lambda r: (len(hits[r] - gone) / cost[r], -cost[r]))
        order.append(best)
        gone |= hits[best]
    return tuple(order)


def by_rejections_per_cost(rules: tuple[Rule, ...], sample: list[str]) -> tuple[Rule, ...]:
    """The rules in the order that rejects the sample's bad documents at the least cost."""
    return in_order(rules, [t for t in (trial(rules, text) for text in sample) if t])


def judge_documents(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                    sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Add ``judged`` to every row: the measures, ``base_failed`` and ``kept``.

    A document that fails the base test is not kept and no rule runs on it. Null and
    empty texts have no words and fail the base test. An empty table stays empty.
    """
    @F.arrow_udf("array<struct<seconds double, rejected boolean>>")
    def tried(texts: pa.Array) -> pa.Array:
        found = [trial(rules, t.as_py()) for t in texts]
        kind = pa.list_(pa.struct([("seconds", pa.float64()), ("rejected", pa.bool_())]))
        return pa.array([t and [{"seconds": s, "rejected": r} for s, r in t] for t in found], kind)

    # The tasks try the rules on a sample from the whole table; only times and verdicts reach the driver.
    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, sample_documents / max(1, docs.count())), seed=7)
    trials = sample.where("text IS NOT NULL").limit(2 * sample_documents).select(tried("text").alias("t")).collect()
    order = in_order(rules, [r["t"] for r in trials if r["t"]])
    longs = ", ".join(f"{name} long" for name in MEASURES)

    @F.arrow_udf(f"struct<{longs}, base_failed boolean, kept boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            d = Measured(value.as_py() or "")
            failed = d.base_failed
            rows.append((*(getattr(d, name) for name in MEASURES), failed,
                         not failed and not any(rule.rejects(d) for rule in order)))
        columns = list(zip(*rows, strict=True)) or [()] * (len(MEASURES) + 2)
        kinds = [pa.int64()] * len(MEASURES) + [pa.bool_()] * 2
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*MEASURES, "base_failed", "kept"])

    return docs.withColumn("judged", judge(docs[text]))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return judge_documents(docs).select("doc_id", "judged.*")
