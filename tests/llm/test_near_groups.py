"""Near duplicates in a large group of copies that differ in more and more words, against all pairs."""

from __future__ import annotations

import random

from tierline.llm import near_dedup


def _components(texts, words, percent):
    """Compare all pairs; a set of shingles is a number with one bit for each."""
    bits, sets = {}, []
    for text in texts:
        w = text.lower().split()
        grams = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))}
        sets.append(sum(1 << bits.setdefault(g, len(bits)) for g in grams))
    lowest, sizes = list(range(len(texts))), [s.bit_count() for s in sets]

    def root(i):
        while lowest[i] != i:
            lowest[i] = i = lowest[lowest[i]]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = (a & sets[j]).bit_count()
            if 100 * both >= percent * (sizes[i] + sizes[j] - both) and (x := root(i)) != (y := root(j)):
                lowest[max(x, y)] = min(x, y)
    return [root(i) for i in range(len(texts))]


def test_a_large_group_of_near_copies_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 20_000)  # so that the group is cut into blocks
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(3000)}"
    centres = [[word() for _ in range(120)] for _ in range(2)]
    centres.append([word() if i % 11 == 0 else w for i, w in enumerate(centres[0])])  # a version between which and the first few texts lie
    texts = []
    for i in range(2000):
        text = list(centres[min(2, i % 9)])
        for _ in range(rng.choice([1, 2, 4, 8, 14, 20])):
            text[rng.randrange(len(text))] = word()
        texts.append(" ".join(text))
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    want = _components(texts, 2, 80)
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(want))
    assert 3 < len(set(want)) < 1500


def test_texts_are_looked_up_among_few_others(spark):
    rows = spark.range(20_000).selectExpr("IF(id % 1000 = 0, NULL, id) AS doc_id", "xxhash64(id) AS text_hash")
    wanted = rows.where("text_hash % 50 = 0").localCheckpoint()
    likely = near_dedup._likely(rows, wanted)
    assert likely.columns == rows.columns and wanted.exceptAll(likely).count() == 0
    assert likely.count() < wanted.count() + 20_000 / 4
    assert near_dedup._likely(rows, wanted.limit(0)).count() == 0
