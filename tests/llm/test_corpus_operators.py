"""The corpus operators on small made-up rows, against libraries, brute force and held-out labels."""

from __future__ import annotations

import collections
import math
import os
from array import array

import pytest
from pyspark.sql import functions as F

from tierline.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    pieces,
    quality_model,
    quality_rules,
    sentencepiece_bpe,
    sharding,
    token_counts,
    toxicity,
)

# Odd texts, made up for the tests: null, empty, white space, symbols outside the vocabulary, no spaces, repeats.
ODD = [None, "", " ", "\n\n", "  two  spaces ", "a\tb\x0bc", "héß 漢字 😀\x00", "▁ <s> <0x0A>", "=" * 3000, "word " * 3000,
       "same text", "same text", "...", " x y"]
SCHEMA = "doc_id long, text string, source string, score string, ids string, name string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 3 else None, t, None if i % 3 else "s", "own", "own", "own") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[10]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(pieces.default_model())


def test_encoding_equals_the_library(odd, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentencepiece_bpe.encode_documents(odd, pieces.default_model())
    assert encoded.columns == odd.columns
    rows = encoded.withColumn("decoded", sentencepiece_bpe.decode_ids(F.col("ids"), model)).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        assert r["ids"] == library.encode(r["text"] or "", add_eos=True)
        assert r["decoded"] == library.decode(r["ids"])


def test_plain_merging_agrees_with_the_prefix_table(model):
    encoder = sentencepiece_bpe.PieceEncoder(model)
    for chunk in ("▁unbelievable", "▁aaaaaaaaaa", "▁ababab", "internationalization"):
        assert encoder.tokens(chunk) == encoder.merge(chunk)


def test_counts_equal_a_public_unigram_tokenizer(spark, odd, model):
    from tokenizers import Tokenizer, models

    counter = token_counts.UnigramCounter(model)
    names = [counter.processor.id_to_piece(i) for i in range(counter.processor.vocab_size())]
    unigram = Tokenizer(models.Unigram([(p, counter.scores.get(p, -1e9)) for p in names], unk_id=0, byte_fallback=True))
    for r in odd.select("text", token_counts.count_tokens(F.col("text"), model).alias("n")).collect():
        text = (r["text"] or "").replace("<", "(")  # the other library would read control pieces in a text
        assert counter.count(text) == len(unigram.encode(counter.processor.normalize(text), add_special_tokens=False).ids)
        assert r["n"] == counter.count(r["text"] or "")


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_copies_even_when_keys_collide(odd, key_bits):
    rows = exact_dedup.mark_exact_copies(odd, bucket_entries=2, key_bits=key_bits).collect()
    groups = collections.defaultdict(list)
    for r in odd.collect():
        groups[r["text"] or ""].append(r["doc_id"])
    assert len(rows) == odd.count()
    for r in rows:
        ids = next(g for g in groups.values() if r["doc_id"] in g)
        assert r["group_size"] == len(ids)
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
        assert r["kept"] == (r["doc_id"] == r["keep_id"])


def test_directory_doubles_only_where_buckets_overflow():
    depth, slots = exact_dedup.grow_directory({0: 5, 1: 5, 2: 1, 3: 1}, 2, 6)
    assert depth == 2 and slots == {0: 0, 1: 1, 2: 2, 3: 2}
    assert exact_dedup.grow_directory({0: 1}, 2, 6) == (0, {0: 0})


def test_copies_are_grouped_within_the_bucket_of_their_key(spark):
    rows = spark.createDataFrame([(i, f"text {i % 20}") for i in range(60)], "id long, text string").withColumn(
        "key", exact_dedup.text_key(F.col("text")))
    depth, slots = exact_dedup.build_directory(rows, bucket_entries=4)
    index = exact_dedup.build_index(exact_dedup.with_bucket(rows, depth, slots)).collect()
    assert len(index) == 20 and all(r["group_size"] == 3 and r["keep_id"] >= 40 for r in index)
    assert all(r["bucket"] == slots[(r["key"] % 2**64) >> (64 - depth)] for r in index)
    assert max(collections.Counter(r["bucket"] for r in index).values()) <= 4


def test_shards_are_even_and_reproducible(odd):
    def places(rows):
        return sorted((str(r["doc_id"]), r["shard"], r["slot"]) for r in sharding.assign_shards(rows, ["doc_id"], 4).collect())

    found = places(odd)
    assert found == places(odd.repartition(5))
    per_shard = collections.defaultdict(list)
    for _, shard, slot in found:
        per_shard[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in per_shard.values())
    assert max(map(len, per_shard.values())) - min(map(len, per_shard.values())) <= 1


def test_permutation_hits_every_place_once(spark):
    for size in (1, 2, 97, 1000):
        places = [r[0] for r in spark.range(size).select(sharding.permuted(F.col("id"), size, 3)).collect()]
        assert sorted(places) == list(range(size))


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, "abc"[min(i % 7, 2)] if i % 11 else None, i % 50) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first, again = (sorted(map(tuple, mixing.document_copies(d).collect()), key=str) for d in (docs, docs.repartition(7)))
    assert first == again
    taken, target, sizes = collections.Counter(), {}, {}
    for _, source, size, copies, source_size, aim in first:
        assert 0 <= copies <= 3
        taken[source] += copies * size
        target[source], sizes[source] = aim, source_size
    assert abs(sum(target.values()) - sum(sizes.values())) < 1
    for s, aim in target.items():
        assert abs(taken[s] - aim) <= 50 and aim <= 3 * sizes[s] + 1e-6


def test_rates_tilt_with_length_as_a_plain_solver_finds(spark, monkeypatch):
    sizes = {"a": [*range(1, 200), 40_000], "b": [0, 5, 5, 9, 700], "c": [3] * 30, None: [*range(50, 90)]}
    share = {"a": 0.4, "b": 2.2, "c": 3.0, None: 1.7}
    classes = spark.createDataFrame([(s, z, n) for s, all_ in sizes.items() for z, n in collections.Counter(all_).items()],
                                    "source string, size long, n long")
    sources = spark.createDataFrame([(s, sum(z), share[s] * sum(z)) for s, z in sizes.items()],
                                    "source string, source_size long, target double")
    for r in mixing.balanced_multipliers(classes, sources).collect():
        low, high = -5.0, 5.0
        for _ in range(200):
            middle = (low + high) / 2
            words = sum(z * min(3.0, math.exp(min(middle * z, 9))) for z in sizes[r["source"]])
            low, high = (middle, high) if words < r["target"] * (1 - 1e-12) else (low, middle)
        for z in sizes[r["source"]]:
            got, want = (min(3.0, math.exp(min(m * z, 9))) for m in (r["multiplier"], high))
            assert abs(got - want) < 1e-5, (r["source"], z)
    # Rounding by small ranges of sizes still meets the targets.
    monkeypatch.setattr(mixing, "SIZES_PER_TASK", 50)
    docs = spark.createDataFrame([("ab"[i % 3 == 0], i) for i in range(300)], "source string, size long")
    rows = mixing.document_copies(docs).groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 10 for r in rows), rows


def test_quality_rules_measure_words_and_repeats(odd):
    rows = {r["text"]: r["judged"] for r in quality_rules.judge_documents(odd).collect()}
    assert rows[None]["n_words"] == 0 and not rows[""]["kept"]
    assert rows["word " * 3000]["n_repeat_words"] == 3000 and rows["word " * 3000]["base_failed"]
    assert rows[" x y"]["n_words"] == 1
    words = "a b c d a b c e".encode().split()
    assert quality_rules.repeated_words(words) == 6
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))
    assert quality_rules.Measured(good).base_failed is False
    assert not any(r.rejects(quality_rules.Measured(good)) for r in quality_rules.RULES)
    assert any(r.rejects(quality_rules.Measured(good.upper())) for r in quality_rules.RULES)


def test_rule_order_puts_cheap_rejections_first():
    def slow(d):
        return sum(range(20_000)) < 0 or d.n_words > 60

    rules = (quality_rules.Rule("slow", slow), quality_rules.Rule("quick", lambda d: d.n_words > 60))
    sample = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(20)]
    assert [r.name for r in quality_rules.by_rejections_per_cost(rules, sample)] == ["quick", "slow"]


def _brute_components(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + size]) for j in range(max(len(words) - size + 1, 1))} if words else set()
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    texts = {0: None, 1: "", 2: "one", 3: "One", 4: "one two"}
    for i in range(40):  # near copies that differ from each other in other places
        texts[10 + i] = " ".join(w if (i * 7 + j) % 41 else f"x{i}" for j, w in enumerate(base))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs, shingle_words=2).collect()}
    assert found == _brute_components(texts, 2, 80)


def test_near_duplicates_of_odd_rows(odd):
    rows = near_dedup.near_duplicate_groups(odd).collect()
    assert len(rows) == odd.count()
    assert {r["component_id"] for r in rows if r["doc_id"] in (10, 11)} == {10}


def test_repeated_passages_keep_their_first_copy(spark, odd):
    passage = [" ".join(f"p{i}q{j}" for j in range(20)) for i in range(3)]
    texts = ["\n".join(["first", *passage, "end"]), "\n".join(["other", passage[0]]), "\n".join(["start", *passage, "", "rest"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    out = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert out == {0: texts[0], 1: texts[1], 2: "start\nrest"}
    rows = line_dedup.remove_repeated_lines(odd).collect()
    assert sorted(str(r["text"]) for r in rows) == sorted(map(str, [*ODD, "same text"]))


def test_classifiers_on_their_held_out_fold(spark, sf001):
    for job, label, least in ((quality_model.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)):
        labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col(label).alias("label"))
        rows = job(spark, sf001).where("held_out").join(labels, "doc_id").collect()
        assert len(rows) > 50
        assert sum(r["predicted"] == r["label"] for r in rows) / len(rows) >= least


def test_quality_features_cover_whole_words():
    def features(text):
        return set(quality_model.shape_ngrams(text).tolist())

    # Made-up words with deliberate junk in the middle, and made-up encoded data.
    assert features("inter#~#national") != features("international")
    plain = "abcdefgh" * 40
    assert features(plain[:160] + "#~9Z{]0|" + plain[160:]) > features(plain)
    assert len(features("abcdefgh" + "Ab3dE6gH" + "a+b/c=d9" + "abcdefgh" * 5)) > 10


def test_disguised_words_are_restored(spark):
    # Made-up sentences; the disguised spellings below are deliberate.
    docs = spark.createDataFrame([("the quick idiot and the loser met a stupid crowd in the town",)] * 20, "text string")
    restorer = toxicity.Restorer(toxicity.letter_costs(toxicity.letter_counts(docs)))
    for seen in ("1d10t", "idiooot", "i.d.i.o.t", "l0ser", "$tupid", "stup1d!!", "i d i o t"):
        assert {restorer.restore(w) for w in restorer.words(seen)} & {"idiot", "loser", "stupid"}, seen


def test_spelled_out_abuse_is_found_among_other_letters(spark):
    # Made-up sentences; the spelled-out abuse is deliberate.
    texts = [f"{t} {i}" for i in range(20) for t in ("what a nice day you had", "you are a moron and i know it")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fitted = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    fitted.stems = {"moron$": 12.0}
    fitted.base = -6.0
    for seen in ("what a m o r o n", "i m o r o n", "u m o r o n", "y o u a r e a m o r o n", 'a "m 0 r o n."', "a.m.o.r.o.n"):
        assert fitted.score(seen) >= toxicity.REJECT_FROM, seen
    for seen in ("w h a t a n i c e d a y", "a m o r", "what a nice day"):
        assert fitted.score(seen) < toxicity.REJECT_FROM, seen


def test_abuse_beside_signs_tags_and_doubled_letters(spark):
    # Made-up sentences; the abuse and its disguises are deliberate.
    clean = "the town had a good meeting and you are free to read all letters of number {}"
    texts = [t.format(i) for i in range(60) for t in (clean, clean + " you idiot and loser")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fitted = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    fitted.stems = {"idiot": 12.0, "loser": 12.0}
    fitted.base = -6.0
    for seen in ("you,idiot", "idiot/loser", "you-idiot", "are <b>idiot</b> you", "iddiot", "1diott", "i-d-i-o-t", "free,1d10t"):
        assert fitted.score(seen) >= toxicity.REJECT_FROM, seen
    for seen in ("good,letters", "the/town", "<b>meeting</b>", "all-free"):
        assert fitted.score(seen) < toxicity.REJECT_FROM, seen


def test_near_copies_of_a_training_text_count_once():
    words = tuple(f"word{i}" for i in range(200))
    texts = [(words[:180] + (f"own{i}",), 1) for i in range(30)] + [(words, 0), (tuple(f"x{i}" for i in range(50)), 1), ((), 1)]
    kept = toxicity.without_near_copies(texts)
    assert len(kept) == 4 and kept[0] == texts[0] and kept[1:] == texts[30:]


def test_scores_of_odd_rows_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(14)], "doc_id long, quality int, toxic int")
    empty = odd.limit(0)
    for module, label in ((quality_model, "quality"), (toxicity, "toxic")):
        fitted = module.train(odd, labels, label)
        scores = [r["score"] for r in module.score_documents(odd, fitted).collect()]
        assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)
        assert module.score_documents(empty, module.train(empty, labels, label)).count() == 0
    assert exact_dedup.mark_exact_copies(empty).count() == 0
    assert sharding.assign_shards(empty, ["doc_id"], 3).count() == 0
    assert mixing.document_copies(empty.select("doc_id", "source", F.length("text").alias("size"))).count() == 0
    assert near_dedup.near_duplicate_groups(empty).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert quality_rules.judge_documents(empty).count() == 0


def test_pipeline_stages_keep_columns_and_clean_rows(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "pipeline-test")
        assert docs.columns == columns, name
        assert name == "mixing" or docs.count() > 0.7 * rows
    assert array("i", corpus_pipeline.encoded(spark, docs, sf001).first()["ids"])[-1] == 2
    assert os.environ["TOKENIZER_DIR"]
