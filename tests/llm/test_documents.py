"""Document operators on small built rows: nulls, empty and long texts, copies, repeated rows, extra columns."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripcraft.llm import fingerprints, mixing, ngram_join, personal_data, pieces, quality, repeated_passages, sentencepiece, token_counts, toxicity

SCHEMA = "doc_id long, text string, source string, label string, count long, size string"


def words(seed: int, n: int) -> str:
    """Invented words, made up for these tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeilmnorst") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 300)
    changed = base.replace(base.split()[150], "changed", 1)
    texts = [base, base, changed, changed + " tail", words(2, 120), None, "", " \t\n", "one", "One", words(3, 4000), words(4, 90) + " " + base[:700], "é▁ \0 😀  x"]
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, base, "s0", "x", 1, "y")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def linked_groups(texts: dict) -> tuple[dict, dict]:
    """Word shingles of each text, and the smallest id it reaches by links, from comparing all pairs."""

    def shingles(s):
        w = (s or "").translate({i: i + 32 for i in range(65, 91)}).split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    of, before = {i: i for i in sets}, None
    while of != before:
        before = dict(of)
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return sets, of


def test_near_duplicates_match_pairwise_comparison(docs, empty):
    found = {r.doc_id: r for r in ngram_join.near_duplicates(docs).collect()}
    sets, of = linked_groups({r.doc_id: r.text for r in docs.where("doc_id is not null").collect()})
    assert {i: found[i].component_id for i in sets} == of
    assert {i: found[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
    assert found[None].component_id is None
    kept = [r.doc_id for r in ngram_join.one_per_group(docs).collect()]
    assert Counter(kept) == Counter([i for i in of if of[i] == i] + [None])
    assert ngram_join.near_duplicates(empty).count() == ngram_join.one_per_group(empty).count() == 0


def test_large_near_copy_group_is_one_component(spark):
    """More texts than a block holds, each with its own edit."""
    base = words(5, 200).split()
    rows = [(i, " ".join([*base[: i + 20], f"edit{i}", *base[i + 21 :]])) for i in range(150)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_crowded_groups_match_pairwise_comparison(spark, monkeypatch):
    """Families of near copies, a chain of texts that drift apart and strangers, all tied together by shared phrases."""
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 4)
    draw, first, second, long = random.Random(3), words(11, 120).split(), words(12, 120).split(), words(13, 400).split()
    edited = lambda base, i: " ".join([*base[: i * 4 % 110], f"edit{i}", *base[i * 4 % 110 + 1 :]])
    texts = [edited(first, i) for i in range(25)] + [edited(second, i) for i in range(15)]
    texts += [" ".join(long[i * 8 : i * 8 + 120]) for i in range(30)]
    texts += [" ".join([*first[i : i + 8], *second[i : i + 8], *long[i * 9 : i * 9 + 8], words(100 + i, 60)]) for i in range(20)]
    draw.shuffle(texts)
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    _, of = linked_groups(dict(enumerate(texts)))
    assert 3 < len(set(of.values())) < len(texts) - 40
    assert {r.doc_id: r.component_id for r in found} == of


def test_long_near_copies_link_beside_sets_that_link_to_nothing(monkeypatch):
    monkeypatch.setattr(ngram_join, "COLUMNS", 64)
    spans = [(0, 2000), (100, 2100), (1900, 3900), (3800, 5800)]
    linked = ngram_join.linked_pairs([np.arange(a, b, dtype=np.uint64) for a, b in spans])
    assert np.argwhere(linked).tolist() == [[0, 1], [1, 0]]


def test_repeated_passages_match_counting_every_string(docs, empty):
    found = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    n = repeated_passages.LENGTH
    times = Counter(t[i : i + n] for _, t in texts for i in range(len(t) - n + 1))
    for doc_id, t in texts:
        gone = {k for i in range(len(t) - n + 1) if times[t[i : i + n]] > 1 for k in range(i, i + n)}
        assert found[doc_id].n_removed == len(gone)
        assert found[doc_id].kept_sha256 == hashlib.sha256(bytes(b for k, b in enumerate(t) if k not in gone)).hexdigest()
    assert repeated_passages.without_repeats(empty).count() == 0


def test_text_left_by_repeated_passages_has_no_torn_characters(spark):
    """The passage starts with a byte that ends a different character in each text."""
    passage = words(9, 100)
    texts = [(0, f"one \u00e9{passage} x"), (1, f"two \u0169{passage} y"), (2, "caf\u00e9"), (3, None)]
    found = repeated_passages.without_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {0: ("one x", len(passage) + 2), 1: ("two y", len(passage) + 2), 2: ("caf\u00e9", 0), 3: ("", 0)}


def test_passages_of_fifty_words_are_counted_though_too_short_to_remove(spark):
    """Pairs of texts share 50 words at different places; others share 15 words, or repeat a passage of their own."""
    texts = {}
    for i in range(30):
        passage = words(1000 + i, 50)
        texts[2 * i], texts[2 * i + 1] = f"{words(2000 + i, 3 * i)} {passage} {words(3000 + i, 40)}", f"{words(4000 + i, 20)}\n{passage.upper()}"
    short, own = words(5000, 15), words(5001, 55)
    texts |= {100: f"{words(5002, 60)} {short} {words(5003, 60)}", 101: f"{short} {words(5004, 60)}", 102: f"{own} {own}", 103: words(5005, 49), 104: words(5005, 49), 105: None}
    found = {r.doc_id: r for r in repeated_passages.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)).collect()}
    assert {i for i, r in found.items() if r.n_shared} == set(range(60))
    assert not any(r.n_removed for r in found.values())


def test_crowded_anchor_is_counted_by_hash_with_the_same_result(docs, monkeypatch):
    want = sorted(map(str, repeated_passages.without_repeats(docs).collect()))
    monkeypatch.setattr(repeated_passages, "TASK_STRETCHES", 1)
    assert sorted(map(str, repeated_passages.without_repeats(docs).collect())) == want


def test_part_of_a_repeated_slice_is_found_at_a_crowded_anchor(spark, monkeypatch):
    """Two texts share a passage of 600 bytes; a third has only the beginning, the end or the middle of it."""
    monkeypatch.setattr(repeated_passages, "TASK_STRETCHES", 1)
    texts = []
    for k in range(0, 60, 4):
        passage = words(100 + k, 200)[:600]
        part = (passage[:415], passage[-415:], passage[90:505])[k // 4 % 3]
        texts += [f"{words(101 + k + i, 40)}{i}{p}{i}{words(201 + k + i, 40)}" for i, p in enumerate((passage, passage, part))]
    found = {r.doc_id: r.n_removed for r in repeated_passages.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: 415 if i % 3 == 2 else 600 for i in range(len(texts))}


def test_encoding_is_exact_and_best_scoring(docs, empty):
    from tokenizers import models

    known = pieces.read_pieces(pieces.model_path())
    rows = sentencepiece.tokenized(docs, known).collect()
    assert len(rows) == 15 and all(r.exact for r in rows)
    assert next(r for r in rows if r.doc_id == 5).ids is None and next(r for r in rows if r.doc_id == 6).ids == []
    unigram = models.Unigram([(p, float(s)) for p, s in zip(known.text, known.scores, strict=True)], None, False)
    text_of = dict(zip(known.ids.tolist(), known.text, strict=True))
    some = words(6, 200).split()
    for word, ids in zip(some, sentencepiece.Encoder(known).encode(some).to_pylist(), strict=True):
        assert [text_of[i] for i in ids] == [t.value for t in unigram.tokenize(pieces.SPACE + word)]
    assert sentencepiece.tokenized(empty, known).count() == 0
    spark = docs.sparkSession
    encoded = docs.withColumn("ids", sentencepiece.encode("text", known, spark)).withColumn("back", sentencepiece.decode("ids", known, spark))
    assert encoded.where("not back <=> text").count() == 0


def test_token_counts_match_greedy_search(docs):
    known = pieces.read_pieces(pieces.model_path()).text
    vocabulary, longest = set(known), max(map(len, known))

    def greedy(word):
        n, word = 0, pieces.SPACE + word
        while word:
            size = next((k for k in range(longest, 0, -1) if word[:k] in vocabulary and k <= len(word)), 0)
            n += 1 if size else len(word[0].encode())
            word = word[size or 1 :]
        return n

    for r in docs.select("doc_id", "text").join(token_counts.token_counts(docs, known), "doc_id").collect():
        assert r.n_tokens == sum(map(greedy, (r.text or "").split()))


def test_fingerprints_estimate_merge_and_pack(docs):
    rows = docs.where("doc_id in (0, 1, 2, 4, 6)").dropDuplicates(["doc_id"]).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f"))
    f = {r.doc_id: r.f for r in rows.collect()}
    assert f[0] == f[1] == sorted(f[0]) and len(f[0]) == 256 and f[6] == []
    pair = rows.alias("a").join(rows.alias("b")).select(F.col("a.doc_id").alias("of"), F.col("b.doc_id").alias("to"), fingerprints.resemblance(F.col("a.f"), F.col("b.f")).alias("r"), fingerprints.containment(F.col("a.f"), F.col("b.f")).alias("c"))
    got = {(r.of, r.to): r for r in pair.collect()}
    assert got[0, 1].r == 1 and got[0, 4].r == 0 and got[6, 6].r == 1 and 0.9 < got[0, 2].r < 1 and got[0, 1].c == 1
    whole = fingerprints.merged(rows.where("doc_id in (0, 4)").withColumn("k", F.lit(1)), "k", "f").first().f
    assert whole == sorted({*f[0], *f[4]})[:256]


def test_personal_data_by_form_and_by_context(spark, empty):
    """Addresses and numbers are made up for the test."""
    rows = [(i, f"{words(i, 5)} phone: +1 (017) 555-{1000 + i} end") for i in range(20)]
    rows += [(50, "my phone: 017 555 4321"), (51, "room 017 555 4321"), (52, None), (53, "mail a.b@host.example.org, 10.0.0.256 10.0.0.7"), (54, "4111 1111 1111 1111 and 4111 1111 1111 1112")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert found[50].spans == "phone:10:22" and found[50].n_phone == 0 and found[51].spans == found[52].spans == ""
    assert found[53].spans == "email:5:25,ip:38:46" and found[54].spans == "card:0:19"
    assert found[52].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert masked[50] == "my phone: <phone>" and masked[52] is None and masked[51] == rows[21][1]
    assert personal_data.personal_data(empty).count() == 0


def test_personal_data_is_counted_by_kind(spark):
    """Addresses and numbers are made up for the test."""
    mails, ips, card, phone = "a.b@host.example.org c@host.example.org", "10.0.0.7, 10.0.0.8, 10.0.0.9", "4111 1111 1111 1111", "+1 (017) 555-1234"
    docs = spark.createDataFrame([(0, f"{mails}; {ips}"), (1, f"{phone}; {card}"), (2, phone), (3, None)], "doc_id long, text string")
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data.personal_data(docs).collect()}
    assert counts == {0: (2, 3, 0, 0), 1: (0, 0, 1, 1), 2: (0, 0, 0, 1), 3: (0, 0, 0, 0)}


def test_mixture_reaches_targets(spark, docs, empty):
    sources = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), ("c", 1000, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.fill_targets(sources, 2100.0).collect()}
    assert targets == {"a": 300.0, "b": 1200.0, "c": 600.0}
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.pmod("id", F.lit(3))).alias("source"), F.expr("repeat('w ', 1 + id % 40)").alias("text"))
    rows = mixing.mixture(many).groupBy("source").agg(F.sum(F.col("size") * F.col("passes")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken / r.target - 1) < 0.01 for r in rows)
    assert mixing.mixture(docs).where("passes > 3 or passes is null").count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(empty).count() == 0


def test_every_document_of_a_partly_taken_source_is_taken_at_some_time(spark):
    rows = spark.range(300).select(F.col("id").cast("string").alias("row"), (F.col("id") + 1).alias("size"), F.lit("s").alias("source"))
    total = 300 * 301 // 2
    sources = spark.createDataFrame([("s", total, 300, 0.3 * total)], "source string, source_size long, n_docs long, target double")
    times = Counter()
    for seed in range(40):
        taken = [int(r.row) for r in mixing.mix(rows, sources, seed=seed).where("passes > 0").collect()]
        assert abs(sum(taken) + len(taken) - 0.3 * total) < 0.02 * total
        times.update(taken)
    assert len(times) == 300 and max(times.values()) < 30


def test_zeros_before_an_address_do_not_matter():
    """Numbers are made up for the test."""
    zeros = "0" * 5000
    assert personal_data.fixed_forms(f"{zeros}.1.1.1 {zeros}300.1.1.1") == [(0, 1, 5006)]


def test_classifiers_on_held_out_rows_and_odd_tables(spark, docs, empty, data_root):
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
        scored = module.classify(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), labels)
        held = scored.join(labels, "doc_id").where("pmod(crc32(cast(doc_id as string)), 5) = 0")
        assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.9
        none = spark.createDataFrame([], labels.schema)
        assert module.classify(docs, none).where("score between 0 and 1").count() == 15
        assert module.classify(empty, none).count() == 0


def test_lexicon_keeps_every_telling_word_held_or_joined(spark, monkeypatch):
    """Words and labels are made up for the test."""
    telling = ["".join(w) for w in itertools.islice(itertools.product("abdeimno", repeat=5), 6000)]
    training = spark.createDataFrame([(" ".join(telling), 1)] * 8 + [("plain words", 0)] * 8, "text string, label int")
    texts = [*(" ".join(telling[i::6]) for i in range(6)), "plain words", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(training)
    held = dict(toxicity.with_features(docs, lexicon).collect())
    assert [round(np.expm1(held[i][0])) for i in range(8)] == [1000] * 6 + [0, 0]
    monkeypatch.setattr(toxicity, "HELD_TERMS", 0)
    assert dict(toxicity.with_features(docs, lexicon).collect()) == held


def test_statistics_are_finite_for_odd_texts():
    x = quality.statistics(pa.array([None, "", " ", "a", "!!!", "\n" * 50]))
    assert (abs(x) < 1e6).all()
