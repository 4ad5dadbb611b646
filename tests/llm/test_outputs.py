"""Token files, phrases and vector codes against plain computations on small built rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripcraft.llm import collocations, token_files, vector_codes

SCHEMA = "doc_id long, text string, lang string, ids string, part string, n long"


def prose(seed: int, n: int) -> str:
    """Invented text with marks, runs of blanks and characters beyond ASCII, made up for these tests."""
    draw = random.Random(seed)
    words = ["the", "of", "Old", "river", "don't", "x1", "3.14", "naïve", "日本語", "a b", "red fox jumps", "red fox", "   ", "!!"]
    return "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", ", ", "\n", ".\t", "  "]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(1, 300), prose(2, 5000), None, "", " ", "  a  ", "<|endoftext|> b", prose(1, 300), "one"]
    rows = [(9 - i, t, None if i % 4 == 3 else "en" if i % 2 else "fr", "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "en", "x", "y", 1)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    definition = (Path(os.environ["TOKENIZER_DIR"]) / token_files.DEFAULT_TOKENIZER).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    token_files.write_tokens(docs, definition, f"{tmp_path}/all")
    rows = token_files.read_tokens(spark, f"{tmp_path}/all").orderBy("start").collect()
    want = Counter((r.doc_id, tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])) for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == want
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    sums = token_files.with_checksums(token_files.read_tokens(spark, f"{tmp_path}/all")).collect()
    assert {(r.start, r.ids_crc32) for r in sums} == {(r.start, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in rows}
    token_files.write_tokens(empty, definition, f"{tmp_path}/none")
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_token_files_are_indexed_and_encoded_for_selective_reads(spark, tmp_path):
    definition = (Path(os.environ["TOKENIZER_DIR"]) / token_files.DEFAULT_TOKENIZER).read_text(encoding="utf-8")
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words "), F.col("id").cast("string")).alias("text"))
    token_files.write_tokens(rows, definition, f"{tmp_path}/t")
    file = next(Path(f"{tmp_path}/t/tokens").glob("*.parquet"))
    columns = {c.path_in_schema: c for c in (pq.ParquetFile(file).metadata.row_group(0).column(i) for i in range(5))}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "DELTA_BINARY_PACKED" in columns["before"].encodings
    assert columns["ids.list.element"].has_dictionary_page and all(c.has_column_index and c.has_offset_index for c in columns.values())
    plan = token_files.read_tokens(spark, f"{tmp_path}/t").where("doc_id between 10 and 20").select("start", "n_tokens")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(doc_id,10)" in text and "ids" not in text.split("ReadSchema")[1]
    assert plan.count() == 11


def brute_phrases(rows, least, top):
    total, times = Counter(), defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                times[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, f in times.items():
        found = []
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        for p in candidates:
            if any(len(q) > len(p) and 100 * f[q] >= 50 * f[p] and p in (q[:2], q[1:]) for q in candidates):
                continue
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize(("least", "top"), [(10, 2000), (2, 15)])
def test_phrases_match_counting_all(docs, empty, least, top):
    want = sorted(brute_phrases([(r.text, r.lang) for r in docs.collect()], least, top))
    assert len(want) > 20
    assert sorted(map(tuple, collocations.collocations(docs, least, top).collect())) == want
    assert collocations.collocations(empty).count() == 0


def plain_codes(rows, rounds):
    x = np.array([[int(np.floor(1024 * c)) for c in v] for _, v, _ in rows]).reshape(len(rows), 4, -1)
    books = [x[:256, p].copy() for p in range(4)]
    near = lambda p: ((x[:, p, None] - books[p]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p in range(4):
            entry = near(p).argmin(axis=1)
            for e in set(entry.tolist()):
                books[p][e] = x[entry == e, p].sum(axis=0) // (entry == e).sum()
    last = [near(p) for p in range(4)]
    codes = ["".join(f"{part[i].argmin():02x}" for part in last) for i in range(len(rows))]
    return books, codes, sum(part.min(axis=1) for part in last)


@pytest.mark.parametrize("scale", [1.0, 20_000.0])
def test_vector_codes_match_plain_rounds(spark, scale):
    draw = np.random.default_rng(5)
    x = (draw.normal(size=(900, 8)) * scale).astype(np.float32)
    x[300:600] = x[0]  # one vector with many copies
    rows = [(i, v.tolist(), None if i % 3 else i % 2) for i, v in enumerate(x)]
    odd = [None, [None, *[1.0] * 7], [float("nan")] * 8, [float("inf")] * 8]
    table = spark.createDataFrame([*rows, *((2000 + i, v, 1) for i, v in enumerate(odd))], "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("x"))
    whole = vector_codes.whole_vectors(table)
    books = vector_codes.learn_codebooks(whole)
    want, codes, errors = plain_codes(rows, vector_codes.ROUNDS)
    assert np.array_equal(books, np.array(want))
    found = vector_codes.encode(whole, books)
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors.tolist(), strict=True))}
    back = {r.vec_id: r.decoded for r in vector_codes.decode(found, books).collect()}
    apart = {i: ((np.floor(1024 * x[i].astype(float)) - 1024 * np.array(back[i])) ** 2).sum() for i in back}
    assert all(apart[i] == pytest.approx(errors[i]) for i in back)


def test_vectors_without_rows_or_of_unlike_length(spark):
    schema = "vec_id long, embedding array<float>, label int"
    none = vector_codes.whole_vectors(spark.createDataFrame([], schema))
    assert vector_codes.encode(none, vector_codes.learn_codebooks(none)).count() == 0
    some = vector_codes.whole_vectors(spark.createDataFrame([(1, [], 0), (2, [1.0] * 5, 0), (2, [1.0] * 5, 0)], schema))
    assert sorted(len(r.x) for r in some.collect()) == [8, 8, 8]
    assert {r.error for r in vector_codes.encode(some, vector_codes.learn_codebooks(some)).collect()} == {0}


def test_words_encode_as_whole_texts_do():
    """Random runs of blanks, marks, digits and letters, made up for this test."""
    from tokenizers import Tokenizer

    definition = (Path(os.environ["TOKENIZER_DIR"]) / token_files.DEFAULT_TOKENIZER).read_text(encoding="utf-8")
    draw = random.Random(4)
    signs = [*"aB9 ..''\n\t\r-é 　 \x1c\x85😀日", "  ", "'s", "'re", "<|endoftext|>", "the"]
    encoder, tokenizer = token_files.Encoder(definition), Tokenizer.from_str(definition)
    for size in range(200):
        texts = ["".join(draw.choice(signs[: 8 + size // 8]) for _ in range(draw.randint(0, 30))) for _ in range(20)]
        bounds, ids = encoder.encode(pa.array(texts))
        want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == want
