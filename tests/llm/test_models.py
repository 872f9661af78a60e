"""Byte pairs, filter audits and whitening against plain versions and the tokenizers library."""

import math
import os
import random
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import filter_audit, jobs, tokens, whitening
from tests.llm.conftest import ODD_TEXTS, prose
from tests.llm.test_filters import rows_of

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def random_text(rng):
    kind = rng.randrange(4)
    if kind == 0:
        return "".join(chr(rng.choice([rng.randrange(32, 0x250), rng.randrange(0x250, 0xD800), rng.randrange(0xE000, 0x20000)])) for _ in range(10))
    parts = [list("aeinrst"), ["aa", "ab", "!", "!!", "ha", "haha", "'s", "1", "é", "ΑΣ", "<|endoftext|>", " ", "\x1c"], list("zx́ ̣")]
    return "".join(rng.choice(parts[kind - 1]) for _ in range(rng.randrange(40)))


@needs_tokenizers
def test_tokens_match_the_tokenizers_library(make_docs):
    path = tokens.word_pairs_file()
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = ODD_TEXTS + [random_text(rng) for _ in range(3000)] + ["w" * 5000 + "x", "日本" * 2000, prose(1, 20_000)]
    ids = make_docs(texts).select("doc_id", tokens.encode_text(F.col("text"), path).alias("ids"))
    got = rows_of(ids.withColumn("back", tokens.decode_ids(F.col("ids"), path)))
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want, repr(text)[:80]
        assert got[i].back == library.decode(want, skip_special_tokens=False)


@needs_tokenizers
def test_token_job_returns_digests(spark, sf0001):
    library = Tokenizer.from_file(tokens.word_pairs_file())
    docs = rows_of(spark.read.parquet(f"{sf0001}/documents.parquet"))
    got = rows_of(jobs.document_tokens(spark, sf0001))
    assert got.keys() == docs.keys()
    for i, r in got.items():
        ids = library.encode(docs[i].text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def plain_failures(docs):
    """The letters of the filters that each (id, text, source) fails."""
    out = []
    for i, text, _ in docs:
        text = text or ""
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
        out.append("".join(letter for letter, fails in zip("ABCDE", [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            any(c in "#$%&*|" for c in text), i is not None and any(o is not None and o < i and (t or "") == text for o, t, _ in docs)]) if fails))
    return out


def plain_audit(docs, labels):
    """Every order applied to every document, filter by filter."""
    failures, out = plain_failures(docs), {}
    for part in {s or "" for _, _, s in docs}:
        rows = [(f, *labels.get(i, (None, None))) for f, (i, _, s) in zip(failures, docs) if (s or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shares[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(name in r[0] for r in rows) - len(gone), sum(r[0] == name for r in rows),
                                                   sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone), name]
        for key, values in out.items():
            if key[0] == part:
                values[-1] = shares[values[-1]]
    return out


def test_audit_matches_applying_every_order(spark, make_docs):
    rng = random.Random(2)
    texts = [prose(i % 40, 30 + i % 60, 20 + i % 300) for i in range(150)]
    texts = [t.upper() if rng.random() < 0.2 else t + "#" if rng.random() < 0.2 else t for t in texts] + ODD_TEXTS + ["", None]
    docs = make_docs(texts, sources={i: [None, "", "a", "b"][i % 4] for i in range(len(texts))})
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.failure_cells(docs, table)).collect()
    want = plain_audit([(r.doc_id, r.text, r.source) for r in docs.collect()], labels)
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == want and len(got) == 3 * 600
    assert filter_audit.audit_filters(filter_audit.failure_cells(docs.where("false"), table)).count() == 0


def test_audit_of_rows_that_share_an_id(spark):
    rows = [(1, "same", "a"), (1, "same", "a"), (2, "same", "a"), (None, "same", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    got = {(r.mask, r.documents, r.good) for r in filter_audit.failure_cells(docs, labels).collect()}
    assert got == {(1, 3, 2), (17, 1, 0)}


def test_components_match_a_dense_solver():
    rng = np.random.default_rng(0)
    for size in (1, 2, 7, 40):
        spread = rng.standard_normal((size, 2 * size + 3))
        for factors in (spread, spread * np.geomspace(1, 1e-4, size)[:, None], spread[:, : max(1, size // 3)], np.eye(size)):
            matrix = factors @ factors.T
            want = np.linalg.eigvalsh(matrix)[::-1]
            for shift in want.mean() * np.array([0.1, 1.01, 3.0]):
                assert whitening.eigenvalues_below(matrix, shift) == (want < shift).sum()
            values, vectors = whitening.leading_components(matrix, 4)
            assert len(values) == min(4, (want > 1e-12 * want.sum()).sum())
            assert np.allclose(values, want[: len(values)], rtol=0, atol=1e-13 * want[0])
            assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * want[0] * size
            assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_embeddings_match_a_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    rows = [(i, [float(v) for v in x], "x") for i, x in enumerate(vectors)]
    rows += [(400 + i, rows[0][1], "x") for i in range(50)]  # copies weigh nothing
    rows += [(500, None, "x"), (501, [None] * 6, "x"), (502, [math.nan] * 6, "x"), (503, [math.inf] * 6, "x"), (504, [], "x"), (505, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(4)
    got = whitening.whiten(table).toPandas()
    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(set(got.vec_id)) == [*range(300), *range(400, 450)] and len(got) == 350 * 4
    for k in range(1, 5):
        mine = got[(got.component == k) & (got.vec_id < 300)].sort_values("vec_id")
        want = (x - sums / n) @ turn[:, -k] / math.sqrt(values[-k])
        assert min(np.abs(mine.whitened - want).max(), np.abs(mine.whitened + want).max()) < 1e-9
        assert np.allclose(mine.explained, values[-k] / values.sum(), rtol=1e-9)
        assert mine.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist() and set(mine.n) == {n}
    assert 0 <= got.identity_error.iloc[0] < 1e-9
    for few in (table.where("false"), table.where("vec_id IN (0, 400)"), table.where("vec_id >= 500")):
        assert whitening.whiten(few).count() == 0
