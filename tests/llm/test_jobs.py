"""What the corpus jobs return, against plain Python versions over whole small tables; and the pipeline."""

import re
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import jobs
from tests.llm.conftest import ODD_TEXTS, prose
from tests.llm.test_filters import EMAIL, IP, plain_measures, rows_of
from tests.llm.test_structure import plain_removal


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()}


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_quality_job(spark, sf0001, texts):
    got = rows_of(jobs.quality_rules(spark, sf0001))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        r, want = got[i], plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r.kept and r.base_failed)


def test_mix_job(spark, sf0001, texts):
    got = jobs.source_mix(spark, sf0001).toPandas()
    assert sorted(got.doc_id) == sorted(texts)
    assert got.set_index("doc_id")["size"].to_dict() == {i: plain_measures(t)[0] for i, t in texts.items()}
    assert (got.taken <= 2 * got["size"]).all() and abs(got.taken.sum() - 1.5 * got["size"].sum()) <= 10


def test_language_job(spark, sf0001, texts):
    got = rows_of(jobs.document_languages(spark, sf0001))
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: crc32(str(i).encode()) % 5 == 0 for i in texts}
    judged = [i for i, r in got.items() if r.held_out and langs[i] and texts[i]]
    assert sum(got[i].lang_pred == langs[i] for i in judged) >= 0.9 * len(judged) > 10


def luhn(digits):
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain_spans(text):
    """Every kind's leftmost matches that pass, by start."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [("email", EMAIL, lambda s: True), ("ip", IP, lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", re.compile(r"[0-9]([ -]?[0-9])+"), lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 10 <= len(digits(s)) <= 15)]
    found = [(m.start(), k, name, m.end()) for k, (name, pattern, passes) in enumerate(kinds) for m in pattern.finditer(text or "") if passes(m[0])]
    return [f"{name}:{start}:{end}" for start, _, name, end in sorted(found)]


def test_personal_data_job(spark, sf0001, texts):
    got = rows_of(jobs.personal_data(spark, sf0001))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        want = plain_spans(text)
        assert got[i].base_sha256 == digest(",".join(want)) and set(want) <= set(got[i].spans.split(",")) | {""}
        assert [got[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s.startswith(k) for s in want) for k in ("email", "ip", "card", "phone")]


def test_shard_job(spark, sf0001, texts):
    got = rows_of(jobs.document_shards(spark, sf0001))
    assert {i: r.row_bytes for i, r in got.items()} == {i: len((t or "").encode()) for i, t in texts.items()}


def test_archive_job(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {}
    for i, body in pages.items():
        earlier = first[body] if len(body) >= 100 and first[body] != i else None
        want[i] = len(body), sha256(body).hexdigest(), "response" if earlier is None else "revisit", earlier
    assert {r[0]: tuple(r[1:]) for r in jobs.page_archives(spark, sf0001).collect()} == want


def test_contamination_job(spark, sf0001, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        words = split(r.text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(str(r.item_id))
    got = rows_of(jobs.benchmark_overlap(spark, sf0001))
    for i, text in texts.items():
        words, hit, items = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        assert tuple(got[i])[1:] == (len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))


def test_repeated_text_job(spark, sf0001, texts):
    got = rows_of(jobs.repeated_passages(spark, sf0001))
    for (i, text), kept in zip(texts.items(), plain_removal(texts.values())):
        size = len((text or "").encode())
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept_sha256) == (size, size - len(kept), sha256(kept).hexdigest())
        assert (got[i].n_spans > 0) == (got[i].n_removed > 0)


def test_pipeline_stages_take_odd_rows_and_clashing_columns(spark, sf0001, make_docs):
    texts = [prose(i, 120) for i in range(40)] + [prose(3, 120)] * 3 + ODD_TEXTS + ["A.", "Avec."]
    docs = make_docs(texts, langs={i: None for i in (5, 44)}, sources={7: None})
    docs = docs.unionByName(docs.where("doc_id < 2")).unionByName(docs.where("doc_id = 9").withColumn("text", F.lit(prose(77, 90))))
    for name in ("shard", "place", "copy", "block", "row_bytes", "found", "doc", "class_id", "bits"):
        docs = docs.withColumn(name, F.lit("x"))
    kept = corpus_pipeline.identified(spark, docs, sf0001)
    assert {"A.", "Avec."} <= {r.text for r in kept.collect()} and kept.columns == docs.columns
    single = corpus_pipeline.deduplicated(spark, docs, sf0001)
    ids = [r.doc_id for r in single.select("doc_id").collect()]
    assert ids.count(0) == ids.count(1) == 1 and ids.count(9) == 2 and not {40, 41, 42} & set(ids) and single.columns == docs.columns
    clean = corpus_pipeline.decontaminated(spark, docs, sf0001)
    assert clean.count() == docs.count() and clean.columns == docs.columns
    mixed = corpus_pipeline.mixed(spark, docs.where("doc_id > 9"), sf0001)
    assert mixed.columns == docs.columns and mixed.count() > 0
    sharded = corpus_pipeline.sharded(spark, docs, sf0001)
    assert sharded.count() == docs.count() and len(set(sharded.columns)) == len(sharded.columns)
    assert corpus_pipeline.STAGES[0][1](spark, docs.where("false"), sf0001).count() == 0


def test_mixed_documents_are_shuffled_within_shards(spark, sf0001, make_docs, monkeypatch):
    plan = corpus_pipeline.mixing.mix_sources
    monkeypatch.setattr(corpus_pipeline.mixing, "mix_sources", lambda docs, weights: plan(docs, weights, block_words=200, shard_words=3000))
    docs = make_docs([prose(i, 50) for i in range(200)])
    shards = {}
    for r in plan(docs, [5, 2, 1], block_words=200, shard_words=3000)[1].orderBy("shard", "place").collect():
        shards.setdefault((r.shard, r.place >> 60), []).append(r.doc_id)
    assert len(shards) > 2
    order = [r.doc_id for r in corpus_pipeline.mixed(spark, docs, sf0001).collect()]
    while order:  # one whole sixteenth of a shard after another
        shard = max((k for k, ids in shards.items() if order[: len(ids)] == ids), key=lambda k: len(shards[k]))
        order = order[len(shards.pop(shard)) :]
    assert not shards
