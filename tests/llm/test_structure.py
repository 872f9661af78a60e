"""Mixing, sharding, archives, tool calls, near-duplicates and repeated passages."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import archives, mixing, near_duplicates, repeated_text, sharding, tool_calls
from riskloom.llm.staging import new_folder
from tests.llm.conftest import ODD_TEXTS, prose


def test_targets_are_filled_by_weight():
    assert mixing.fill_targets({0: 100, 1: 100, 2: 100}, {0: 5, 1: 2, 2: 1}, 450, 2) == {0: 200.0, 1: pytest.approx(500 / 3), 2: pytest.approx(250 / 3)}
    assert mixing.fill_targets({0: 10, 1: 0}, {0: 1, 1: 5}, 15, 2) == {0: 15.0, 1: 0.0}


def test_quotas_are_split_exactly():
    split = mixing.split_quotas([1000, 10, 0, 333], 7, 1)
    assert split.sum(axis=0).tolist() == [1000, 10, 0, 333]
    assert split.sum(axis=1).max() - split.sum(axis=1).min() <= 3


def test_mix_meets_its_targets_and_reruns_agree(make_docs):
    texts = [prose(i, 20 + i % 60) for i in range(300)] + ODD_TEXTS
    docs = make_docs(texts, sources={i: "big" if i % 3 else f"s{i % 4}" for i in range(300)} | {301: None})
    def mix():
        sized, drawn = mixing.mix_sources(docs, [5, 2, 1], block_words=500, shard_words=3000)
        return sized.toPandas(), drawn.toPandas().sort_values(["doc_id", "copy"], ignore_index=True)
    sized, drawn = mix()
    assert len(sized) == len(texts) and drawn.equals(mix()[1])
    both = sized.merge(docs.select("doc_id", "source").toPandas(), on="doc_id").merge(
        drawn.groupby("doc_id", as_index=False)["taken"].sum(), how="left").fillna({"taken": 0})
    assert (both.taken <= 2 * both["size"]).all()
    for _, source in both.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 1
    assert drawn.shard.nunique() > 2
    assert mixing.mix_sources(docs.where("false"), [1])[1].count() == 0


def test_shards_fit_and_split_no_more_than_needed(make_docs):
    texts = [prose(i, 50) for i in range(400)] + ODD_TEXTS
    docs = make_docs(texts)
    got = sharding.assign_shards(docs, ["doc_id"], F.octet_length("text"), 6000).toPandas()
    assert len(got) == len(texts)
    size = got.groupby("shard")["row_bytes"].sum().to_dict()
    assert max(size.values()) <= 6000
    for name in size:  # bits are a prefix code, and a bucket with its sibling would not fit
        assert not any(o != name and o.startswith(name) for o in size)
        assert sum(n for o, n in size.items() if o.startswith(name[:-1])) > 6000
    whole = sharding.assign_shards(docs, ["doc_id"], F.octet_length("text"), 1 << 30).select("shard").distinct().collect()
    assert [r.shard for r in whole] == [""]
    assert sharding.assign_shards(docs.where("false"), ["doc_id"], F.octet_length("text"), 10).count() == 0


def test_equal_keys_and_large_rows_are_sharded(spark):
    rows = spark.createDataFrame([(1, "x" * 40)] * 50 + [(2, "y" * 900), (3, None)], "doc_id long, text string")
    got = sharding.assign_shards(rows, ["doc_id"], F.octet_length("text"), 200).toPandas()
    size = got.groupby("shard")["row_bytes"].agg(["sum", "count"])
    assert len(got) == 52 and size[size["count"] > 1]["sum"].max() <= 200


def test_rows_of_one_key_fill_parts_within_the_limit(spark):
    rng = random.Random(3)
    for sizes in ([80, 180], [200, 1, 99, 100, 101], [rng.randrange(1, 201) for _ in range(60)]):
        rows = spark.createDataFrame([(1, n) for n in sizes], "doc_id long, size long")
        got = sharding.assign_shards(rows, ["doc_id"], F.col("size"), 200).groupBy("shard").agg(F.sum("row_bytes").alias("n")).collect()
        assert sum(r.n for r in got) == sum(sizes) and max(r.n for r in got) <= 200


def test_archives_round_trip(spark):
    pages = [(i, f"http://a.example/{i}?q=é\r\nX: y", f"<p>{prose(i % 40, 60)}</p>") for i in range(120)]
    pages += [(200, None, None), (201, "u", ""), (202, "u", "short"), (203, "u", "short")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = new_folder(spark, "archives")
    archives.write_archives(df, path, archives.train_dictionary(df), per_file=20)
    got = {r.page_id: r for r in archives.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        first = i % 40 if i < 120 else i
        assert got[i].payload_bytes == len((html or "").encode()) and got[i].payload_digest == got[first].payload_digest
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert got[i].payload == (None if first != i else (html or "").encode())


def test_damaged_archives_are_refused():
    record = archives.record_bytes(1, "u", b"payload", "0" * 64, None, "1970-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        archives.parse_record(record)
    with pytest.raises(ValueError, match="length"):
        archives.parse_record(record[:-1])


def test_tool_calls_are_linked_ordered_and_validated(spark):
    # invented chat turns
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer", "minimum": 0}}, "additionalProperties": False}}
    calls = [("c2", "add", '{"a": {"$call": "c1"}}'), ("c1", "add", '{ "a" : 1 }'), ("c3", "add", '{"a": -1, "b": 2}'), ("c4", "nope", None)]
    loop = [("x", "add", '{"a": {"$call": "y"}}'), ("y", "add", '{"a": {"$call": "x"}}')]
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "assistant", None, calls, None), (1, 2, "tool", "3", None, "c1"), (1, 3, "tool", "4", None, "c1"),
            (1, 4, "tool", "?", None, "lost"), (2, 1, "assistant", "", loop, None), (2, 2, "assistant", "", [], None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(df, schemas).collect()}
    assert set(got) == {"c1", "c2", "c3", "c4", "lost", "x", "y"}
    assert got["c1"].place < got["c2"].place and got["c1"].valid and got["c2"].valid
    assert (got["c1"].status, got["c1"].result_turn) == ("linked", 2) and got["lost"].status == "no call" and got["c2"].status == "no result"
    assert got["c1"].record == '{"arguments":{"a":1},"id":"c1","name":"add","result":"3"}'
    assert got["c3"].errors == ["$.a: out of range", "$.b: unknown"] and not got["c4"].valid and got["x"].errors == ["cites itself"]
    assert json.loads(got["c4"].record)["arguments"] is None


def test_any_arguments_are_read_or_refused(spark):
    # invented chat turns with deliberately odd JSON
    schemas = {"add": {"type": ["object", "null"], "properties": {"a": {"type": "integer"}}}}
    texts = {"inf": '{"a": 1e999}', "nan": "NaN", "half": '{"a": "\\ud800"}', "deep": "[" * 3000 + "]" * 3000, "mid": '{"b":' * 980 + "1" + "}" * 980,
             "none": "null", "good": '{"a": 1}', "p": '{"a": {"$call": "q"}}', "q": '{"a": {"$call": "p"}}', "r": '{"a": {"$call": "p"}}'}
    df = spark.createDataFrame([(1, 0, "assistant", None, [(k, "add", v) for k, v in texts.items()], None)],
                               "conv_id long, turn long, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(df, schemas).collect()}
    assert {k for k, r in got.items() if r.errors == ["arguments are not JSON"]} >= {"inf", "nan", "half", "deep"}
    assert got["none"].valid and got["good"].valid and json.loads(got["good"].record)["arguments"] == {"a": 1}
    assert got["p"].errors == got["q"].errors == ["cites itself"] and got["r"].valid and got["r"].place > max(got["p"].place, got["q"].place)


def test_every_result_without_a_call_stays(spark):
    # invented chat turns
    rows = [(1, 1, "assistant", None, [("c1", "add", "{}")], None), (1, 2, "tool", "3", None, "c1")]
    rows += [(1, 3 + i, "tool", f"stray {i}", None, name) for i, name in enumerate([None, None, "lost", "lost"])]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string")
    got = sorted((r.result_turn, r.status, json.loads(r.record)["result"]) for r in tool_calls.link_tool_calls(df, {"add": {}}).collect())
    assert got == [(2, "linked", "3")] + [(3 + i, "no call", f"stray {i}") for i in range(4)]


def changed(text, every, seed):
    words = text.split()
    rng = random.Random(seed)
    for at in range(rng.randrange(every), len(words), every):
        words[at] = f"new{seed}x{at}"
    return " ".join(words)


def test_signatures_estimate_similarity():
    a = prose(1, 500)
    b = changed(a, 50, 2)
    owner, codes = near_duplicates.elements([a, b])
    x, y = set(codes[owner == 0].tolist()), set(codes[owner == 1].tolist())
    found = near_duplicates.signatures(owner, codes, 2, 2000)
    assert abs((found[0] == found[1]).mean() - len(x & y) / len(x | y)) < 0.05


def test_near_duplicates_are_classed_and_others_left_alone(make_docs):
    passage = prose(999, 60)  # in many documents that are otherwise different
    bases = [prose(i, 200) for i in range(5)]
    texts = bases + [changed(bases[i % 5], 100, i) for i in range(40)] + [bases[0]] * 30
    texts += [passage + prose(5000 + i, 60) for i in range(60)] + ODD_TEXTS + ["one two", None]
    got = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(make_docs(texts)).collect()}
    assert len(got) == len(texts)
    assert all(got[i] == i for i in range(5)) and all(got[5 + i] == i % 5 for i in range(40)) and all(got[i] == 0 for i in range(45, 75))
    assert all(got[i] == i for i in range(75, 135 + len(ODD_TEXTS)))
    assert got[len(texts) - 2] == texts.index("one two") and got[len(texts) - 1] == len(texts) - 1
    assert near_duplicates.group_near_duplicates(make_docs(["a"]).where("false")).count() == 0


def components(pairs):
    """The smallest member of each node's component, by plain merging."""
    label = {}
    for a, b in pairs:
        x, y = label.get(a, a), label.get(b, b)
        label |= {n: min(x, y) for n in [a, b, *(n for n, v in label.items() if v in (x, y))]}
    return label


def test_thinned_links_have_the_same_components(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(20, 300), rng.randrange(20)) for _ in range(500)] + [(500 + i, 400 + i % 3) for i in range(50)]
    thin = [tuple(r) for r in near_duplicates.thinned(spark.createDataFrame(pairs, "doc long, hub long")).collect()]
    assert components(thin) == components(pairs) and len(thin) < len(set(pairs)) * 0.8


def test_near_duplicates_match_all_pairs(make_docs):
    # copies with 1 to 12 changed words in 200, so that similarities lie on both sides of the threshold
    texts = [prose(i % 12, 200) if i < 12 else changed(prose(i % 12, 200), 200 // (1 + i % 7), i) for i in range(260)]
    owner, codes = near_duplicates.elements(texts)
    sets = [set(codes[owner == i].tolist()) for i in range(len(texts))]
    alike = [(a, b) for a in range(len(texts)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want = components(alike)
    got = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(make_docs(texts)).collect()}
    assert len(alike) > 400 and all(want.get(i, i) == want.get(c, c) for i, c in got.items())  # nothing else is united
    assert sum(got[a] == got[b] for a, b in alike) >= 0.99 * len(alike)


def plain_removal(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            part = data[at : at + length]
            gone[at : at + length] |= part in seen
            seen.add(part)
        out.append(bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_repeated_passages_match_brute_force(make_docs, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    passage = prose(7, 40)
    texts = ODD_TEXTS + [prose(i, 80) for i in range(10)] + [prose(i, 9) + passage + prose(i + 30, 9) for i in range(20, 35)]
    texts += ["ab" * 400, "é" * 300, prose(3, 80), passage * 3, prose(3, 80)[5:300], "z" * 150]
    got = {r.doc_id: r for r in repeated_text.remove_repeats(make_docs(texts)).collect()}
    want = plain_removal(texts)
    for i, text in enumerate(texts):
        assert bytes(got[i].kept) == want[i], (i, repr(text)[:60])
        assert got[i].n_bytes - sum(r.end - r.start for r in got[i].removed) == len(want[i])
    assert repeated_text.remove_repeats(make_docs(texts).where("false")).count() == 0


def test_different_surroundings_of_a_frequent_line_are_kept(make_docs):
    # 32 bits of the surroundings' hashes are equal in each pair of neighbours
    numbers = [56907, 67435, 118163, 123733, 111195, 160223]
    texts = [f"{i:033d} a frequent line, number 00000457 {i:033d}"[:100] for i in numbers]
    got = {r.doc_id: r for r in repeated_text.remove_repeats(make_docs(texts)).collect()}
    assert [bytes(got[i].kept).decode() for i in range(len(texts))] == texts


def test_long_texts_are_read_in_pieces(make_docs):
    text = prose(5, 3000)
    original = repeated_text.CHUNK_BYTES
    repeated_text.CHUNK_BYTES = 1000
    try:
        import pandas as pd
        rows = pd.concat(repeated_text._anchor_rows(iter([pd.DataFrame({"doc_id": [1], "text": [text]})])))
    finally:
        repeated_text.CHUNK_BYTES = original
    covered = np.concatenate([np.arange(s, s + c) for s, c in zip(rows["start"], rows["count"])])
    assert sorted(covered) == list(range(len(text.encode()) - 99))
