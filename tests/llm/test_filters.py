"""Quality rules, languages, personal data and contamination against plain Python versions."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import contamination, language, privacy, quality
from tests.llm.conftest import ODD_TEXTS, prose


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {p + k for p, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_plain_python(make_docs):
    texts = ODD_TEXTS + [prose(i, 120, 12) for i in range(5)] + ["a b c a b c a b", "x x x x x", prose(9, 30) * 4]
    got = rows_of(quality.text_measures(make_docs(texts), ["doc_id"]))
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text), repr(text)[:80]


def test_quality_cutoffs_follow_the_group(make_docs):
    plain = [prose(i, 200) for i in range(60)]
    marked = [prose(i, 200).replace(" ", " # ") for i in range(60, 63)]  # symbols are the exception here ...
    tables = [prose(i, 200).replace(" ", " | ") for i in range(63, 123)]  # ... and the rule there
    texts = plain + marked + tables + ODD_TEXTS
    sources = {i: "prose" if i < 63 else "tables" for i in range(len(texts))} | {124: None}
    got = rows_of(quality.judge_quality(make_docs(texts, langs={125: None}, sources=sources), half_weight=20))
    assert len(got) == len(texts)
    assert all(got[i].kept for i in range(60)) and all(got[i].kept for i in range(63, 123))
    assert not any(got[i].kept for i in (60, 61, 62)) and "symbol_share" in got[60].reasons
    assert all(got[i].base_failed and not got[i].kept for i in range(123, len(texts)))


def test_quality_cutoffs_move_smoothly_with_group_size(spark):
    # two groups of one language; only the number of rows in the first one changes
    def highest(size):
        rows = [("en", "a", 100, 500, 50, 0, 0, False)] * size + [("en", "b", 100, 500, 0, 0, 0, False)] * 1000
        table = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, "
                                            "n_dup_lines long, n_repeat_words long, base_failed boolean")
        return quality.group_cutoffs(table).where("source = 'a'").first().symbol_share_max
    found = [highest(n) for n in (20, 150, 199, 200, 201, 1000)]
    assert found == sorted(found) and found[4] - found[2] < 0.01 < found[-1] - found[0]


def test_quality_of_an_empty_table(make_docs):
    assert quality.judge_quality(make_docs(["a"]).where("false")).count() == 0


def test_languages_are_told_apart(make_docs):
    letters = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "äöüßéñ"}
    def word(lang, k):
        return "".join(letters[lang][(k * (j + 3) + j) % len(letters[lang])] for j in range(2 + k % 5))
    langs = {i: list(letters)[i % 3] for i in range(60)}
    texts = [" ".join(word(langs[i], i * 7 + k) for k in range(40)) for i in range(60)]
    docs = make_docs(texts + ODD_TEXTS, langs=langs | {i: None for i in range(60, 60 + len(ODD_TEXTS))})
    got = rows_of(language.identify_languages(docs, docs.where("doc_id < 30")))
    assert all(got[i].language.lang == langs[i] and 0.3 < got[i].language.score <= 1 for i in range(60))
    for i, text in enumerate(ODD_TEXTS):
        has_letter = any(c.isalpha() for c in text or "")
        assert (got[60 + i].language.lang == "und") == (not has_letter), repr(text)[:50]
    nothing = rows_of(language.identify_languages(docs, docs.where("false")))
    assert {r.language.lang for r in nothing.values()} == {"und"}


def test_a_profile_in_pieces_differs_only_at_the_cuts(monkeypatch):
    text = prose(3, 900)
    whole = language.profiles([text])
    monkeypatch.setattr(language, "CHUNK_CHARS", 1000)
    pieces = language.profiles([text])
    assert (whole * pieces).sum() / ((whole**2).sum() * (pieces**2).sum()) ** 0.5 > 0.999


def test_many_different_ngrams_need_little_memory():
    rng = random.Random(1)
    text = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(100_000))
    tracemalloc.start()
    found = language.profiles([text, "abc", None])
    assert tracemalloc.get_traced_memory()[1] < 200e6 and (np.abs(found).sum(axis=1) > 0).tolist() == [True, True, False]
    tracemalloc.stop()


#: Invented personal data.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
TEXTS = ["write to a.b@mail.example.com, or b@c", "x@y.z_q@r.st @a.b a@@b.cd", "10.0.0.1 and 300.1.1.1.5.6.7.8.9", "1.2.3.4.5.6.7.8 v1.2.3",
         "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "call +1 (555) 010-9999 or +12", "é 4111-1111-1111-1111@x.yz", "000.1.2.003"]


@pytest.mark.parametrize("text", TEXTS)
def test_base_spans_match_the_patterns(text):
    got = privacy.base_spans(text)
    assert [s[1:] for s in got if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
    assert [s[1:] for s in got if s[0] == "ip"] == [
        m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert sum(s[0] == "card" for s in got) == text.count("4111 1111 1111 1111") + text.count("4111-1111-1111-1111")
    assert sum(s[0] == "phone" for s in got) == text.count("010-9999")


def test_disclosing_words_are_found_and_redacted(make_docs):
    # "quirinal" is only ever near one invented address; "the" is everywhere
    near = [f"{prose(i, 6)} quirinal the a.b@mail.example.com {prose(i + 50, 6)}" for i in range(6)]
    others = [f"the {prose(i, 60)} the" for i in range(100, 130)]
    docs = make_docs([*near, "Quirinal alone", *others, *ODD_TEXTS])
    found = privacy.find_personal_data(docs)
    got = rows_of(found)
    assert len(got) == 7 + len(others) + len(ODD_TEXTS)
    assert [s.kind for s in got[0].base] == ["email"] and [s.kind for s in got[0].spans] == ["term", "email"]
    assert [(s.kind, s.start, s.end) for s in got[6].spans] == [("term", 0, 8)]
    assert not any(got[i].spans for i in range(7, len(got)))
    clean = rows_of(docs.join(found, "doc_id").select("doc_id", privacy.redact(F.col("text"), F.col("spans")).alias("clean")))
    assert "<EMAIL>" in clean[0].clean and "quirinal" not in clean[0].clean and clean[6].clean == "<NAME> alone"


def test_names_beside_values_that_occur_once_are_found(make_docs):
    # invented people: an address spells one name; the other stands once beside each of three values
    near = ["ask Marlowska, marlowska.7@mail.example.com", "for Tervonen: x.y@mail.example.com", "of Tervonen is +1 (555) 010-9999", "by Tervonen from 10.20.30.40"]
    texts = [f"{prose(i, 60)} {t} {prose(i + 50, 60)}" for i, t in enumerate(near)] + [prose(i, 2200) for i in range(100, 130)]
    got = rows_of(privacy.find_personal_data(make_docs(texts)))
    terms = [[texts[i][s.start : s.end] for s in got[i].spans if s.kind == "term"] for i in range(len(texts))]
    assert terms == [["Marlowska"]] + [["Tervonen"]] * 3 + [[]] * 30


def test_equal_rows_with_disclosing_words_stay_two(spark):
    # invented people, as above
    text = "by Tervonen from 10.20.30.40"
    rows = [(1, text), (1, text), (1, "Tervonen again"), (2, "for Tervonen: x.y@mail.example.com"), (3, "of Tervonen is +1 (555) 010-9999")]
    rows += [(10 + i, prose(i, 2200)) for i in range(30)]
    got = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 1").collect()
    assert sorted([(s.kind, s.start) for s in r.spans] for r in got) == [[("term", 0)], [("term", 3), ("ip", 17)], [("term", 3), ("ip", 17)]]


def plain_overlap(text, items, window=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = lower(text), set(), set()
    for i, item in items:
        item = lower(item)
        size = min(window, len(item))
        for at in range(len(item) - size + 1 if size else 0):
            for p in range(len(words) - size + 1):
                if words[p : p + size] == item[at : at + size]:
                    hit.update(range(p, p + size))
                    found.add(str(i))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [32 << 20, 200])
def test_contamination_matches_brute_force(spark, make_docs, block_bytes):
    items = [(i, prose(i, 25, 30)) for i in range(8)] + [(20, "One two"), (21, None), (22, ""), (23, "a a a a a a a a a a a a"), (7, prose(7, 25, 30))]
    texts = ODD_TEXTS + [prose(50, 40), prose(1, 25, 30).upper() + prose(2, 14, 30), "x " + prose(3, 12, 30) * 3, "a " * 30, prose(4, 9, 30), "say ONE, two!"]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = rows_of(contamination.find_contamination(make_docs(texts), bench, block_bytes=block_bytes))
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].n_hit, list(got[i].items)) == plain_overlap(text, items), repr(text)[:60]
    unnamed = make_docs(texts).where("doc_id >= 10").withColumn("doc_id", F.lit(None).cast("long"))
    hits = contamination.find_contamination(unnamed, bench, block_bytes=block_bytes).select("n_hit").collect()
    assert sorted(r.n_hit for r in hits) == sorted(got[i].n_hit for i in range(10, len(texts)))
    assert contamination.find_contamination(make_docs(texts), bench.where("false")).where("n_hit > 0").count() == 0
