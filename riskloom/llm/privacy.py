"""Personal data: base patterns, and terms that give protected values away.

Four kinds of values are protected: e-mail and IP addresses, payment cards and
phone numbers.  Words around them can reveal them too: the corpus tells how much.
For a protected value e and a word t near it, with N words in the corpus,

    share = PMI(e; t) / IC(e) = 1 - log(count(t) / joint(e, t)) / log(N / count(e))

is the part of the value's information content that the word discloses: 1 if t
occurs only next to e, about 0 if t is unrelated.  A rare word has a high share wherever
it stands by chance, so more is asked of it: that it keeps to protected values in
several different places, whichever values these are, or that an address spells
it, for which one place is enough.  Such words are spans of kind ``term`` in
every document; :func:`redact` replaces spans by their class or removes them.

Defined results for odd rows: a null text has no spans; repeated rows each get
theirs; a row without an id has base spans only; copies of a passage count as one
place; very long texts are read whole, in time proportional to their length.
"""

from __future__ import annotations

import re
from itertools import chain
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import staged

#: Kinds of protected values, in the order of spans with the same start.
KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word that may disclose something: at least three letters or digits.
TERM = re.compile(r"[^\W_]{3,}")
TERM_SQL = r"[\\p{L}\\p{N}]{3,}"
#: Characters looked at on either side of a value, and words taken from them.
REACH, NEAR = 160, 8
#: Characters on either side of a word that tell one place from another.
CONTEXT = 20

SPANS = "array<struct<kind: string, start: int, end: int>>"
FOUND = f"struct<spans: {SPANS}, value: array<string>, near: array<array<struct<term: string, place: bigint, spelled: boolean>>>, words: bigint>"


def _emails(text: str):
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def _addresses(text: str):
    for chain_of in DOTTED.finditer(text):
        parts, start = chain_of[0].split("."), chain_of.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each protected value, in code points, by start and then kind."""
    if not text:
        return []
    found = [("email", *s) for s in _emails(text)]
    found += [("ip", *s) for s in _addresses(text)]
    found += [("card", m.start(), m.end()) for m in DIGITS.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _surroundings(text: str, free: str, start: int, end: int) -> list[dict]:
    """Words near a value: each with its place and whether the value, an address, spells it.

    ``free`` is the text with all protected values blanked.
    """
    local, at, _ = text[start:end].lower().partition("@")
    names = set(TERM.findall(local)) if at else set()
    low = max(0, start - REACH)
    before = [(m[0], low + m.start()) for m in TERM.finditer(free[low:start])][-NEAR:]
    after = [(m[0], end + m.start()) for m in TERM.finditer(free[end : end + REACH])][:NEAR]
    found = {w.lower(): crc32(text[max(0, i - CONTEXT) : i + len(w) + CONTEXT].encode("utf-8", "replace")) for w, i in chain(before, after)}
    return [{"term": w, "place": place, "spelled": w in names} for w, place in found.items()]


def _blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, at = [], 0
    for _, start, end in spans:
        out += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan(texts: pd.Series) -> pd.DataFrame:
    out = []
    for text in texts:
        spans = base_spans(text)
        free = _blanked(text, spans) if spans else ""
        out.append(([{"kind": k, "start": s, "end": e} for k, s, e in spans],
                    [k + ":" + (_digits(text[s:e]) if k in ("card", "phone") else text[s:e].lower()) for k, s, e in spans],
                    [_surroundings(text, free, s, e) for _, s, e in spans], len(text.split()) if text else 0))
    return pd.DataFrame(out, columns=["spans", "value", "near", "words"])


def _term_spans(texts: pd.Series, terms: pd.Series) -> pd.Series:
    out = []
    for text, wanted in zip(texts, terms):
        wanted = set(wanted)
        out.append([{"kind": "term", "start": m.start(), "end": m.end()}
                    for m in TERM.finditer(text) if m[0].lower() in wanted])
    return pd.Series(out)


def disclosing_terms(scanned: DataFrame, docs: DataFrame, threshold: float, support: int) -> DataFrame:
    """(doc_id, terms): for each document, its words that disclose some protected value.

    ``scanned`` has the spans of all documents.  Words near protected values in
    at least ``support`` different places, or spelled by an address, are
    candidates.  A word with ``n_term`` occurrences reaches the threshold for a value if

        n_term <= joint * (N / count(value)) ** (1 - threshold),

    so the largest right side among its values decides.
    """
    values = scanned.where(F.size("found.spans") > 0).select(F.explode(F.arrays_zip(
        F.col("found.value").alias("value"), F.col("found.near").alias("near"))).alias("v")).select("v.*")
    seen = values.groupBy("value").agg(F.count("*").alias("n_value"))
    near = values.select("value", F.explode("near").alias("w")).select("value", "w.*")
    candidates = near.groupBy("term").agg(F.approx_count_distinct("place").alias("n_places"), F.max("spelled").alias("spelled")) \
        .where((F.col("n_places") >= support) | F.col("spelled")).select("term")
    total = scanned.agg(F.sum("found.words").alias("n_all"))  # one row
    most = F.col("n_joint") * F.pow(F.greatest(F.col("n_all") / F.col("n_value"), F.lit(2.0)), F.lit(1 - threshold))
    limits = staged(near.groupBy("value", "term").agg(F.count("*").alias("n_joint")).join(seen, "value").join(F.broadcast(total))
              .groupBy("term").agg(F.max(most).alias("most")).join(candidates, "term"), "disclosure_limits")
    words = docs.where("text IS NOT NULL").select("doc_id", F.expr(f"regexp_extract_all(lower(text), '{TERM_SQL}', 0)").alias("words"))
    counts = words.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    risky = staged(counts.join(limits, "term").where("n_term <= most").select("term"), "disclosing_terms")
    return words.select("doc_id", F.explode(F.array_distinct("words")).alias("term")).join(risky, "term", "left_semi") \
        .groupBy("doc_id").agg(F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """One row per document (doc_id, text): ``base`` and ``spans``, arrays of (kind, start, end).

    ``base`` has the protected values, ``spans`` also the disclosing terms
    outside of them; both by start and then kind.  Positions count code points.
    """
    docs = docs.select("doc_id", "text")
    copy = F.xxhash64("text").alias("copy")  # tells rows that share an id apart, unless they are equal
    scanned = staged(docs.select("doc_id", copy, F.pandas_udf(_scan, FOUND)("text").alias("found")), "personal_data")
    terms = disclosing_terms(scanned, docs, threshold, support)
    added = docs.where("text IS NOT NULL").join(terms, "doc_id").select(
        "doc_id", copy, F.pandas_udf(_term_spans, SPANS)("text", "terms").alias("added")).dropDuplicates(["doc_id", "copy"])
    free = F.filter(F.coalesce("added", F.array().cast(SPANS)),
                    lambda t: ~F.exists("found.spans", lambda s: (s.start < t.end) & (t.start < s.end)))
    return scanned.join(added, ["doc_id", "copy"], "left").select(
        "doc_id", F.col("found.spans").alias("base"), free.alias("_free")).select(
        "doc_id", "base", F.array_sort(F.concat("base", "_free"), lambda a, b: a.start - b.start).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _clean(text: str | None, found: list[dict]) -> str | None:
    if text is None:
        return None
    out, at = [], 0
    for s in found:
        if s["start"] < at:
            continue
        word = text[s["start"] : s["end"]]
        name = s["kind"].upper() if s["kind"] != "term" else "NUMBER" if word.isdigit() else "NAME" if word.istitle() else ""
        out += [text[at : s["start"]], f"<{name}>" if name else ""]
        at = s["end"]
    return "".join([*out, text[at:]])


def _redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([_clean(t, s) for t, s in zip(texts, spans)], dtype=object)


def redact(text: Column, spans: Column) -> Column:
    """The text with protected values replaced by their kind in angle brackets.

    Disclosing terms are generalised to ``<NUMBER>`` or ``<NAME>`` where their
    form shows one, and removed otherwise.
    """
    return F.pandas_udf(_redacted, "string")(text, spans)
