"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vector of an n-gram binds
its letters' vectors, each permuted by its place in the n-gram, by multiplying
them; a text's profile bundles (adds) the vectors of all its n-grams, and so
does a language's prototype over its training texts.  A text gets the language
whose prototype has the largest cosine with its profile.

Defined results for odd rows: a null text, or one without a letter, is ``und``
with score 0; very long texts are read whole, piece by piece; repeated rows get
the same result; without any training text every row is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the vectors, letters in an n-gram, and characters and n-gram vectors handled at once.
DIMENSIONS, NGRAM, CHUNK_CHARS, CHUNK_GRAMS = 1024, 3, 1 << 20, 8192
#: What a text without letters is called.
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether Unicode counts it as a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=4096)
def _letter_vector(code: int) -> np.ndarray:
    """The fixed random vector of a letter; code 0 stands for the gap between words."""
    return np.random.default_rng([code, 20_011]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text number and packed letters of every n-gram, with each run of other characters as one gap."""
    joined = "\n".join(["", *texts, ""]).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    # lower-casing may change lengths, so texts are told apart by the lengths it leaves
    ends = np.cumsum([1 + len(t.lower()) for t in texts])
    letter = _letters()[codes]
    codes[~letter] = 0
    keep = letter | np.concatenate([[True], letter[:-1]])
    owner = np.searchsorted(ends, np.flatnonzero(keep), side="left")
    codes = codes[keep]
    packed = np.zeros(max(0, len(codes) - NGRAM + 1), np.int64)
    inside = np.ones(len(packed), bool)
    for i in range(NGRAM):
        part = codes[i : i + len(packed)]
        packed = packed << 21 | part
        if 0 < i < NGRAM - 1:
            inside &= part > 0  # a gap only at either end
    middle = owner[1 : 1 + len(packed)]
    return middle[inside], packed[inside]


def _bound(packed: np.ndarray) -> np.ndarray:
    """One row for each n-gram: its letters' vectors, permuted by place and multiplied."""
    out = np.ones((len(packed), DIMENSIONS), np.int8)
    for place in range(NGRAM):
        codes, where = np.unique(packed >> (21 * place) & 0x1FFFFF, return_inverse=True)
        out *= np.stack([np.roll(_letter_vector(int(c)), place) for c in codes])[where]
    return out


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Row numbers and texts in groups of about CHUNK_CHARS; a longer text comes in several pieces.

    Pieces of one text overlap so that no n-gram is lost, and end at a cut
    that lower-casing cannot move.
    """
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), CHUNK_CHARS):
            part = text[max(0, at - NGRAM + 1) : at + CHUNK_CHARS]
            rows.append(i)
            parts.append(part)
            size += len(part)
            if size >= CHUNK_CHARS:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def profiles(texts: list[str | None]) -> np.ndarray:
    """The bundled n-gram vectors of each text; zeros where it has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for rows, parts in _pieces(texts):
        owner, packed = _ngrams(parts)
        if not len(packed):
            continue
        grams, packed = np.unique(packed, return_inverse=True)
        pairs, counts = np.unique(owner * len(grams) + packed, return_counts=True)
        owner, packed = np.divmod(pairs, len(grams))
        for at in range(0, len(grams), CHUNK_GRAMS):
            vectors = _bound(grams[at : at + CHUNK_GRAMS]).astype(np.float32)
            here = np.flatnonzero((packed >= at) & (packed < at + CHUNK_GRAMS))
            for mine in np.split(here, np.flatnonzero(np.diff(owner[here])) + 1):  # one text each
                out[rows[owner[mine[0]]]] += counts[mine].astype(np.float32) @ vectors[packed[mine] - at]
    return out


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language: the bundle of all its texts' n-grams.

    Only rows with a language count.  Tasks bundle their own rows, Spark adds
    the bundles, and the driver receives ``DIMENSIONS`` numbers per language.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("lang", sort=False)["text"]:
                for _, parts in _pieces(texts.tolist()):
                    packed, counts = np.unique(_ngrams(parts)[1], return_counts=True)
                    for at in range(0, len(packed), CHUNK_GRAMS):
                        part = slice(at, at + CHUNK_GRAMS)
                        sums[name] = sums.get(name, 0) + counts[part].astype(np.float64) @ _bound(packed[part])
        for name, v in sums.items():
            yield pd.DataFrame({"lang": [name], "bundle": [v.astype(np.int64)]})

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    added = (rows.mapInPandas(bundle, "lang string, bundle array<long>")
             .select("lang", F.posexplode("bundle").alias("at", "v"))
             .groupBy("lang", "at").agg(F.sum("v").alias("v"))
             .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "v"))).alias("v"))
             .select("lang", "v.v").collect())
    return {r.lang: np.array(r.v, np.float64) for r in sorted(added, key=lambda r: r.lang)}


def predict_language(prototypes: dict[str, np.ndarray], text: Column) -> Column:
    """A struct (lang, score) for a text column: the nearest prototype and its cosine, at least 0."""
    names = [n for n, v in prototypes.items() if np.any(v)]
    matrix = np.array([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names], np.float32).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = profiles(texts.tolist())
        norms = np.linalg.norm(found, axis=1)
        has_letter = np.array([any(map(str.isalpha, t)) if isinstance(t, str) else False for t in texts], bool)
        if not names:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        cosines = found @ matrix.T / np.maximum(norms, 1e-9)[:, None]
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
        return pd.DataFrame({"lang": np.where(has_letter, np.array(names, object)[best], UNKNOWN),
                             "score": np.where(has_letter, score, 0.0)})

    return nearest(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with one more column, named ``name``: a struct (lang, score), learned from ``labelled``."""
    return docs.withColumn(name, predict_language(learn_prototypes(labelled), F.col(text)))
