"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding merges the pair of neighbours that comes first in a list of
merges until none is left.  The result can be found without merging anything: it
is the one division of a word into tokens in which no two neighbours would have
merged across their border.  So every prefix of a word has one possible last
token.  An automaton with suffix links names the tokens that end each prefix;
the one that is compatible with the last token of what stands before it is
stored; and the ids are read backwards from the end of the word.  A word of any
length takes time in proportion to it.

Texts are cut into words as the tokenizer's file says; each task keeps the ids of
words it has seen.  Ids are packed as little-endian unsigned 32-bit integers, the
form in which training jobs map them into memory.

Defined results for odd rows: a null or empty text, or one of white space only,
has no tokens; names of special tokens in a text become these tokens, as in the
``tokenizers`` library; repeated rows are encoded alike.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

#: Marks the last character of a word in a tokenizer's file.
WORD_END = "</w>"
#: Words whose ids a task remembers, their greatest length, and pairs of tokens whose compatibility it remembers.
KNOWN_WORDS, KNOWN_LENGTH, KNOWN_PAIRS = 1 << 19, 64, 1 << 20
#: Later than any merge.
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The character that stands for each byte in the file: itself if it is printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@lru_cache(maxsize=None)
def settled(char: str) -> bool:
    """Whether all recent versions of Unicode know a character and treat it alike."""
    kind = unicodedata.category(char)
    return unicodedata.ucd_3_2_0.category(char) != "Cn" or kind[0] in "SP"


class PairEncoder:
    """The encoder that a tokenizer's file describes: words in lower case, with marked ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["end_of_word_suffix"] != WORD_END or [n["type"] for n in spec["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} does not describe byte pairs of lower-case words with marked ends")
        ids = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: name for name, i in [*ids.items(), *special.items()]}
        self.special = {name: [i] for name, i in special.items()}
        self.special_names = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern)
        self.exact_split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.exact_lower = Tokenizer.from_file(path).normalizer
        self.merges: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: its merge's place in the list, and the two parts
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            pair = ids[left], ids[right]
            self.merges[pair] = rank
            self.made[ids[left + right]] = rank, *pair
        # a word is spelled with one character for each byte, the last one from a second alphabet
        letters = byte_letters()
        self.inner = {b: c for b, c in enumerate(letters)}
        self.last = {c: chr(ord(c) + 512) for c in letters}
        self.endings = ahocorasick.Automaton()
        for name, i in ids.items():
            if i in self.made and not self._compatible(*self.made[i][1:], self.made[i][0]):
                continue  # other merges come first, so no text has this token
            word = name.removesuffix(WORD_END)
            if word and word != name:
                word = word[:-1] + self.last[word[-1]]
            self.endings.add_word(word or name, (i, len(word or name)))
        self.endings.make_automaton()
        self.words: dict[str, tuple[int, ...]] = {}
        self.compatible = lru_cache(KNOWN_PAIRS)(self._compatible)

    def _edge(self, token: int, until: int, side: int):
        """The pieces that once were at one end of a token, each with the merge that took it up."""
        while True:
            yield token, until
            if token not in self.made:
                return
            until, token = self.made[token][0], self.made[token][side]

    def _compatible(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether nothing merges across the border of two neighbours before the merge ``until``."""
        starts = list(self._edge(right, until, 1))
        for a, a_until in self._edge(left, until, 2):
            for b, b_until in starts:
                rank = self.merges.get((a, b), NEVER)
                # of equal merges that overlap, the one further left comes first
                if rank < a_until and rank <= b_until and rank < NEVER:
                    return False
        return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of one word, from the last token of each of its prefixes."""
        spelled = [self.inner[b] for b in word.encode("utf-8", "replace")]
        spelled[-1] = self.last[spelled[-1]]
        last: list[tuple[int, int] | None] = [None] * (len(spelled) + 1)
        for end, (token, size) in self.endings.iter("".join(spelled)):
            end += 1
            start = end - size
            if last[end] is None and (start == 0 or last[start] and self.compatible(last[start][0], token)):
                last[end] = token, size
        out, at = [], len(spelled)
        while at:
            token, size = last[at]
            out.append(token)
            at -= size
        return tuple(reversed(out))

    def cut(self, text: str) -> list[str]:
        """The words of a text in lower case.

        The ``tokenizers`` library's own tables decide about characters that are new in some Unicode version.
        """
        if not all(map(settled, set(text))):
            return [word for word, _ in self.exact_split.pre_tokenize_str(self.exact_lower.normalize_str(text))]
        # each character by itself: a capital sigma has one small form wherever it stands
        return self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for part in self.special_names.split(text) if self.special_names else [text]:
            if part in self.special:
                out += self.special[part]
                continue
            for word in self.cut(part):
                found = self.words.get(word)
                if found is None:
                    if len(self.words) >= KNOWN_WORDS:
                        self.words.clear()
                    found = self.encode_word(word)
                    if len(word) <= KNOWN_LENGTH:
                        self.words[word] = found
                out += found
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names with spaces between them; the file names no other way to join them."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> PairEncoder:
    """The encoder of a file, built once in each Python process."""
    return PairEncoder(path)


def word_pairs_file() -> str:
    """The file of byte pairs of words in the folder of tokenizers that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_text(text: Column, path: str | None = None) -> Column:
    """The packed ids of a text column.  ``path`` must be readable on every machine."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        pairs = encoder(path or word_pairs_file())
        return pd.Series([np.array(pairs.encode(t or ""), "<u4").tobytes() for t in texts], dtype=object)
    return encode(text)


def decode_ids(ids: Column, path: str | None = None) -> Column:
    """The text of a column of packed ids."""
    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        pairs = encoder(path or word_pairs_file())
        return pd.Series([pairs.decode(np.frombuffer(p, "<u4")) for p in packed], dtype=object)
    return decode(ids)
