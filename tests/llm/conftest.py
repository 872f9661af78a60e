"""Small document tables, built by the tests, with odd rows among them."""

import os
import random
import sys

import pytest

# Python workers import the package too, wherever the tests were started from.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_ROOT, os.environ.get("PYTHONPATH")]))
if _ROOT not in sys.path:
    sys.path.insert(0, _ROOT)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, taken string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented words in sentences and lines."""
    rng = random.Random(seed)
    out = ["".join(rng.choice("abdeilmnorstu") for _ in range(2 + k % 7)) for k in (rng.randrange(vocabulary) for _ in range(words))]
    return "".join(w + (".\n" if i % 17 == 16 else " ") for i, w in enumerate(out))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts; ids count from 0, and two extra columns bear names that operators use."""
    def make(texts, langs=None, sources=None):
        rows = [(i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, f"s{i % 3}"), "x", "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)
    return make


#: Null, empty and blank texts, short ones, symbols, other scripts, and a long word.
ODD_TEXTS = [None, "", " \n\t ", "a", "one two", "### $$$ %%%", "naïve café 日本語 \U0001f600 x", "z" * 3000, "\n\nline\nline\nline\n"]
