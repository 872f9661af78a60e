"""Quality rules whose cutoffs follow each language and source.

Fixed cutoffs fit one kind of text.  Here every (language, source) group gets
its own: mergeable KLL quantile sketches summarise each measure per group, and are
merged to their language and to the whole corpus.  The fewer documents a group
has, the more its quartiles lean on those of its language, and these on the
corpus; and a document fails if a measure lies far outside its group's middle
half.  Documents meet their cutoffs in a join.

Everything is column expressions: no Python runs on the executors.

Defined results for odd rows: a null or blank text has zero of everything and
fails the base rules; a null language or source is a group of its own; repeated
rows are each judged; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import staged

#: Characters that separate words: space and the ASCII controls 9 to 13.
SPACES = r" \x09-\x0D"
#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
#: Base rules: fewest words, and largest percentage of words in repeated windows.
MIN_WORDS, MAX_REPEAT_PCT = 50, 50
#: Measures judged against the group's own distribution, and the smallest
#: spread assumed for each, so that a uniform group does not reject on noise.
#: Shares are between 0 and 1; word length is in characters.
RATIOS = {"word_length": 0.5, "symbol_share": 0.01, "dup_line_share": 0.15, "repeat_share": 0.15}
#: Measures for which low values are suspicious too.
TWO_SIDED = ("word_length",)


def split_words(text: Column) -> Column:
    """The words of a text as an array; empty for null or blank text."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^[{SPACES}]+", "")
    return F.filter(F.split(trimmed, f"[{SPACES}]+"), lambda w: w != "")


def text_measures(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with the counts of words, characters, symbols, repeated lines and repeated phrases.

    ``n_repeat_words`` counts the words inside any three-word window found at
    least twice.  Windows are compared by a 64-bit hash: sorting (hash,
    position) puts equal windows side by side, so the work per text is
    n log n however repetitive it is.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    base = docs.select(
        *keys, split_words(F.col(text)).alias("_words"), lines.alias("_lines"),
        F.length(F.regexp_replace(body, f"[{SPACES}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
    counted = base.select(
        *keys, F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""sort_array(transform(
            if(size(_words) < 3, array(), sequence(0, size(_words) - 3)),
            i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) AS h, i AS p)))""").alias("_windows"))
    repeated = counted.withColumn("_at", F.expr("""sort_array(transform(
        filter(_windows, (w, i) -> w.h = get(_windows, i - 1).h OR w.h = get(_windows, i + 1).h),
        w -> w.p))"""))
    covered = F.expr("""aggregate(_at, struct(0L AS n, -3 AS last),
        (s, p) -> struct(s.n + least(3, p - s.last) AS n, p AS last), s -> s.n)""")
    return repeated.select(*keys, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           covered.alias("n_repeat_words"))


def _ratios() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {"word_length": F.col("word_chars") / n, "symbol_share": F.col("n_symbols") / chars,
            "dup_line_share": F.col("n_dup_lines") / n, "repeat_share": F.col("n_repeat_words") / n}


def group_cutoffs(measured: DataFrame, half_weight: int = 200, reach: float = 3.0) -> DataFrame:
    """One row per (lang, source): the lowest and highest accepted value of each measure.

    Cutoffs lie ``reach`` spreads outside the quartiles, where the spread is the
    distance between them.  Quartiles are blended: those of a group with
    ``half_weight`` documents that pass the base rules weigh as much as its
    language's, those of a larger group more; likewise for language and corpus.
    """
    good = measured.where(~F.col("base_failed"))
    groups = good.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(x).alias(k) for k, x in _ratios().items()])
    merged = [F.kll_merge_agg_double(k).alias(k) for k in RATIOS]
    langs = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    corpus = groups.agg(F.sum("n").alias("n"), *merged)
    g, l, c = groups.alias("g"), langs.alias("l"), corpus.alias("c")
    wide = g.join(l, F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(c))  # one row
    own, language = [1 / (1 + F.pow(half_weight / F.col(n), 2)) for n in ("g.n", "l.n")]
    out = []
    for k, least in RATIOS.items():
        def quartile(share: float) -> Column:
            g, l, c = [F.kll_sketch_get_quantile_double(F.col(f"{t}.{k}"), F.lit(share)) for t in "glc"]
            return own * g + (1 - own) * (language * l + (1 - language) * c)
        q = quartile(0.25), quartile(0.75)
        spread = F.greatest(q[1] - q[0], F.lit(least))
        low = q[0] - reach * spread if k in TWO_SIDED else F.lit(0.0)
        out += [low.alias(f"{k}_min"), (q[1] + reach * spread).alias(f"{k}_max")]
    return wide.select(F.col("g.lang").alias("lang"), F.col("g.source").alias("source"), *out)


def judge_quality(docs: DataFrame, half_weight: int = 200, reach: float = 3.0, salts: int = 16) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, lang, source, the counts of :func:`text_measures`,
    ``base_failed``, ``kept`` and ``reasons`` (the measures outside their
    cutoffs).  The measures are written once; the texts are read once.  Each
    group's cutoffs are repeated ``salts`` times in the join, so that one
    source with a third of all documents is spread over as many tasks.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))
    measured = staged(text_measures(docs, ["doc_id", "lang", "source"]).withColumn("base_failed", failed),
                      "quality_measures")
    cutoffs = group_cutoffs(measured, half_weight, reach).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    m = measured.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")).alias("m")
    joined = m.join(cutoffs.alias("t"), (F.col("m._salt") == F.col("t._salt"))
                    & F.col("m.lang").eqNullSafe(F.col("t.lang"))
                    & F.col("m.source").eqNullSafe(F.col("t.source")), "left")
    outside = F.array_compact(F.array(*[
        F.when((x < F.col(f"t.{k}_min")) | (x > F.col(f"t.{k}_max")), F.lit(k)) for k, x in _ratios().items()]))
    return joined.select("m.*", outside.alias("reasons")).select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.size("reasons") == 0)).alias("kept"), "reasons")
