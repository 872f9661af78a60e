"""Risk passed along the graph of subscribers and the numbers they call.

A subscriber's score is the chance of meeting it on a random walk that starts at
a known risky subscriber, follows calls in proportion to their number, and
returns to the start with a fixed probability at every step (personalised
PageRank).  It solves a linear system; Chebyshev's iteration needs about a third
of the steps of the plain one, and each step is two joins with the table of calls.

A number that one subscriber alone calls passes everything back to it, so only
numbers with several callers take part in the joins.  A number that nearly
everyone calls, and a subscriber who calls nearly every number, are spread over
parts of the other side's hash.

Joins are told to sort both sides: Spark would else copy the scores of all nodes through
the driver to every executor, twice in each step, for as long as they look small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.sources.sinks import stored

#: Probability of going on at each step of the walk.
DAMPING = 0.85
#: Links of a subscriber or number that are joined in one task, and parts in which its links are first counted.
PART_LINKS, COUNT_PARTS = 10_000, 32
#: The iteration ends when no score's equation is off by more than this share of the score.
TOLERANCE = 1e-4


def _with_share(links: DataFrame, node: str, other: str, share: str, part: str) -> DataFrame:
    """Adds to each link its ``share`` of the node's calls, and the ``part`` of the node's links, of ``part``s, that it is in."""
    counted = links.withColumn("_deal", F.pmod(F.xxhash64(other), F.lit(COUNT_PARTS)))
    whole = Window.partitionBy(node)  # a few counts for each node
    totals = counted.groupBy(node, "_deal").agg(F.sum("calls").alias("_n"), F.count(F.lit(1)).alias("_links")).select(
        node, "_deal", F.sum("_n").over(whole).alias("_total"),
        F.ceil(F.sum("_links").over(whole) / PART_LINKS).cast("int").alias(f"{part}s"))
    return (counted.join(totals.hint("merge"), [node, "_deal"]).withColumn(share, F.col("calls") / F.col("_total"))
            .withColumn(part, F.pmod(F.xxhash64(other), F.col(f"{part}s")).cast("int")).drop("_deal", "_total"))


def call_links(pairs: DataFrame) -> DataFrame:
    """The links (id, opp_num, calls) with the share of its calls that either end passes along them:
    ``to_number`` is the subscriber's share, ``to_id`` the number's."""
    return _with_share(_with_share(pairs, "id", "opp_num", "to_number", "id_part"), "opp_num", "id", "to_id", "number_part")


def _each_part(nodes: DataFrame, part: str) -> DataFrame:
    return nodes.withColumn(part, F.explode(F.sequence(F.lit(0), F.col(f"{part}s") - 1))).drop(f"{part}s")


def _two_steps(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """(id, arrived): what reaches each subscriber if every one passes ``move`` to its numbers, and these on."""
    sent = _each_part(nodes.where("move <> 0").select("id", "move", "id_parts"), "id_part")
    at_numbers = (links.join(sent.hint("merge"), ["id", "id_part"]).groupBy("opp_num", "number_parts")
                  .agg(F.sum(F.col("move") * F.col("to_number")).alias("held")))
    return (links.drop("number_parts").join(_each_part(at_numbers, "number_part").hint("merge"), ["opp_num", "number_part"])
            .groupBy("id").agg(F.sum(F.col("held") * F.col("to_id")).alias("arrived")))


def spread_risk(pairs: DataFrame, seeds: DataFrame, folder: str, damping: float = DAMPING,
                tolerance: float = TOLERANCE, most_steps: int = 200) -> DataFrame:
    """(id, score) for every subscriber of ``pairs`` (id, opp_num, calls); ``seeds`` has the ids where walks start.

    Tables of every step are written to new folders below ``folder``, so that a
    lost executor repeats one step at most.
    """
    links = stored(call_links(pairs), f"{folder}/links")
    alone = F.col("to_id") == 1
    shared = stored(links.where(~alone), f"{folder}/shared_links")
    both = damping**2
    nodes = links.groupBy("id", "id_parts").agg(F.sum(F.when(alone, F.col("to_number")).otherwise(0.0)).alias("own"))
    start = nodes.join(seeds.select("id", F.lit(1.0).alias("seed")).distinct().hint("merge"), "id", "left")
    count = start.agg(F.count("seed")).first()[0]
    # eigenvalues of the system lie between 1 - damping squared and 1
    middle, reach = 1 - both / 2, both / 2
    ratio = reach / middle
    rest = (1 - damping) * F.coalesce("seed", F.lit(0.0)) / max(count, 1)
    state = stored(start.select("id", "own", "id_parts", F.lit(0.0).alias("score"), rest.alias("rest"), (rest / middle).alias("move")), f"{folder}/step=0")
    for step in range(1, most_steps + 1 if count else 1):
        arrived = F.coalesce("arrived", F.lit(0.0)) + F.col("own") * F.col("move")
        new_rest = F.col("rest") - F.col("move") + both * arrived
        next_ratio = 1 / (2 * middle / reach - ratio)
        state = stored(state.join(_two_steps(shared, state).hint("merge"), "id", "left").select(
            "id", "own", "id_parts", (F.col("score") + F.col("move")).alias("score"), new_rest.alias("rest"),
            (next_ratio * ratio * F.col("move") + 2 * next_ratio / reach * new_rest).alias("move")), f"{folder}/step={step}")
        ratio = next_ratio
        if state.where(F.abs("rest") > tolerance * F.col("score")).isEmpty():
            break
    return state.select("id", "score")
