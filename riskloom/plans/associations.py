"""Risk by association: what subscribers share with known risky ones, through
the numbers they contact and the apps they use.

All jobs reduce their logs to distinct pairs first.  A subscriber or a number
may still hold a large share of the pairs, so joins use a part of the other
column's hash as a second key, which spreads such a key over several tasks.
"""

from __future__ import annotations

import uuid

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.plans.calls import LOAD_ROSTER_SQL, VALID_CALLS_SQL
from riskloom.plans.messages import VALID_SMS_SQL
from riskloom.session import shared_dir
from riskloom.sources.logs import LogTables, load_call_log, load_roster, load_sms_log
from riskloom.sources.sinks import stored

#: Tasks that one heavy subscriber or number is spread over.
PARTS = 32


def _part(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(PARTS)).cast("int")


def _every_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def _with_labels(pairs: DataFrame, roster: DataFrame, other: str) -> DataFrame:
    """Adds each subscriber's label to (id, ``other``) pairs.

    The labels, a row for each part, look small to the planner by the roster's size but are
    far too many to copy to every executor, so the join is told to sort both sides."""
    labels = _every_part(roster.where(F.col("label").isNotNull()).select("id", "label")).hint("merge")
    return pairs.withColumn("part", _part(other)).join(labels, ["id", "part"], "left").drop("part")


def shared_contact_risk(spark, data_dir):
    """Per subscriber: distinct numbers contacted by call or message, how many of
    them another subscriber contacts too, and how many a subscriber with label 1."""
    t = LogTables(spark, data_dir)
    roster = load_roster(t.subscribers())
    contacts = (load_call_log(t.voice()).select("id", "opp_num")
                .union(load_sms_log(t.sms()).select("id", "opp_num"))
                .union(roster.select("id", F.lit(None).cast("string")))
                .distinct())
    pairs = (_with_labels(contacts, roster, "opp_num")
             .select("id", "opp_num", F.coalesce(F.col("label") == 1, F.lit(False)).cast("int").alias("own"),
                     _part("id").alias("part")))
    # holders of a number: counted per part, then summed over its few parts
    number = Window.partitionBy("opp_num")
    holders = (pairs.where(F.col("opp_num").isNotNull()).groupBy("opp_num", "part")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("n_risky"))
               .select("opp_num", "part", F.sum("n").over(number).alias("holders"),
                       F.sum("n_risky").over(number).alias("risky_holders")))
    counted = (pairs.join(holders, ["opp_num", "part"], "left").groupBy("id")
               .agg(F.count("opp_num").alias("contacts"),
                    F.count_if(F.col("holders") > 1).alias("shared"),
                    F.count_if(F.col("risky_holders") > F.col("own")).alias("risky")))
    return counted.withColumn("risky_share", F.try_divide("risky", "contacts"))


def app_risk_lift(spark, data_dir, threshold: int = 200):
    """Per app with more than ``threshold`` usage rows: its users, those with a
    label and with label 1, and the risky share against that of the roster."""
    t = LogTables(spark, data_dir)
    roster = load_roster(t.subscribers())
    users = (t.wa().where((F.col("wa_type") == 1) & F.col("wa_name").isNotNull())
             .groupBy("wa_name", "id").agg(F.count(F.lit(1)).alias("n")))
    apps = (_with_labels(users, roster, "wa_name").groupBy("wa_name")
            .agg(F.sum("n").alias("n"), F.count("id").alias("users"),
                 F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("risky"))
            .where(F.col("n") > threshold))
    overall = roster.select(F.try_divide(F.count_if(F.col("label") == 1), F.count("label"))).scalar()
    share = F.try_divide("risky", "labelled")
    return apps.select("wa_name", "users", "labelled", "risky", share.alias("risky_share"),
                       F.try_divide(share, overall).alias("lift"))


def app_combinations(spark, data_dir, least_support: float = 0.2, out_dir: str | None = None):
    """Sets of two or more apps that at least ``least_support`` of the risky subscribers use together, and the
    risky share (``confidence``) of all labelled subscribers who use the whole set.

    Only apps that are common enough by themselves can be part of such a set, so the others are dropped before
    each subscriber's apps are gathered into a row.  These rows go below ``out_dir``, by default a new folder
    below the shared one."""
    t = LogTables(spark, data_dir)
    folder = out_dir or f"{shared_dir(spark)}/app_combinations/{uuid.uuid4().hex}"
    users = t.wa().where((F.col("wa_type") == 1) & F.col("wa_name").isNotNull()).select("id", "wa_name").distinct()
    users = stored(_with_labels(users, load_roster(t.subscribers()), "wa_name").where("label IN (0, 1)"), f"{folder}/users")
    everyone = users.where("label = 1").select(F.count_distinct("id")).scalar()
    common = (users.groupBy("wa_name").agg(F.count_if(F.col("label") == 1).alias("n"))
              .where(F.try_divide("n", F.lit(everyone)) >= least_support).select("wa_name", F.lit(True).alias("common")))
    baskets = stored(users.withColumn("part", _part("id")).join(_every_part(common), ["wa_name", "part"], "left")
                     .groupBy("id", "label").agg(F.sort_array(F.collect_list(F.when(F.col("common"), F.col("wa_name")))).alias("basket")),
                     f"{folder}/baskets")
    # the miner rounds its threshold up to whole subscribers: a hair less keeps sets that just reach it
    miner = FPGrowth(itemsCol="basket", minSupport=least_support * (1 - 1e-9))
    sets = (miner.fit(baskets.where("label = 1")).freqItemsets.where(F.size("items") > 1)
            .select(F.sort_array("items").alias("apps")).withColumn("app", F.col("apps")[0]))
    alike = (baskets.where(F.size("basket") > 1).groupBy("basket")
             .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1).alias("risky")))
    uses = alike.withColumn("part", _part("basket")).withColumn("app", F.explode("basket"))
    found = (uses.join(_every_part(sets), ["app", "part"]).where(F.size(F.array_except("apps", "basket")) == 0)
             .groupBy("apps").agg(F.sum("risky").alias("risky"), F.sum("labelled").alias("labelled")))
    return (found.select("apps", "risky", F.try_divide("risky", F.lit(everyone)).alias("support"), "labelled",
                         (F.col("risky") / F.col("labelled")).alias("confidence"))
            .where(F.col("support") >= least_support))


# --------------------------------------------------------------------------
# the same results as SQL (DuckDB dialect) over voice, sms, wa and subscribers
# --------------------------------------------------------------------------

SHARED_CONTACT_RISK_SQL = f"""
WITH r AS ({LOAD_ROSTER_SQL}),
logs AS (SELECT id, opp_num FROM ({VALID_CALLS_SQL}) UNION SELECT id, opp_num FROM ({VALID_SMS_SQL})),
c AS (SELECT * FROM logs WHERE opp_num IS NOT NULL),
ids AS (SELECT id FROM r UNION SELECT id FROM logs),
f AS (SELECT c.id,
        EXISTS (SELECT 1 FROM c o WHERE o.opp_num = c.opp_num AND o.id <> c.id) AS shared,
        EXISTS (SELECT 1 FROM c o JOIN r ON o.id = r.id
                WHERE o.opp_num = c.opp_num AND o.id <> c.id AND r.label = 1) AS risky
      FROM c)
SELECT ids.id, count(f.id) AS contacts, count(CASE WHEN f.shared THEN 1 END) AS shared,
  count(CASE WHEN f.risky THEN 1 END) AS risky,
  CASE WHEN count(f.id) > 0 THEN count(CASE WHEN f.risky THEN 1 END) / count(f.id) END AS risky_share
FROM ids LEFT JOIN f ON ids.id = f.id GROUP BY ids.id
"""


def app_risk_lift_sql(threshold: int) -> str:
    return f"""
WITH r AS ({LOAD_ROSTER_SQL}),
a AS (SELECT id, wa_name FROM wa WHERE wa_type = 1 AND wa_name IS NOT NULL),
p AS (SELECT wa_name FROM a GROUP BY wa_name HAVING count(*) > {threshold}),
u AS (SELECT p.wa_name, count(DISTINCT a.id) AS users,
        count(DISTINCT CASE WHEN r.label IS NOT NULL THEN a.id END) AS labelled,
        count(DISTINCT CASE WHEN r.label = 1 THEN a.id END) AS risky
      FROM p JOIN a ON p.wa_name = a.wa_name LEFT JOIN r ON a.id = r.id GROUP BY p.wa_name)
SELECT *, CASE WHEN labelled > 0 THEN risky / labelled END AS risky_share,
  CASE WHEN labelled > 0 THEN risky / labelled END
    / nullif((SELECT count_if(label = 1) / count(label) FROM r), 0) AS lift
FROM u
"""


APP_RISK_LIFT_SQL = app_risk_lift_sql(200)


def app_combinations_sql(least_support: float) -> str:
    return f"""
WITH RECURSIVE r AS ({LOAD_ROSTER_SQL}),
u AS (SELECT DISTINCT wa.id, wa_name, label FROM wa JOIN r ON wa.id = r.id WHERE wa_type = 1 AND wa_name IS NOT NULL AND label IN (0, 1)),
n AS (SELECT count(DISTINCT id) AS n FROM u WHERE label = 1),
a AS (SELECT wa_name, coalesce(list(id) FILTER (label = 1), []) AS bad, list(id) AS ids FROM u GROUP BY wa_name
      HAVING count_if(label = 1) / (SELECT n FROM n) >= {least_support}),
s AS (SELECT [wa_name] AS apps, bad, ids FROM a
      UNION ALL
      SELECT list_append(s.apps, a.wa_name), list_intersect(s.bad, a.bad), list_intersect(s.ids, a.ids) FROM s JOIN a ON a.wa_name > s.apps[-1]
      WHERE len(list_intersect(s.bad, a.bad)) / (SELECT n FROM n) >= {least_support})
SELECT apps, len(bad) AS risky, len(bad) / (SELECT n FROM n) AS support, len(ids) AS labelled, len(bad) / len(ids) AS confidence
FROM s WHERE len(apps) > 1
"""


APP_COMBINATIONS_SQL = app_combinations_sql(0.2)
