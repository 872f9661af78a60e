"""From raw logs to merged feature tables and the training matrix.

The call, message and usage tables are each one aggregate over their log,
already hash-partitioned by ``id``; the merge is two full outer joins on
``id`` and the matrix a left join of the labelled roster onto it.  Long
outputs (one row per subscriber and feature) are produced with ``inline``,
a narrow generator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.ml.metrics import score_counts
from riskloom.operators.calls import CALL_FEATURE_COLUMNS, call_feature_table
from riskloom.operators.messages import SMS_FEATURE_COLUMNS, sms_feature_table
from riskloom.operators.ranges import call_range_features
from riskloom.operators.usage import (USAGE_FEATURE_NAMES, popular_apps, to_long,
                                      usage_feature_table)
from riskloom.plans.ingest import ingest_call_log, ingest_sms_log
from riskloom.session import shared_dir
from riskloom.sources.logs import (LogTables, load_call_log, load_roster,
                                   load_sms_log, load_usage_log)
from riskloom.sources.sinks import stored, write_csv

MERGED_FEATURES = CALL_FEATURE_COLUMNS + SMS_FEATURE_COLUMNS + USAGE_FEATURE_NAMES


class FeatureTables:
    """The three per-log feature tables of one folder of logs.

    They are aggregated from the logs whenever they are asked for, until
    :meth:`store` writes them; from then on the written tables are read."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        t = LogTables(spark, data_dir, fmt)
        self.tables = t
        self.roster = load_roster(t.subscribers())
        self.calls = load_call_log(t.voice())
        self.messages = load_sms_log(t.sms())
        self.usage = load_usage_log(t.wa())
        self._written: dict[str, DataFrame] = {}

    def call_table(self) -> DataFrame:
        return self._written["call"] if "call" in self._written else call_feature_table(self.calls, self.roster)

    def sms_table(self) -> DataFrame:
        return self._written["sms"] if "sms" in self._written else sms_feature_table(self.messages, self.roster)

    def usage_table(self) -> DataFrame:
        return self._written["usage"] if "usage" in self._written else usage_feature_table(self.usage)

    def store(self, out_dir: str) -> FeatureTables:
        """Writes the three tables below ``out_dir``, each aggregated once."""
        tables = {"call": self.call_table(), "sms": self.sms_table(), "usage": self.usage_table()}
        self._written = {name: stored(table, f"{out_dir}/per_subscriber/{name}")
                         for name, table in tables.items()}
        return self

    def reuse(self, out_dir: str) -> FeatureTables:
        """Reads the tables that an earlier :meth:`store` wrote below ``out_dir``."""
        read = self.tables.spark.read
        self._written = {name: read.parquet(f"{out_dir}/per_subscriber/{name}")
                         for name in ("call", "sms", "usage")}
        return self

    def merged(self) -> DataFrame:
        """All 130 features per id present in any table, nulls kept."""
        return (self.call_table().join(self.sms_table(), "id", "full")
                .join(self.usage_table(), "id", "full")
                .select("id", *MERGED_FEATURES))

    def labelled_matrix(self) -> DataFrame:
        """Wide training matrix: labelled roster ids, missing features 0,
        then ``lable`` (0.0/1.0)."""
        return self._roster_rows(F.col("label").isNotNull(), with_label=True)

    def unlabelled_rows(self) -> DataFrame:
        """Wide scoring rows for roster ids without a label."""
        return self._roster_rows(F.col("label").isNull(), with_label=False)

    def roster_matrix(self) -> DataFrame:
        """Rows of all roster ids, with ``lable`` null where it is not known."""
        return self._roster_rows(F.lit(True), with_label=True)

    def _roster_rows(self, cond, with_label: bool) -> DataFrame:
        ids = self.roster.where(cond)
        joined = ids.join(self.merged(), "id", "left")
        cols = [f"coalesce(CAST({c} AS DOUBLE), 0.0D) AS {c}" for c in MERGED_FEATURES]
        if with_label:
            cols.append("CAST(label AS DOUBLE) AS lable")
        return joined.selectExpr("id", *cols)


def merge_feature_tables(spark, data_dir):
    """(id, feature, position, value) for all 130 features of every id."""
    return to_long(FeatureTables(spark, data_dir).merged(), MERGED_FEATURES)


def subscriber_feature_matrix(spark, data_dir):
    """Labelled training matrix as (id, feature, position, value, lable)."""
    wide = FeatureTables(spark, data_dir).labelled_matrix()
    return to_long(wide, MERGED_FEATURES, extra=["lable"]).select(
        "id", "feature", "position", "value", "lable")


def unlabelled_feature_rows(spark, data_dir):
    """Zero-filled feature rows of roster ids without a label."""
    return to_long(FeatureTables(spark, data_dir).unlabelled_rows(), MERGED_FEATURES)


def scoring_set_drift(spark, data_dir):
    """Largest gap in distribution between labelled and unlabelled subscribers, for each of the 130 features.

    A model learns from the one group and scores the other; a feature that looks
    different there makes its scores doubtful."""
    # written once, since the rows are read for the bounds, the counts and the means
    wide = stored(FeatureTables(spark, data_dir).roster_matrix(), f"{shared_dir(spark)}/drift/{uuid.uuid4().hex}")
    rows = to_long(wide, MERGED_FEATURES, extra=["lable"]).withColumn("known", F.col("lable").isNotNull().cast("int"))
    # ten digits: sums of the same numbers in another order may differ in the last ones
    size = F.pow(F.lit(10.0), 9 - F.floor(F.log10(F.abs("value"))))
    rows = rows.withColumn("rounded", F.when(F.col("value") == 0, 0.0).otherwise(F.rint(F.col("value") * size) / size))
    counts = score_counts(rows, "rounded", "known", ["feature"])
    apart = F.abs((F.col("pos_below") + F.col("pos")) / F.col("P") - (F.col("neg_below") + F.col("neg")) / F.col("N"))
    gaps = counts.groupBy("feature").agg(F.max(F.when((F.col("P") > 0) & (F.col("N") > 0), apart)).alias("drift"))
    means = rows.groupBy("feature", "position").agg(F.avg(F.when(F.col("known") == 1, F.col("value"))).alias("labelled_mean"),
                                                    F.avg(F.when(F.col("known") == 0, F.col("value"))).alias("unlabelled_mean"))
    return means.join(gaps, "feature").select("feature", "position", "labelled_mean", "unlabelled_mean", "drift")


def _publish(ft: FeatureTables, out: str) -> dict[str, tuple[DataFrame, str]]:
    """Writes the seven published tables as CSV with header (popular apps in
    GBK) and returns each with its path.  The profiles are aggregated from the
    logs once, by :meth:`FeatureTables.store`; everything here derives from those."""
    ft.store(out)
    stores = f"{out}/per_subscriber"
    usage = ft.usage_table()
    ranges = stored(call_range_features(ft.calls, ft.roster), f"{stores}/call_range")
    apps = stored(popular_apps(ft.tables.wa()), f"{stores}/popular_apps")
    published = {
        "call_feature_table": (ft.call_table(), f"{out}/call_features"),
        "call_range_features": (ranges, f"{out}/call_range_features"),
        "sms_feature_table": (ft.sms_table(), f"{out}/sms_features"),
        "usage_feature_table": (usage, f"{out}/usage_features"),
        "usage_feature_table_filled": (usage.na.fill(0), f"{out}/usage_features_filled"),
        "merge_feature_tables": (ft.merged(), f"{out}/merged_features"),
        "popular_apps": (apps, f"{out}/popular_apps_gbk"),
    }
    for name, (table, path) in published.items():
        write_csv(table, path, encoding="GBK" if name == "popular_apps" else "UTF-8")
    return published


def publish_feature_tables(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Writes every feature table and export, and returns a manifest: rows,
    feature columns and values that are not null, per table.

    Writes to ``out_dir``, by default ``feature_tables`` in the shared folder.
    The job stops with a message if GBK cannot hold an app's name.  The seven
    manifest rows are held by the result, so a rerun does not change it."""
    out = (out_dir or f"{shared_dir(spark)}/feature_tables").rstrip("/")
    rows = []
    for name, (table, _) in _publish(FeatureTables(spark, data_dir), out).items():
        features = [c for c in table.columns if c not in ("id", "wa_name")]
        values = " + ".join(f"count(`{c}`)" for c in features)
        counts = table.selectExpr("count(*) AS n", f"{values} AS held").first()
        rows.append((name, counts.n, len(features), counts.held))
    return spark.createDataFrame(
        rows, "table_name string, row_cnt bigint, feature_cnt int, value_cnt bigint")


def build_feature_tables(spark: SparkSession, data_dir: str, out_dir: str,
                         fmt: str = "parquet") -> dict[str, str]:
    """Runs the whole feature job and writes every output below ``out_dir``:
    valid calls partitioned by day, valid messages, the quarantines, the
    published tables, the labelled matrix and the scoring rows (CSV with
    header), and the per-subscriber tables as Parquet, which
    :meth:`FeatureTables.reuse` reads.  Each output is replaced on a rerun."""
    out = out_dir.rstrip("/")
    # the features read the written clean logs: validation and time parsing
    # run once per log, and later scans read only the columns needed
    paths = {**ingest_call_log(spark, data_dir, out, fmt), **ingest_sms_log(spark, data_dir, out, fmt)}
    ft = FeatureTables(spark, data_dir, fmt)
    ft.calls = spark.read.parquet(paths["calls"])
    ft.messages = spark.read.parquet(paths["messages"])
    paths |= {path.rsplit("/", 1)[1]: path for _, path in _publish(ft, out).values()}
    paths |= {"merged": f"{out}/merged_features", "matrix": f"{out}/matrix",
              "scoring": f"{out}/scoring_rows"}
    write_csv(ft.labelled_matrix(), paths["matrix"])
    write_csv(ft.unlabelled_rows(), paths["scoring"])
    return paths


# --------------------------------------------------------------------------
# the same results as SQL (DuckDB dialect) over voice, sms, wa and subscribers
# --------------------------------------------------------------------------

def _merged_wide_sql() -> str:
    from riskloom.plans.calls import CALL_FEATURE_TABLE_SQL
    from riskloom.plans.messages import SMS_FEATURE_TABLE_SQL
    from riskloom.plans.usage import USAGE_FEATURES_WIDE_SQL
    cols = ([f"c.{n}" for n in CALL_FEATURE_COLUMNS] + [f"s.{n}" for n in SMS_FEATURE_COLUMNS]
            + [f"u.{n}" for n in USAGE_FEATURE_NAMES])
    return f"""
WITH c AS ({CALL_FEATURE_TABLE_SQL}),
s AS ({SMS_FEATURE_TABLE_SQL}),
u AS ({USAGE_FEATURES_WIDE_SQL}),
ids AS (SELECT id FROM c UNION SELECT id FROM s UNION SELECT id FROM u)
SELECT ids.id, {", ".join(cols)}
FROM ids LEFT JOIN c ON ids.id = c.id LEFT JOIN s ON ids.id = s.id LEFT JOIN u ON ids.id = u.id
"""


MERGED_WIDE_SQL = _merged_wide_sql()
_POSITIONS = ", ".join(f"('{n}', {i})" for i, n in enumerate(MERGED_FEATURES, 1))


def _long_sql(wide_sql: str, value_expr: str, extra: str = "") -> str:
    casts = ", ".join(f"CAST({n} AS DOUBLE) AS {n}" for n in MERGED_FEATURES)
    return f"""
WITH w AS ({wide_sql}),
l AS (SELECT * FROM (SELECT id{extra}, {casts} FROM w)
      UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(MERGED_FEATURES)}))),
pos AS (SELECT * FROM (VALUES {_POSITIONS}) t(feature, position))
SELECT l.id, l.feature, CAST(pos.position AS INTEGER) AS position, {value_expr} AS value{extra.replace(", ", ", l.") if extra else ""}
FROM l JOIN pos ON l.feature = pos.feature
"""


MERGE_FEATURE_TABLES_SQL = _long_sql(MERGED_WIDE_SQL, "l.value")

_ROSTER_SQL = "SELECT id, max(label) AS label FROM subscribers WHERE id IS NOT NULL GROUP BY id"
_M_COLS = ", ".join(f"m.{n}" for n in MERGED_FEATURES)

SUBSCRIBER_FEATURE_MATRIX_SQL = _long_sql(
    f"""SELECT r.id, {_M_COLS}, CAST(r.label AS DOUBLE) AS lable
        FROM ({_ROSTER_SQL}) r LEFT JOIN ({MERGED_WIDE_SQL}) m ON r.id = m.id
        WHERE r.label IS NOT NULL""",
    "coalesce(l.value, 0.0)", extra=", lable")

UNLABELLED_FEATURE_ROWS_SQL = _long_sql(
    f"""SELECT r.id, {_M_COLS}
        FROM ({_ROSTER_SQL}) r LEFT JOIN ({MERGED_WIDE_SQL}) m ON r.id = m.id
        WHERE r.label IS NULL""",
    "coalesce(l.value, 0.0)")

SCORING_SET_DRIFT_SQL = f"""
WITH r AS (SELECT feature, position, value, 1 AS known FROM ({SUBSCRIBER_FEATURE_MATRIX_SQL})
           UNION ALL SELECT feature, position, value, 0 FROM ({UNLABELLED_FEATURE_ROWS_SQL})),
v AS (SELECT *, CASE WHEN value = 0 THEN 0 ELSE round(value * pow(10, 9 - floor(log10(abs(value))))) / pow(10, 9 - floor(log10(abs(value)))) END AS x FROM r),
n AS (SELECT feature, x, count_if(known = 1) AS a, count_if(known = 0) AS b FROM v GROUP BY feature, x),
c AS (SELECT feature, sum(a) OVER w / sum(a) OVER (PARTITION BY feature) AS l, sum(b) OVER w / sum(b) OVER (PARTITION BY feature) AS u
      FROM n WINDOW w AS (PARTITION BY feature ORDER BY x))
SELECT r.feature, r.position, avg(CASE WHEN known = 1 THEN value END) AS labelled_mean, avg(CASE WHEN known = 0 THEN value END) AS unlabelled_mean,
  any_value(d.drift) AS drift
FROM r JOIN (SELECT feature, max(abs(l - u)) AS drift FROM c GROUP BY feature) d ON d.feature = r.feature GROUP BY r.feature, r.position
"""
