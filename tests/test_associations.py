"""Contacts and apps shared with risky subscribers, against SQL and hand-built rows."""

from riskloom.plans import associations as a
from riskloom.sources.logs import LogTables, load_roster
from tests.conftest import assert_frames_match, duck


def test_matches_sql(spark, odd, sf0001):
    for folder in (odd, sf0001):
        assert_frames_match(a.shared_contact_risk(spark, folder).toPandas(),
                            duck(folder, a.SHARED_CONTACT_RISK_SQL), ["id"])
        assert_frames_match(a.app_risk_lift(spark, folder, 5).toPandas(),
                            duck(folder, a.app_risk_lift_sql(5)), ["wa_name"])


def test_own_label_does_not_count(spark, tmp_path):
    # made-up log: the risky u1 shares number 9 with u2 and alone contacts number 8
    calls = [(u, n, "1", 11, "01000000", "01000100", 1, 0)
             for u, n in (("u1", "9"), ("u2", "9"), ("u1", "8"), ("u3", None))]
    spark.createDataFrame(calls, "id string, opp_num string, opp_head string, opp_len int, start_time string,"
                                 " end_time string, call_type int, in_out int").write.parquet(f"{tmp_path}/voice.parquet")
    spark.createDataFrame([], "id string, opp_num string, opp_head string, opp_len int, start_time string,"
                              " in_out int").write.parquet(f"{tmp_path}/sms.parquet")
    spark.createDataFrame([("u1", 1), ("u2", 0), ("u4", None)],
                          "id string, label int").write.parquet(f"{tmp_path}/subscribers.parquet")
    got = {r.id: tuple(r)[1:] for r in a.shared_contact_risk(spark, str(tmp_path)).collect()}
    assert got == {"u1": (2, 1, 0, 0.0), "u2": (1, 1, 1, 1.0),
                   "u3": (0, 0, 0, None), "u4": (0, 0, 0, None)}


def test_labels_of_all_parts_are_not_copied_to_every_executor(spark, sf0001, capsys):
    t = LogTables(spark, sf0001)
    a._with_labels(t.wa().select("id", "wa_name"), load_roster(t.subscribers()), "wa_name").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_app_combinations_match_sql(spark, odd, sf001):
    for folder, support in ((odd, 0.3), (sf001, 0.2)):
        got = a.app_combinations(spark, folder, support).toPandas()
        want = duck(folder, a.app_combinations_sql(support))
        for table in (got, want):
            table["apps"] = table["apps"].map(tuple)
        assert len(want) and len(set(got["apps"])) == len(got)
        assert_frames_match(got, want, ["apps"])


def test_app_combinations_at_the_threshold(spark, tmp_path):
    # made-up usage: of 35 risky subscribers, 7 (exactly a fifth) use A, B and C, 6 use D with A; a harmless one uses A and B
    rows = [(f"u{i}", app) for i in range(7) for app in "ABC"] + [(f"u{i}", "D") for i in range(6)] + [(f"u{i}", "A") for i in range(7, 35)]
    rows += [("v", "A"), ("v", "B"), ("v", "B"), ("x", "A"), ("x", "B"), ("u1", None)]
    spark.createDataFrame(rows, "id string, wa_name string").selectExpr("*", "1 AS wa_type").write.parquet(f"{tmp_path}/wa.parquet")
    spark.createDataFrame([(f"u{i}", 1) for i in range(35)] + [("v", 0), ("x", None)], "id string, label int").write.parquet(f"{tmp_path}/subscribers.parquet")
    got = {"".join(r.apps): tuple(r)[1:] for r in a.app_combinations(spark, str(tmp_path)).collect()}
    assert got == {"AB": (7, 0.2, 8, 7 / 8), "AC": (7, 0.2, 7, 1.0), "BC": (7, 0.2, 7, 1.0), "ABC": (7, 0.2, 7, 1.0)}


def test_app_combinations_without_risky_subscribers(spark, tmp_path):
    spark.createDataFrame([("u", "A", 1), ("u", "B", 1)], "id string, wa_name string, wa_type int").write.parquet(f"{tmp_path}/wa.parquet")
    spark.createDataFrame([("u", 0)], "id string, label int").write.parquet(f"{tmp_path}/subscribers.parquet")
    assert a.app_combinations(spark, str(tmp_path)).count() == 0
