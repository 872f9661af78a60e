"""Jobs over the order and graph of calls, against SQL and plain versions."""

import uuid

import numpy as np
import pytest

from riskloom.operators import call_chains, contact_graph
from riskloom.plans import contacts
from riskloom.session import shared_dir
from riskloom.sources.schemas import SMS_SCHEMA
from tests.conftest import assert_frames_match, duck


@pytest.mark.parametrize("job,sql", [
    (contacts.call_before_message, contacts.CALL_BEFORE_MESSAGE_SQL),
    (contacts.call_sessions, contacts.CALL_SESSIONS_SQL),
    (contacts.concurrent_calls, contacts.CONCURRENT_CALLS_SQL),
])
def test_matches_sql(spark, odd, sf0001, job, sql):
    for folder in (odd, sf0001):
        got = job(spark, folder).toPandas()
        assert len(got)
        assert_frames_match(got, duck(folder, sql))


def write_calls(spark, path, calls):
    """A made-up call log of (id, number, start, end)."""
    rows = [(u, n, "1", 11, s, e, 1, 0) for u, n, s, e in calls]
    spark.createDataFrame(rows, "id string, opp_num string, opp_head string, opp_len int, start_time string,"
                                " end_time string, call_type int, in_out int").write.parquet(f"{path}/voice.parquet")
    spark.createDataFrame([("u9", None)], "id string, label int").write.parquet(f"{path}/subscribers.parquet")


@pytest.mark.parametrize("most", [100_000, 2])
def test_last_call_before_each_message(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(call_chains, "MOST_WITH_NUMBER", most)  # 2: numbers with more rows are merged day by day
    write_calls(spark, tmp_path, [("u1", "a", "01100000", "01100100"), ("u1", "a", "01100000", "01100100"), ("u1", "a", "03090000", "03090100"),
                                  ("u1", None, "01000000", "01000100"), ("u2", "a", "01000000", "01000100"), ("u2", "b", "00235959", "01000100")])
    # made-up messages: before any call, in a call's own second, days later, twice, without a number, after a call on day 00
    sent = [("u1", "a", "01090000"), ("u1", "a", "01100000"), ("u1", "a", "02000000"), ("u1", "a", "03080000"), ("u1", "a", "03090001"),
            ("u1", "a", "03090001"), ("u1", None, "02000000"), ("u1", None, "02000000"), ("u1", None, "02000000"), ("u2", "b", "01000000"), ("u3", "a", "05000000")]
    spark.createDataFrame([(u, n, None, 11, t, 1) for u, n, t in sent], SMS_SCHEMA).write.parquet(f"{tmp_path}/sms.parquet")
    got = [(r.id, r.opp_num, r.start_time, r.call_start_time, r.gap_s) for r in contacts.call_before_message(spark, str(tmp_path)).collect()]
    found = [None, None, ("01100000", 50400), ("01100000", 165600), ("03090000", 1), ("03090000", 1), None, None, None, ("00235959", 1), None]
    assert sorted(got, key=str) == sorted([(*m, *(f or (None, None))) for m, f in zip(sent, found)], key=str)


def test_calls_and_messages_are_moved_once(spark, sf0001, capsys):
    contacts.call_before_message(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 2
    contacts.call_sessions(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 1


@pytest.mark.parametrize("most", [100_000, 3])
def test_sessions_of_repeated_calls_and_calls_without_a_number(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(call_chains, "MOST_CALLS", most)
    call = ("u1", None, "01000000", "01000030")  # made up: one call three times, then two in later minutes
    write_calls(spark, tmp_path, [call, call, call, ("u1", "a", "01002959", "01002859"), ("u1", "a", "01005900", "01005900"), ("u2", None, "00235959", "01000059")])
    got = sorted(tuple(r) for r in contacts.call_sessions(spark, str(tmp_path)).collect())
    assert got == [("u1", "01000000", "01002959", 4, 1, 0.5), ("u1", "01005900", "01005900", 1, 1, 0.0), ("u2", "00235959", "00235959", 1, 0, 1.0)]


@pytest.mark.parametrize("most", [100_000, 2])
def test_sessions_cross_midnight_and_end_after_thirty_minutes(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(call_chains, "MOST_CALLS", most)  # 2: u1 has more calls and meets its sessions by minute
    write_calls(spark, tmp_path, [("u1", "a", "01234559", "01234700"), ("u1", "b", "02001459", "02001359"), ("u1", "a", "02001459", "02001559"),
                                  ("u1", None, "02004400", "02004400"), ("u2", "a", "02000000", "02000100")])
    got = sorted(tuple(r) for r in contacts.call_sessions(spark, str(tmp_path)).collect())
    assert got == [("u1", "01234559", "02001459", 3, 2, pytest.approx(61 / 60)), ("u1", "02004400", "02004400", 1, 0, 0.0),
                   ("u2", "02000000", "02000000", 1, 1, 1.0)]


def test_calls_that_meet_do_not_overlap(spark, tmp_path):
    write_calls(spark, tmp_path, [("u1", "a", "01000000", "01000100"), ("u1", "b", "01000100", "01000200"), ("u2", "a", "01000000", "01000030"),
                                  ("u2", "b", "01000010", "01000100"), ("u2", "c", "01000020", "01000025"), ("u2", "c", "01000020", "01000025")])
    got = {r.id: tuple(r)[1:] for r in contacts.concurrent_calls(spark, str(tmp_path)).collect()}
    assert got == {"u1": (1, 0), "u2": (3, 20), "u9": (0, 0)}


def solved(pairs, seeds):
    """The walk's equations solved at once, for subscribers and numbers."""
    ids, numbers = sorted({p[0] for p in pairs}), sorted({p[1] for p in pairs})
    place = {("id", x): i for i, x in enumerate(ids)} | {("number", x): len(ids) + i for i, x in enumerate(numbers)}
    weights = np.zeros((len(place), len(place)))
    for a, b, n in pairs:
        weights[place["id", a], place["number", b]] = weights[place["number", b], place["id", a]] = n
    start = np.zeros(len(place))
    start[[place["id", s] for s in seeds if ("id", s) in place]] = 1
    scores = np.linalg.solve(np.eye(len(place)) - 0.85 * (weights / weights.sum(axis=1)[:, None]).T, 0.15 * start / max(1, start.sum()))
    return dict(zip(ids, scores))


@pytest.mark.parametrize("part_links", [10_000, 7])
def test_spread_risk_solves_the_equations(spark, monkeypatch, part_links):
    monkeypatch.setattr(contact_graph, "PART_LINKS", part_links)  # small: heavy nodes are spread over many parts
    rng = np.random.default_rng(2)
    pairs = {(f"u{i}", f"n{j}"): int(rng.integers(1, 9)) for i in range(40) for j in rng.integers(0, 60, 3)}
    pairs |= {(f"u{i}", "everyone"): 1 + i % 3 for i in range(40)}  # a number that all call
    pairs |= {(f"c{i}", f"m{j}"): 2 for i in range(8) for j in (i, i + 1)}  # a long chain with one seed at its end
    pairs |= {("alone", "x"): 3, ("apart", "y"): 1, ("near", "y"): 1, ("same", "same"): 1}
    pairs = [(a, b, n) for (a, b), n in pairs.items()]
    seeds = ["u3", "u7", "c0", "alone", "silent"]
    got = contact_graph.spread_risk(spark.createDataFrame(pairs, "id string, opp_num string, calls long"), spark.createDataFrame([(s,) for s in seeds], "id string"),
                                    f"{shared_dir(spark)}/{uuid.uuid4().hex}").collect()
    want = solved(pairs, seeds)
    assert {r.id for r in got} == want.keys()
    assert all(r.score == pytest.approx(want[r.id], rel=2e-3, abs=0) for r in got)
    assert sum(r.score == 0 for r in got) == 3  # apart, near and same


def test_scores_do_not_pass_through_the_driver(spark, capsys):
    links = contact_graph.call_links(spark.createDataFrame([("u1", "n", 1), ("u2", "n", 2)], "id string, opp_num string, calls long"))
    contact_graph._two_steps(links, links.selectExpr("id", "id_parts", "1D AS move")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_contact_risk_job(spark, sf0001, tmp_path):
    got = {r.id: r.score for r in contacts.contact_risk_spread(spark, sf0001).collect()}
    pairs = duck(sf0001, f"SELECT id, opp_num, count(*) AS n FROM ({contacts.VALID_CALLS_SQL}) WHERE opp_num IS NOT NULL GROUP BY ALL")
    roster = duck(sf0001, contacts.LOAD_ROSTER_SQL)
    want = solved(list(pairs.itertuples(index=False)), roster[roster.label == 1].id.tolist())
    assert set(roster.id) <= set(got) and len(got) >= len(want)
    assert all(score == pytest.approx(want.get(i, 0), rel=0.01) for i, score in got.items())
    write_calls(spark, tmp_path, [("u1", "a", "01000000", "01000100")])  # nobody is known to be risky
    assert {tuple(r) for r in contacts.contact_risk_spread(spark, str(tmp_path)).collect()} == {("u1", 0.0), ("u9", 0.0)}
