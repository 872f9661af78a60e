"""Jobs over the order and the graph of calls: risk that spreads along contacts, sessions, calls before messages."""

from __future__ import annotations

import uuid

from riskloom.operators import call_chains, contact_graph
from riskloom.operators.call_events import distinct_contact_pairs
from riskloom.plans.calls import LOAD_ROSTER_SQL, VALID_CALLS_SQL
from riskloom.plans.messages import VALID_SMS_SQL
from riskloom.session import shared_dir
from riskloom.sources.logs import LogTables, load_call_log, load_roster, load_sms_log


def contact_risk_spread(spark, data_dir, out_dir: str | None = None):
    """How strongly each subscriber is tied to known risky ones, directly or through chains of shared numbers.

    0 for subscribers that no chain links to a risky one.  The steps' tables go
    below ``out_dir``, by default a new folder below the shared one."""
    t = LogTables(spark, data_dir)
    calls, roster = load_call_log(t.voice()), load_roster(t.subscribers())
    folder = out_dir or f"{shared_dir(spark)}/contact_risk/{uuid.uuid4().hex}"
    scores = contact_graph.spread_risk(distinct_contact_pairs(calls), roster.where("label = 1"), folder)
    ids = roster.select("id").union(calls.select("id")).distinct()
    return ids.join(scores.hint("merge"), "id", "left").fillna(0.0, ["score"])


def call_before_message(spark, data_dir):
    """Each text message with the latest earlier call between the same subscriber and the same number."""
    t = LogTables(spark, data_dir)
    found = call_chains.call_before_message(load_sms_log(t.sms()), load_call_log(t.voice()))
    return found.select("id", "opp_num", "opp_head", "opp_len", "start_time", "in_out", "call_start_time", "gap_s")


def call_sessions(spark, data_dir):
    """Bursts of calls: each subscriber's calls in sessions that start less than 30 minutes after one another."""
    return call_chains.call_sessions(load_call_log(LogTables(spark, data_dir).voice()))


def concurrent_calls(spark, data_dir):
    """Signs of a cloned or shared number: how many calls a subscriber holds at the same time, and for how long."""
    t = LogTables(spark, data_dir)
    return call_chains.concurrent_calls(load_call_log(t.voice()), load_roster(t.subscribers()))


# --------------------------------------------------------------------------
# the same results as SQL (DuckDB dialect) over voice, sms and subscribers
# --------------------------------------------------------------------------

CALL_BEFORE_MESSAGE_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS k, * FROM ({VALID_SMS_SQL})),
b AS (SELECT m.k, max(c.start_s) AS s, max(c.start_time) AS t
      FROM m JOIN ({VALID_CALLS_SQL}) c ON c.id = m.id AND c.opp_num = m.opp_num AND c.start_s < m.start_s GROUP BY m.k)
SELECT m.id, m.opp_num, m.opp_head, m.opp_len, m.start_time, m.in_out, b.t AS call_start_time, CAST(m.start_s - b.s AS BIGINT) AS gap_s
FROM m LEFT JOIN b ON m.k = b.k
"""

CALL_SESSIONS_SQL = f"""
WITH c AS (SELECT *, start_s // 60 AS m FROM ({VALID_CALLS_SQL})),
g AS (SELECT *, CASE WHEN m - lag(m) OVER w < 30 THEN 0 ELSE 1 END AS opens FROM c WINDOW w AS (PARTITION BY id ORDER BY start_s, end_s)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY start_s, end_s ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS calls,
  count(DISTINCT opp_num) AS contacts, sum(d) AS minutes
FROM s GROUP BY id, session
"""

CONCURRENT_CALLS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({VALID_CALLS_SQL})),
h AS (SELECT id, unnest(range(start_s, end_s)) AS s FROM v WHERE end_s > start_s),
n AS (SELECT id, s, count(*) AS n FROM h GROUP BY id, s),
ids AS (SELECT id FROM ({LOAD_ROSTER_SQL}) UNION SELECT id FROM v)
SELECT ids.id, CAST(coalesce(max(n), 0) AS BIGINT) AS most_at_once, CAST(count(CASE WHEN n >= 2 THEN 1 END) AS BIGINT) AS overlap_s
FROM ids LEFT JOIN n ON ids.id = n.id GROUP BY ids.id
"""
