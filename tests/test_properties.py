"""Closed-form statistics against brute force on random call rows."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.operators import calls as ops
from riskloom.sources.logs import load_call_log
from riskloom.sources.schemas import VOICE_SCHEMA


def _pack(day: int, secs: int) -> str:
    return f"{day:02d}{secs // 3600:02d}{secs % 3600 // 60:02d}{secs % 60:02d}"


# a random call: subscriber, start day 0..3, start second of the day, length
# in seconds (negative for an end before the start)
call = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3),
                 st.integers(0, 86399), st.integers(-300, 4000))


def _length(day: int, sec: int, length: int) -> int:
    """Keeps an early end within day 00 (a packed time has no earlier day)."""
    return max(length, -sec) if day == 0 else length


def _rows(calls):
    out = []
    for i, (sub, day, sec, length) in enumerate(calls):
        end = sec + _length(day, sec, length)
        end_day, end_sec = day + end // 86400, end % 86400
        out.append((sub, f"n{i % 4}", "138", 11, _pack(day, sec),
                    _pack(end_day, end_sec), 1 + i % 5, i % 2))
    return out


def _brute(calls, sub):
    mine = [(day * 86400 + sec - 86400, _length(day, sec, length))
            for s, day, sec, length in calls if s == sub]
    n = len(mine)
    d = [length / 60.0 for _, length in mine]
    a = sum(d) / (n + 1e-4)
    timevar = sum((x - a) ** 2 for x in d) / (n + 1e-4)
    minutes = sorted(math.floor(start / 60) for start, _ in mine)
    gaps = [(minutes[i] - minutes[i - 1]) / 60.0 for i in range(1, n)]
    if n < 2:
        return a, timevar, 1080.0, 1080.0, 1080.0, 0.0
    k = n - 1
    mean = min(sum(gaps) / (k + 1e-5), 1080.0)
    var = sum((g - mean) ** 2 for g in gaps) / (k + 1e-5)
    return a, timevar, mean, min(min(gaps), 1080.0), min(max(gaps), 1080.0), var


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(call, min_size=1, max_size=40))
def test_gap_and_duration_stats_match_brute_force(spark, calls):
    voice = spark.createDataFrame(_rows(calls), VOICE_SCHEMA)
    cols = ["call_avgtime", "call_timevar", "call_meanfreq", "call_minfreq",
            "call_maxfreq", "call_varfreq"]
    got = {r.id: [r[c] for c in cols]
           for r in ops.call_features(load_call_log(voice), None, cols).collect()}
    for sub in {c[0] for c in calls}:
        want = _brute(calls, sub)
        assert got[sub] == pytest.approx(want, rel=1e-9, abs=1e-7), sub
