"""Dialling pressure and staffing needs against plain versions on small and extreme input."""

import datetime as dt
import math
import random

import pytest

from callframe.operators.agent_load import required_agents
from callframe.operators.dialing import dialing_pressure

T0 = dt.datetime(2025, 8, 1, 22, 30)
DAY = dt.timedelta(days=1)
BUSY = "chave_unica string, ResourceGroupDesc string, AnswerDt timestamp_ntz, WrapEndDt timestamp_ntz, talk_time_sec double"
ATTEMPTS = "chave_unica string, DialedNum string, CallStartDt timestamp_ntz"


def plain_pressure(starts):
    held = {s: sum(s <= t < s + DAY for t in starts) for s in starts}
    most = max(held.values())
    return len(starts), most, min(s for s in held if held[s] == most)


def test_dialing_pressure_equals_a_count_from_every_start(spark):
    rng = random.Random(7)
    # Many starts fall on the same few offsets within an hour, so that some lie exactly 24 hours apart.
    near = lambda: T0 + dt.timedelta(hours=rng.randrange(90), microseconds=rng.choice([0, 1, 999_999, 1_800_000_000]))
    numbers = {"busy": [near() for _ in range(400)], " busy": [near() for _ in range(9)], "": [near()], "old": [dt.datetime(1969, 12, 31, 23, 59)]}
    rows = [(f"{n}-{i}", n, t) for n, starts in numbers.items() for i, t in enumerate(starts)]
    left_out = [("x", None, T0), ("y", "busy", None), ("z", "never", None)]
    found = dialing_pressure(spark.createDataFrame(rows + rows[:50] + left_out, ATTEMPTS)).collect()
    assert {r.DialedNum: tuple(r)[1:] for r in found} == {n: plain_pressure(starts) for n, starts in numbers.items()}


def test_attempts_exactly_a_day_apart_do_not_count_together(spark):
    moment = dt.timedelta(microseconds=1)
    rows = [("a", "1", T0), ("b", "1", T0 + DAY), ("c", "2", T0), ("d", "2", T0 + DAY - moment)]
    found = {r.DialedNum: (r.attempts, r.peak_24h, r.peak_start) for r in dialing_pressure(spark.createDataFrame(rows, ATTEMPTS)).collect()}
    assert found == {"1": (2, 1, T0), "2": (2, 2, T0)}


def service_level(load, n, talk):
    """Erlang C from logarithms of its terms."""
    term = lambda k: k * math.log(load) - math.lgamma(k + 1)
    last = term(n) + math.log(n / (n - load))
    return 1 - 1 / (1 + sum(math.exp(term(k) - last) for k in range(n))) * math.exp(-(n - load) * 15 / talk)


@pytest.mark.parametrize("calls, talk", [(1, 0.000001), (1, 7200), (40, 180), (24_000, 1800)])
def test_required_agents_is_the_smallest_number_that_meets_the_target(spark, calls, talk):
    end = T0 + dt.timedelta(seconds=talk)
    busy = spark.createDataFrame([(str(i), "FLOW", T0, end, float(talk)) for i in range(calls)], BUSY)
    [row] = required_agents(busy.unionByName(busy.limit(1))).collect()
    assert (row.data, row.hora, row.calls) == (T0.date(), 22, calls) and row.load == pytest.approx(calls * talk / 3600)
    assert row.agents > row.load and row.expected_sla == pytest.approx(service_level(row.load, row.agents, talk)) and row.expected_sla >= 0.8
    assert row.agents - 1 <= row.load or service_level(row.load, row.agents - 1, talk) < 0.8


def test_no_calls_need_no_agents(spark):
    assert required_agents(spark.createDataFrame([("a", "FLOW", T0, None, None)], BUSY)).count() == 0
    assert dialing_pressure(spark.createDataFrame([], ATTEMPTS)).count() == 0
