"""Hour and day counts agree with a plain-Python definition on random instants."""

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st

from devpulse.functions import days_between, hours_between, period_start, to_local
from devpulse.session import prepare

UTC = dt.timezone.utc
AMS = ZoneInfo("Europe/Amsterdam")
# Instants within a few days of the 2025 clock changes and a quarter end.
ANCHORS = [
    dt.datetime(2025, 3, 30, 1, 0, tzinfo=UTC),
    dt.datetime(2025, 10, 26, 1, 0, tzinfo=UTC),
    dt.datetime(2025, 12, 31, 23, 0, tzinfo=UTC),
]
instants = st.builds(
    lambda a, s: a + dt.timedelta(seconds=s),
    st.sampled_from(ANCHORS),
    st.integers(min_value=-3 * 86400, max_value=3 * 86400),
)


def _hours(a, b):
    return int(b.timestamp() // 3600) - int(a.timestamp() // 3600)


def _days(a, b):
    return (b.astimezone(AMS).date() - a.astimezone(AMS).date()).days


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(instants, instants), min_size=200, max_size=200))
def test_boundaries_match_python(spark, pairs):
    prepare(spark)
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    got = df.select(
        hours_between("a", "b"), days_between("a", "b"), to_local("a"),
        period_start(to_local("a"), "week"),
    ).collect()
    for (a, b), (h, d, local, week) in zip(pairs, got):
        assert h == _hours(a, b)
        assert d == _days(a, b)
        assert local == a.astimezone(AMS).replace(tzinfo=None)
        day = a.astimezone(AMS).date()
        assert week == day - dt.timedelta(days=day.weekday())
