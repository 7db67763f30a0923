"""Operators on small frames built here, including odd rows."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from devpulse.functions import days_between, hours_between, to_local
from devpulse.operators import contributors
from devpulse.operators import distributions as D
from devpulse.operators.components import connected_components
from devpulse.session import ensure_checkpoint_dir, prepare

UTC = dt.timezone.utc


def _values(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "v double")


def _brute_hist(xs, bins):
    lo, hi = min(xs), max(xs)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    counts = [0] * bins
    for x in xs:
        i = next(
            (b for b in range(bins) if lo + b * w <= x < lo + (b + 1) * w), bins - 1
        )
        counts[i] += 1
    return counts


@pytest.mark.parametrize(
    "xs",
    [
        [1.0, 2.0, 2.0, 3.0, 10.0, 10.0, -4.0],
        [5.0, 5.0, 5.0],
        [0.0, 0.1, 0.2, 0.30000000000000004, 1.0],
        [float(x % 17) for x in range(300)],
    ],
)
def test_histogram_matches_bin_definition(spark, xs):
    got = D.histogram(D.folded(_values(spark, xs)), 7).collect()
    assert [r["bin"] for r in got] == list(range(1, 8))
    assert [r["count"] for r in got] == _brute_hist(xs, 7)
    assert sum(r["count"] for r in got) == len(xs)


def test_histogram_and_density_of_nothing(spark):
    empty = D.folded(_values(spark, []))
    assert D.histogram(empty, 30).count() == 0
    assert D.density(empty, 30).count() == 0
    assert D.density(D.folded(_values(spark, [3.0, 3.0])), 30).count() == 0


def test_density_matches_direct_sum(spark):
    rnd = random.Random(7)
    xs = [float(rnd.randint(0, 50)) for _ in range(200)]
    got = D.density(D.folded(_values(spark, xs)), 30).collect()
    n = len(xs)
    mean = sum(xs) / n
    s = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    h = s * n ** (-0.2)
    lo, hi = min(xs), max(xs)
    width = (hi - lo) / 30
    assert len(got) == 200
    for r in got[::37]:
        x = lo + r["point"] * (hi - lo) / 199
        dens = width * sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in xs) / (h * math.sqrt(2 * math.pi))
        assert r["x"] == pytest.approx(x)
        assert r["density"] == pytest.approx(dens, rel=1e-9)


def test_hours_and_days_are_boundaries(spark):
    prepare(spark)
    pairs = [
        ("2025-01-10 10:59:00", "2025-01-10 11:01:00", 1, 0),
        ("2025-01-10 10:01:00", "2025-01-10 10:59:00", 0, 0),
        ("2025-01-06 10:00:00", "2025-01-13 22:30:00", 180, 7),
        ("2025-01-06 10:00:00", "2025-01-13 23:30:00", 181, 8),
        ("2025-03-30 00:30:00", "2025-03-30 02:30:00", 2, 0),
        ("2025-01-01 05:00:00", "2024-12-31 22:00:00", -7, -1),
        ("2025-01-01 05:00:00", None, None, None),
    ]
    df = spark.createDataFrame(
        [(a, b) for a, b, _, _ in pairs], "a string, b string"
    ).select(F.col("a").cast("timestamp").alias("a"), F.col("b").cast("timestamp").alias("b"))
    got = df.select(hours_between("a", "b"), days_between("a", "b")).collect()
    assert [tuple(r) for r in got] == [(h, d) for _, _, h, d in pairs]


def test_local_time_across_daylight_saving(spark):
    prepare(spark)
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 30, 0, 30, tzinfo=UTC),), (dt.datetime(2025, 10, 26, 0, 30, tzinfo=UTC),),
         (dt.datetime(2025, 10, 26, 1, 30, tzinfo=UTC),)],
        "t timestamp",
    )
    got = [r[0] for r in df.select(to_local("t")).collect()]
    assert got == [dt.datetime(2025, 3, 30, 1, 30), dt.datetime(2025, 10, 26, 2, 30),
                   dt.datetime(2025, 10, 26, 2, 30)]


def _brute_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_of_long_chains_and_stars(spark):
    ensure_checkpoint_dir(spark)
    rnd = random.Random(3)
    names = [f"k{i:04d}" for i in range(300)]
    shuffled = names[:]
    rnd.shuffle(shuffled)
    chain = list(zip(shuffled[:120], shuffled[1:121]))
    star = [(shuffled[150], x) for x in shuffled[151:200]]
    loose = [("k0000", "not-a-node"), (shuffled[250], shuffled[250])]
    links = chain + star + loose
    links_df = spark.createDataFrame(links, "a string, b string")
    got = {r["node"]: r["label"] for r in connected_components(links_df).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: label for n, label in _brute_components([*names, "not-a-node"], links).items() if n in linked}


def test_activity_keeps_odd_appearances(spark):
    """Null keys and repeated rows stay; only an issue without an assignee key lacks an assignee row."""

    def staged(time, *rows, who=("author",)):
        columns = [f"{w}_{c}" for w in who for c in ("contributor_key string", "type string", "id long", "login string")]
        return spark.createDataFrame(list(rows), ", ".join([*columns, *(f"{t} timestamp" for t in time)]))

    at, known, unknown = dt.datetime(2025, 5, 1), ("k", "User", 1, "ann"), (None, None, None, None)
    activity = contributors.contributor_activity(
        staged(["created_at"], (*known, at), (*known, at)),
        staged(["submitted_at"], (*unknown, None), who=["reviewer"]),
        staged(["created_at"], (*unknown, *unknown, at), (*known, *known, None), who=["author", "assignee"]),
        staged(["authored_at", "committed_at"], (*known, *unknown, at, None), who=["author", "committer"]),
    )
    assert activity.columns == ["role", "contributor_key", "contributor_type", "github_id", "login", "activity_at"]
    assert Counter(map(tuple, activity.collect())) == Counter([
        ("pr_author", *known, at), ("pr_author", *known, at), ("reviewer", *unknown, None), ("issue_author", *unknown, at),
        ("issue_author", *known, None), ("assignee", *known, None), ("commit_author", *known, at), ("committer", *unknown, None),
    ])
