"""Property tests: stay merging equals a direct reading of its rule on random stays."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orchard.operators.intervals import hourly_presence, merge_intervals

START = dt.datetime(2018, 1, 1, 22, 0)


def brute_force(rows):
    """Per key, in (begin, end) order, join a stay to the run before when it begins where the previous stay ends."""
    out = []
    groups = {}
    for user, loc, begin, minutes in rows:
        groups.setdefault((user, loc), []).append((begin, begin + dt.timedelta(minutes=minutes), minutes))
    for (user, loc), stays in groups.items():
        stays.sort(key=lambda s: (s[0], s[1]))
        run, prev_end = None, None
        for begin, end, minutes in stays:
            if run is not None and prev_end == begin:
                run = (run[0], end, run[2] + minutes)
            else:
                if run is not None:
                    out.append((user, loc, *run))
                run = (begin, end, minutes)
            prev_end = end
        out.append((user, loc, *run))
    return sorted(out)


stay = st.tuples(
    st.sampled_from(["001", "002"]),
    st.sampled_from(["L1", "L2"]),
    st.integers(0, 40).map(lambda k: START + dt.timedelta(minutes=15 * k)),
    st.sampled_from([15, 30, 45, 60]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stay, min_size=1, max_size=25))
def test_merge_matches_brute_force_and_partitioning(spark, rows):
    # Repeats are likely with this few values, and chains cross midnight.
    df = spark.createDataFrame(rows, "user_code string, location string, begin_at timestamp_ntz, minutes int")
    want = brute_force(rows)
    for parts in (1, 5):
        got = merge_intervals(df.repartition(parts), ["user_code", "location"])
        got = sorted(tuple(r) for r in got.select("user_code", "location", "begin_at", "end_at", "minutes").collect())
        assert got == want


def presence_by_minute(rows):
    """``(place, hour): (users, minutes, peak)`` from a set of users for every single minute."""
    present = {}
    for user, place, begin, minutes in rows:
        for k in range(minutes or 0):
            present.setdefault((place, begin + dt.timedelta(minutes=k)), set()).add(user)
    hours = {}
    for (place, minute), users in present.items():
        hours.setdefault((place, minute.replace(minute=0)), []).append(users)
    return {k: (len(set.union(*v)), float(sum(map(len, v))), max(map(len, v))) for k, v in hours.items()}


visit = st.tuples(
    st.sampled_from(["001", "002", "003", None]),
    st.sampled_from(["L1", None]),
    st.integers(0, 20).map(lambda k: START + dt.timedelta(minutes=15 * k)),
    st.sampled_from([15, 30, 60, 135, 3000, 0, -15, None]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(visit, min_size=1, max_size=25))
def test_presence_matches_counting_every_minute(spark, rows):
    # Visits of one user overlap, touch and repeat, and go on past midnight, some for days.
    df = spark.createDataFrame(rows, "user string, place string, begin_at timestamp_ntz, minutes int")
    for visits in (df, df.union(df)):
        got = {(r["place"], r["hour"]): (r["n_users"], r["user_minutes"], r["peak"]) for r in hourly_presence(visits, "place", "user").collect()}
        assert got == presence_by_minute(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-(2**62), 2**62)), min_size=1, max_size=40), st.integers(1, 6))
def test_dense_ids_bijection_in_value_order(spark, values, buckets):
    from orchard.operators.ids import dense_ids

    df = spark.createDataFrame([(v,) for v in values], "u bigint").repartition(3)
    got = sorted(tuple(r) for r in dense_ids(df, "u", "idx", buckets=buckets).collect())
    distinct = sorted({v for v in values if v is not None})
    assert got == [(v, i) for i, v in enumerate(distinct)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=60), st.integers(0, 1000))
def test_hash_split_disjoint_complete_deterministic(spark, keys, seed):
    from pyspark.sql import functions as F

    from orchard.operators.ids import hash_split_side, train_test_split

    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    train, test = train_test_split(df, ["k"], (0.7, 0.3), seed)
    tr, te = [r[0] for r in train.collect()], [r[0] for r in test.collect()]
    assert sorted(tr + te) == sorted(keys) and not set(tr) & set(te)
    again = df.repartition(4).select("k", hash_split_side(["k"], (0.7, 0.3), seed).alias("s"))
    assert {r[0] for r in again.where(F.col("s") == "train").collect()} == set(tr)
