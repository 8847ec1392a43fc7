"""Randomised checks: folding the one-period steps equals the closed forms."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimfold.operators import activity as act
from dimfold.operators import metric_arrays as ma

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

credit = st.tuples(
    st.sampled_from(["a1", "a2", "a3"]),
    st.sampled_from(["Ann", "ann", "Ann "]),
    st.integers(2000, 2004),
    st.integers(1, 6),
    st.one_of(st.none(), st.sampled_from([Decimal("6.0"), Decimal("7.0"), Decimal("8.0"), Decimal("8.1"),
                                          Decimal("5.5"), Decimal("7.4")])),
)


def _version(r):
    return (r.actorid, r.quality_class, r.is_active, r.start_year, r.end_year)


def _snap(rows):
    return sorted(((r.actorid, r.current_year, r.actor, tuple((f.filmid, f.rating) for f in r.films),
                    r.quality_class, r.is_active) for r in rows), key=repr)


hit = st.tuples(st.integers(1, 4), st.integers(1, 6))


@SETTINGS
@given(st.lists(hit, min_size=1, max_size=20))
def test_daily_folds_equal_closed_forms(spark, rows):
    start = dt.date(2023, 1, 1)
    hits = spark.createDataFrame([(u, start + dt.timedelta(days=d - 1)) for u, d in rows], "user_id long, day date")
    sets = act.user_day_sets(hits.distinct())
    schema_l = "user_id string, dates_active array<date>, date date"
    schema_m = "user_id long, month_start date, metric_name string, metric_array array<int>"
    lists = spark.createDataFrame([], schema_l)
    arrays = spark.createDataFrame([], schema_m)
    for d in range(1, 7):
        day = start + dt.timedelta(days=d - 1)
        today = hits.where(hits.day == day).select("user_id").distinct()
        lists = spark.createDataFrame(act.advance_datelists(lists, today, day).collect(), schema_l)
        expected = act.datelists_as_of(sets, day)
        assert sorted(map(tuple, lists.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
        arrays = spark.createDataFrame(
            ma.advance_metric_arrays(arrays, ma.day_counts(hits, day), start, day, "m").collect(), schema_m)
        dense = ma.metric_arrays(hits, start, day, "m")
        assert sorted(map(tuple, arrays.collect()), key=repr) == sorted(map(tuple, dense.collect()), key=repr)
    back = act.datelist_backfill(sets, start, start + dt.timedelta(days=5))
    assert back.count() == sum(
        6 - (min(d for u2, d in rows if u2 == u) - 1) for u in {u for u, _ in rows}
    )
