"""Per-user activity state: date lists, 32-day bitmaps and what derives from them.

The shared representation is one row per user holding the sorted set of its
active days (``user_day_sets``).  The set has at most one element per day of
the range, so collecting it never gathers an unbounded group, and the partial
aggregate before the shuffle folds a heavy user's many hits into one small row
per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions.columns import bits32, date_lit, typed_empty_array

DATES = "dates_active"


def user_day_sets(active_days: DataFrame, key: str = "user_id", day: str = "day") -> DataFrame:
    """``(key, days)``: each user's distinct active days in ascending order."""
    return active_days.groupBy(key).agg(F.array_sort(F.collect_set(day)).alias("days"))


def datelists_as_of(day_sets: DataFrame, as_of: dt.date | str, key: str = "user_id") -> DataFrame:
    """The date-list snapshot for one day: users seen by ``as_of``, newest day first."""
    d = date_lit(as_of)
    kept = F.filter("days", lambda x: x <= d)
    return day_sets.select(
        F.col(key).cast("string").alias("user_id"),
        F.reverse(kept).alias(DATES),
        d.alias("date"),
    ).where(F.size(DATES) > 0)


def datelist_backfill(day_sets: DataFrame, start: dt.date | str, end: dt.date | str, key: str = "user_id") -> DataFrame:
    """Every daily snapshot from ``start`` to ``end`` in one pass.

    Closed form of folding ``advance_datelists`` over the range: a user appears
    from its first active day on, and the list for day D is its days up to D.
    """
    s, e = date_lit(start), date_lit(end)
    first = F.array_min("days")
    return (
        day_sets.where(F.size("days") > 0)
        .select(key, "days", F.explode(F.sequence(F.greatest(first, s), e)).alias("date"))
        .select(
            F.col(key).cast("string").alias("user_id"),
            F.reverse(F.filter("days", lambda x: x <= F.col("date"))).alias(DATES),
            "date",
        )
    )


def advance_datelists(previous: DataFrame, today_users: DataFrame, day: dt.date | str) -> DataFrame:
    """Merge one day's active users into yesterday's snapshot.

    ``previous``: ``(user_id string, dates_active, date)`` as of the day before.
    ``today_users``: distinct ``user_id`` active on ``day``.  A new user starts
    ``[day]``, a returning user gets ``day`` prepended, an idle user keeps its
    list; every row is dated ``day``.  Both sides hold one row per user, so the
    full join shuffles each once on the user key.
    """
    d = date_lit(day)
    prev = previous.select("user_id", F.col(DATES).alias("_prev"))
    today = today_users.select(F.col("user_id").cast("string").alias("user_id"), F.lit(True).alias("_today"))
    joined = prev.join(today, "user_id", "full")
    old = F.coalesce(F.col("_prev"), typed_empty_array("date"))
    dates = F.when(
        F.col("_today").isNotNull(),
        F.concat(F.array(d), F.filter(old, lambda x: x != d)),
    ).otherwise(old)
    return joined.select("user_id", dates.alias(DATES), d.alias("date"))


def _bit_for_day(as_of: Column, x: Column, lag_days: int) -> Column:
    age = F.datediff(as_of, x) - F.lit(lag_days)
    return F.when(
        (age >= 0) & (age <= 31),
        F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(31) - age).cast("int")),
    ).otherwise(F.lit(0).cast("long"))


def activity_bitmap(
    datelists: DataFrame,
    as_of: dt.date | str,
    lag_days: int = 0,
    since: dt.date | str | None = None,
    key: str = "user_id",
) -> DataFrame:
    """Pack each date list into 32 bits and derive activity flags.

    A date ``d`` days before ``as_of`` (after removing ``lag_days``) sets bit
    ``31 - d``, so bit 31 is the newest day.  With ``lag_days=1`` today sets
    nothing and the newest bit is yesterday.  ``since`` ignores older dates.
    The fold runs over each row's own array: no row expansion and no shuffle.
    """
    a = date_lit(as_of)
    dates = F.col(DATES)
    if since is not None:
        sd = date_lit(since)
        dates = F.filter(dates, lambda x: x >= sd)
    packed = F.aggregate(dates, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(_bit_for_day(a, x, lag_days)))
    out = datelists.select(F.col(key), packed.alias("datelist_int"))
    return out.select(
        key,
        "datelist_int",
        bits32("datelist_int").alias("bits"),
        (F.col("datelist_int") != 0).alias("monthly_active"),
        (F.col("datelist_int").bitwiseAND(F.lit(0xFE000000)) != 0).alias("weekly_active"),
        (F.col("datelist_int").bitwiseAND(F.lit(0x80000000)) != 0).alias("daily_active"),
    )


def weekly_rollup(bitmaps: DataFrame, key: str = "user_id") -> DataFrame:
    """Weeks of activity from 32-day bitmaps: one digit per block of seven days, newest first.

    The fifth block holds the four days that are left.  Reads only
    ``datelist_int``, row by row.
    """
    weeks = [(0xFE000000 >> 7 * w) & 0xFFFFFFFF for w in range(5)]
    active = [F.when(F.col("datelist_int").bitwiseAND(F.lit(days)) != 0, 1).otherwise(0) for days in weeks]
    return bitmaps.select(
        key,
        sum((a * (1 << 4 - w) for w, a in enumerate(active)), F.lit(0)).cast("int").alias("weekly_int"),
        F.concat(*(a.cast("string") for a in active)).alias("bits"),
        sum(active, F.lit(0)).cast("int").alias("weeks_active"),
    )


def growth_accounting(day_sets: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per day, how many users are new, retained, resurrected, churned or stale.

    Each user's sorted days say on which day it was which; what the running
    total of new users leaves over is stale.  Users are folded into one small
    count per day and kind before the shuffle.
    """
    e = date_lit(end)
    kinds = ["new", "retained", "resurrected", "churned"]
    came = F.transform("days", lambda x, i: F.struct(
        x.alias("day"),
        F.when(i == 0, "new").when(F.get("days", i - 1) == F.date_sub(x, 1), "retained").otherwise("resurrected").alias("kind")))
    left = F.transform(
        F.filter("days", lambda x, i: (x < e) & ~F.coalesce(F.get("days", i + 1) == F.date_add(x, 1), F.lit(False))),
        lambda x: F.struct(F.date_add(x, 1).alias("day"), F.lit("churned").alias("kind")))
    counts = day_sets.select(F.inline(F.concat(came, left))).groupBy("day").agg(
        *(F.count_if(F.col("kind") == k).alias(k) for k in kinds))
    spine = day_sets.sparkSession.range(1).select(F.explode(F.sequence(date_lit(start), e)).alias("day"))
    filled = spine.join(counts, "day", "left").select("day", *(F.coalesce(k, F.lit(0)).alias(k) for k in kinds))
    seen = F.sum("new").over(Window.orderBy("day"))  # one row per day of the range
    return filled.select("day", *(F.col(k).alias(f"n_{k}") for k in kinds),
                         (seen - sum((F.col(k) for k in kinds), F.lit(0))).cast("long").alias("n_stale"))


def active_counts(day_sets: DataFrame, start: dt.date | str, end: dt.date | str, windows: dict[str, int] | None = None,
                  method: str = "auto") -> DataFrame:
    """Distinct active users per day over trailing windows (default 1, 7 and 30 days).

    ``method="mask"`` (the default for ranges up to 62 days): each user's days
    become a bit mask, and every (day, window) count is one conditional count
    in a single global aggregate, so users are scanned once and one small row
    per task is shuffled.  ``method="intervals"`` works for any range: each
    user's windows are merged into disjoint intervals by a fold over its
    sorted days, the interval ends become +1/-1 events, and a running sum over
    the (range-sized) day spine gives the counts.
    """
    windows = windows or {"dau": 1, "wau": 7, "mau": 30}
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    n = (e - s).days + 1
    if method == "auto":
        method = "mask" if n <= 62 else "intervals"
    if method == "mask":
        if n > 62:
            raise ValueError("the mask method covers at most 62 days; use method='intervals'")
        return _active_counts_mask(day_sets, s, e, n, windows)
    return _active_counts_intervals(day_sets, s, e, n, windows)


def _active_counts_mask(day_sets, s, e, n, windows):
    sd = F.lit(s)
    in_range = F.filter("days", lambda x: (x >= sd) & (x <= F.lit(e)))
    mask = F.aggregate(
        in_range,
        F.lit(0).cast("long"),
        lambda acc, x: acc.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.datediff(x, sd))),
    )
    users = day_sets.select(mask.alias("mask"))
    aggs = []
    for i in range(n):
        for name, width in windows.items():
            lo = max(0, i - width + 1)
            window_mask = sum(1 << j for j in range(lo, i + 1))
            aggs.append(F.count_if(F.col("mask").bitwiseAND(F.lit(window_mask)) != 0).alias(f"{name}_{i}"))
    totals = users.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(s + dt.timedelta(days=i)).alias("day"),
            *[F.col(f"{name}_{i}").alias(name) for name in windows],
        )
        for i in range(n)
    ])
    return totals.select(F.inline(rows))


def _merged_intervals(days: Column, width: int) -> Column:
    """Disjoint [start, end] day intervals covering ``d .. d + width - 1`` for each sorted day."""
    init = F.array().cast("array<struct<a:date,b:date>>")

    def step(acc: Column, x: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extend = last.isNotNull() & (x <= F.date_add(last["b"], 1))
        grown = F.concat(
            F.slice(acc, 1, F.size(acc) - 1),
            F.array(F.struct(last["a"].alias("a"), F.date_add(x, width - 1).alias("b"))),
        )
        return F.when(extend, grown).otherwise(
            F.concat(acc, F.array(F.struct(x.alias("a"), F.date_add(x, width - 1).alias("b"))))
        )

    return F.aggregate(days, init, step)


def _active_counts_intervals(day_sets, s, e, n, windows):
    sd, ed = F.lit(s), F.lit(e)
    in_range = F.filter("days", lambda x: (x >= sd) & (x <= ed))
    events = None
    for name, width in windows.items():
        ev = day_sets.select(F.explode(_merged_intervals(in_range, width)).alias("iv")).select(
            F.lit(name).alias("window"),
            F.inline(F.array(
                F.struct(F.col("iv.a").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add("iv.b", 1).alias("day"), F.lit(-1).alias("delta")),
            )),
        )
        events = ev if events is None else events.unionByName(ev)
    spark = day_sets.sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(sd, ed)).alias("day"))
    names = F.array(*[F.lit(w) for w in windows])
    spine = spine.select("day", F.explode(names).alias("window"), F.lit(0).alias("delta"))
    per_day = events.where(F.col("day") <= ed).unionByName(spine).groupBy("window", "day").agg(
        F.sum("delta").alias("delta")
    )
    w = Window.partitionBy("window").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.withColumn("active", F.sum("delta").over(w)).where(F.col("day") >= sd)
    return running.groupBy("day").pivot("window", list(windows)).agg(F.first("active")).select(
        "day", *[F.col(name).cast("long").alias(name) for name in windows]
    )


def retention(day_sets: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Day-N retention by first-seen day.

    Each (user, active day) contributes to ``(cohort, offset)``; the cohort
    spine (one row per cohort and offset, at most ``days * days / 2`` rows) fills
    offsets where nobody returned with zero.
    """
    s, e = date_lit(start), date_lit(end)
    sets = day_sets.select(F.filter("days", lambda x: (x >= s) & (x <= e)).alias("days")).where(F.size("days") > 0)
    sets = sets.select(F.col("days")[0].alias("cohort_day"), "days")
    retained = (
        sets.select("cohort_day", F.explode("days").alias("day"))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    cohorts = sets.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    spine = cohorts.select(
        "cohort_day", "cohort_size", F.explode(F.sequence(F.lit(0), F.datediff(e, "cohort_day"))).alias("day_offset")
    )
    return spine.join(retained, ["cohort_day", "day_offset"], "left").select(
        "cohort_day",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
    )


def longest_streak(day_sets: DataFrame, key: str = "user_id") -> DataFrame:
    """Longest run of consecutive days per user, earliest run on ties.

    A left fold over the sorted day set, carried in a struct: no explode, no
    window, no extra shuffle.
    """
    init = F.struct(
        F.lit(None).cast("date").alias("prev"),
        F.lit(0).alias("cur_len"),
        F.lit(None).cast("date").alias("cur_start"),
        F.lit(0).alias("best_len"),
        F.lit(None).cast("date").alias("best_start"),
    )

    def step(acc: Column, x: Column) -> Column:
        cont = acc["prev"].isNotNull() & (F.date_add(acc["prev"], 1) == x)
        cur_len = F.when(cont, acc["cur_len"] + 1).otherwise(F.lit(1))
        cur_start = F.when(cont, acc["cur_start"]).otherwise(x)
        better = cur_len > acc["best_len"]
        return F.struct(
            x.alias("prev"),
            cur_len.alias("cur_len"),
            cur_start.alias("cur_start"),
            F.when(better, cur_len).otherwise(acc["best_len"]).alias("best_len"),
            F.when(better, cur_start).otherwise(acc["best_start"]).alias("best_start"),
        )

    folded = F.aggregate("days", init, step)
    return day_sets.where(F.size("days") > 0).select(
        F.col(key),
        folded["best_len"].cast("int").alias("longest_streak"),
        folded["best_start"].alias("streak_start"),
        F.size("days").cast("int").alias("active_days"),
    )
