"""Independent SQL statements of what queries return.

Each ``sql/<name>.sql`` file is plain SQL over the raw tables (as views named
after them), written separately from the DataFrame code as a cross-check.
Queries that must return the same rows as another statement (a stream and
its batch job, a one-day step and the closed form it equals) share it.
"""

from __future__ import annotations

from importlib import resources

# query -> statement whose rows it must equal
SAME_ROWS_AS = {
    "users_cumulated_stream": "users_cumulated_day",
    "daily_activity_run": "activity_bitmap",
    "metric_array_update": "metric_array_backfill",
    "metric_array_stream": "metric_array_backfill",
    "actors_scd2_incremental": "actors_scd2_backfill",
    "actors_yearly_run": "actors_scd2_backfill",
}


def oracle_queries() -> dict[str, str]:
    folder = resources.files("dimfold.plans") / "sql"
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    for query, statement in SAME_ROWS_AS.items():
        out[query] = out[statement]
    return dict(sorted(out.items()))
