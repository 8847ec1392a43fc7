"""Each query with an SQL statement of its result matches DuckDB on the same tables."""

import pytest

from dimfold.plans import activity, actors, facts, graph, web
from dimfold.plans.oracles import oracle_queries

from helpers import assert_same, duck, duck_rows, spark_rows

# query name -> function of (spark, source_dir) that returns the same rows
QUERIES = {
    "activity_bitmap": activity.activity_bitmap,
    "activity_bitmap_lag1": activity.activity_bitmap_lag1,
    "activity_active_counts": activity.activity_active_counts,
    "activity_weekly_rollup": activity.activity_weekly_rollup,
    "activity_growth_accounting": activity.activity_growth_accounting,
    "player_team_scd2": facts.player_team_history,
    "activity_retention": activity.activity_retention,
    "activity_longest_streak": activity.activity_longest_streak,
    "users_cumulated_day": activity.datelists,
    "metric_array_backfill": activity.metric_arrays,
    "metric_array_unpadded": activity.metric_array_unpadded,
    "metric_array_lengths": activity.metric_array_lengths,
    "metric_array_rollup": activity.metric_array_rollup,
    "metric_array_rollup_3day": activity.metric_array_rollup_3day,
    "top_users_by_hits": web.top_users_by_hits,
    "web_events_out_of_window": web.web_events_out_of_window,
    "web_sessions": web.web_sessions,
    "web_events_host_conform": web.web_events_host_conform,
    "actor_name_conflicts": actors.actor_name_conflicts,
    "actor_films_repeated_rows": actors.actor_films_repeated_rows,
    "actors_scd0_first": actors.actors_scd0_first,
    "actors_scd1_latest": actors.actors_scd1_latest,
    "actors_class_distribution": actors.actors_class_distribution,
    "actors_scd2_backfill": actors.actors_scd2,
    "teams_key_violations": facts.teams_key_violations,
    "start_position_enum_violations": facts.start_position_enum_violations,
    "team_season_standings": facts.team_season_standings,
    "fact_key_violations": facts.fact_key_violations,
    "fact_additivity_check": facts.fact_additivity_check,
    "fact_player_season_totals": facts.fact_player_season_totals,
    "fact_points_reconciliation": facts.fact_points_reconciliation,
    "actors_class_transitions": actors.actors_class_transitions,
    "actors_scd3_original_current": actors.actors_scd3_original_current,
    "graph_vertex_counts": graph.graph_vertex_counts,
    "graph_player_degree": graph.graph_player_degree,
    "graph_top_players": graph.graph_top_players,
    "game_details_dedupe": facts.game_details_dedupe,
    "fact_game_details_load": facts.fact_rows,
    "actors_history_flatten": actors.actors_history_flatten,
    "actors_scd2_point_in_time": actors.actors_scd2_point_in_time,
    "users_cumulated_backfill": activity.datelist_snapshots,
}

SQL = {name: sql for name, sql in oracle_queries().items() if name in QUERIES}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_matches_sql(spark, request, name, which):
    source = request.getfixturevalue(which)
    con = duck(source)
    cols, expected = duck_rows(con, SQL[name])
    df = QUERIES[name](spark, source)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same(spark_rows(df), expected, name)
