"""Tests for basketball ratings, teammate graphs and quarantine outputs.

Results that cannot be expressed in SQL are checked against brute-force implementations.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby

import pytest

from boxtally.definitions import expand_includes
from boxtally.plans.basketball.checks import player_log_validation
from boxtally.plans.basketball.elo import team_elo_ratings
from boxtally.plans.basketball.games import game_results
from boxtally.plans.basketball.ratings import (
    player_impact_ratings,
    team_strength_ratings,
)
from boxtally.plans.basketball.teammates import teammate_pairs, teammate_separation
from tests import brute_force
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.rows import player_line, team_line, write_tables

# One row per team per regular-season game, with its point margin and sign in the game's equation.
GAME_SIDES_SQL = """(
    select league_id, season_year, game_id, team_id,
        (2 * pts - sum(pts) over game)::bigint as margin,
        if(team_id = min(team_id) over game, 1, -1) as sign
    from {{team_lines}}
    where season_type = 'Regular Season'
    window game as (partition by game_id, league_id, season_year)
    qualify count(*) over game = 2 and count(pts) over game = 2
)"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query(data_dir: str, sql: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, expand_includes(sql)))


def compute_reference_elo(data_dir: str) -> list[tuple]:
    team_results_sql = """
        select game_date, game_id, league_id, team_id, (sum(team_id) over game - team_id)::bigint,
            (sign(2 * pts - sum(pts) over game) + 1) / 2
        from {{team_lines}}
        where season_type in ('Regular Season', 'Playoffs')
        window game as (partition by game_id, league_id, game_date)
        qualify count(*) over game = 2 and count(pts) over game = 2
        order by game_date
    """
    ratings, history = defaultdict(lambda: 1500.0), []
    for day, day_results in groupby(
        query(data_dir, team_results_sql), key=lambda row: row[0]
    ):
        day_results = list(day_results)
        prior_ratings = ratings.copy()
        for _, _, league, team, opponent, result in day_results:
            expected = 1 / (
                1
                + 10
                ** (
                    (prior_ratings[league, opponent] - prior_ratings[league, team])
                    / 400
                )
            )
            ratings[league, team] += 20 * (result - expected)
        for _, game, league, team, _, _ in day_results:
            history.append(
                (
                    game,
                    team,
                    league,
                    day,
                    prior_ratings[league, team],
                    ratings[league, team],
                )
            )
    return history


def test_elo_matches_sequential_reference(spark, data_dir):
    assert_same_rows(team_elo_ratings(spark, data_dir), compute_reference_elo(data_dir))


def test_elo_handles_oversized_league_with_skewed_date(spark, tmp_path, tiny_limits):
    days = [*range(12), *[12] * 25, 13, 13, 14]
    rows = [
        team_line(
            100 * league + game,
            team,
            league_id=league,
            pts=game * team % 5,
            game_date=date(2024, 11, 1) + timedelta(day),
        )
        for league, league_days in [(1, days), (2, days[:3])]
        for game, day in enumerate(league_days)
        for team in (game % 3, 3 + game % 4)
    ]
    data_dir = write_tables(tmp_path, team_game_logs=rows)
    assert_same_rows(team_elo_ratings(spark, data_dir), compute_reference_elo(data_dir))


def test_team_strengths_satisfy_margin_equations(spark, data_dir):
    ratings = {
        row[:3]: row[3:] for row in collect_rows(team_strength_ratings(spark, data_dir))
    }
    schedules_sql = f"""
        select league_id, season_year, own.team_id, sum(own.margin)::bigint, list(other.team_id)
        from {GAME_SIDES_SQL} own join {GAME_SIDES_SQL} other using (game_id, league_id, season_year)
        where own.team_id <> other.team_id group by all
    """
    schedules = query(data_dir, schedules_sql)
    assert len(schedules) == len(ratings)
    for league, season, team, margin, opponents in schedules:
        opponent_strength = sum(
            ratings[league, season, opponent][2] - 100 for opponent in opponents
        )
        rating = 100 + (margin + opponent_strength) / (len(opponents) + 1)
        assert ratings[league, season, team] == pytest.approx(
            (len(opponents), margin, rating), 1e-8
        )


def test_player_impacts_match_dense_ridge_regression(spark, data_dir):
    entries_sql = f"""
        select s.league_id, s.season_year, game_id, player_id, sign * mins / 48, sign * margin
        from {GAME_SIDES_SQL} s join {{{{player_lines}}}} using (game_id, team_id)
        where isfinite(mins) and mins > 0
    """
    entries = [(row[:2], *row[2:]) for row in query(data_dir, entries_sql)]
    game_counts = Counter((season, player) for season, _, player, _, _ in entries)
    expected = [
        (*season, player, game_counts[season, player], impact)
        for (season, player), impact in brute_force.ridge(entries, 10).items()
    ]
    assert_same_rows(player_impact_ratings(spark, data_dir), expected, tolerance=1e-5)


def test_separation_follows_paths_across_leagues(spark, tmp_path):
    # Player n plays with n + 1 in league n % 3. Player 0 has the most games in league 0;
    # the leaders of the other leagues have no teammates.
    chain = [
        player_line(n, n + offset, league_id=n % 3)
        for n in range(6)
        for offset in (0, 1)
    ]
    leaders = [player_line(10 + n, n % 3 * 100, league_id=n % 3) for n in range(9)]
    separation_df = teammate_separation(
        spark, write_tables(tmp_path, player_game_logs=chain + leaders)
    )
    assert_same_rows(
        separation_df, [*((n, n, 0) for n in range(7)), (100, 0, 100), (200, 0, 200)]
    )


def test_separation_matches_brute_force_shortest_paths(spark, data_dir):
    edges_sql = """
        select distinct a.player_id, b.player_id
        from {{player_lines}} a join {{player_lines}} b using (game_id, team_id)
    """
    leaders_sql = """
        select player_id, player_id from {{player_lines}} group by league_id, player_id
        qualify row_number() over (partition by league_id order by count(*) desc, player_id) = 1
    """
    paths = brute_force.find_nearest_sources(
        query(data_dir, edges_sql), dict(query(data_dir, leaders_sql))
    )
    expected = [(player, *path) for player, path in paths.items()]
    assert_same_rows(teammate_separation(spark, data_dir), expected)


def test_tiled_teammate_pairs_match_sql_definition(spark, small_dir):
    pairs_df = teammate_pairs(spark, small_dir, tile_players=2)
    assert_matches_definition(pairs_df, small_dir, "teammate_pairs")


def test_each_team_row_is_paired_or_quarantined(spark, awkward_dir, out_dir):
    game_results(spark, awkward_dir, out_dir)
    games_df = spark.read.parquet(f"{out_dir}/games")
    output_keys_df = (
        spark.read.parquet(f"{out_dir}/unpaired_team_lines")
        .select("game_id", "team_id")
        .union(games_df.select("game_id", "home_team_id"))
        .union(games_df.select("game_id", "away_team_id"))
    )
    assert_same_rows(
        output_keys_df,
        query(awkward_dir, "select game_id, team_id from {{team_lines}}"),
    )


def test_each_player_row_is_clean_or_quarantined(spark, small_dir, out_dir):
    key_columns = ["game_id", "player_id", "fetched_at"]
    invalid_keys = set(
        collect_rows(
            player_log_validation(spark, small_dir, out_dir).select(key_columns)
        )
    )
    source_keys = query(
        small_dir, f"select distinct {', '.join(key_columns)} from player_game_logs"
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/checked_player_lines").select(
            *key_columns, "verdict"
        ),
        [
            (*key, "quarantined" if key in invalid_keys else "clean")
            for key in source_keys
        ],
    )
