"""Tests for team, player and fetch reports against hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparison import assert_same_rows, run_jobs_concurrently
from tests.rows import (
    FIRST_FETCH,
    SECOND_FETCH,
    index_entry,
    player_line,
    response,
    team_line,
    write_tables,
)

SEASON, REGULAR = "2024-25", "Regular Season"


def nov(day: int) -> date:
    return date(2024, 11, day)


def game(
    game_id: int, day: int, home: tuple[int, int], away: tuple[int, int], **overrides
) -> list:
    """Build both team rows of a game from (team, points) pairs, with 100 possessions each."""
    common_fields = {
        "game_date": nov(day),
        "fga": 80,
        "fta": 25,
        "oreb": 5,
        "tov": 14,
        **overrides,
    }
    return [
        team_line(
            game_id,
            team,
            pts=pts,
            wl="W" if pts > opponent_pts else "L",
            matchup=matchup,
            **common_fields,
        )
        for (team, pts), (_, opponent_pts), matchup in (
            (home, away, "A vs. B"),
            (away, home, "B @ A"),
        )
    ]


def star_player_line(game_id: int, day: int, pts: int | None, **overrides) -> dict:
    return player_line(
        game_id, 7, game_date=nov(day), pts=pts, fetched_at=SECOND_FETCH, **overrides
    )


# All API responses are synthetic, including the malformed ones.
PLAYER_LOG_JSON = '[{"GAME_ID": 1.0, "PLAYER_ID": "7", "MIN": 2, "PTS": 7.5, "STARTER": true, "NEW": 1}]'
PLAYER_INDEX_JSON = '[{"PERSON_ID": 7, "JERSEY_NUMBER": 0, "NICKNAMES": ["Ace"], "BIRTHPLACE": {"TOWN": "X"}}]'

TABLES = {
    "team_game_logs": [
        *game(1, 1, (1, 12), (2, 10)) * 2,
        *game(2, 2, (2, 10), (1, 20)),
        *game(3, 6, (1, 5), (2, 30), tov=None),
        *game(11, 20, (1, 9), (2, 8), season_type="Playoffs"),
        *game(12, 21, (2, 9), (1, 8), season_type="Playoffs"),
        *game(13, 25, (3, 9), (1, 8), season_type="Playoffs"),
    ],
    "player_game_logs": [
        player_line(1, 7, pts=99),
        player_line(1, 8, team_id=2),
        *[star_player_line(1, 1, 12, reb=10, fgm=5, fga=10)] * 2,
        *(
            star_player_line(2, 2, 20, fgm=9),
            star_player_line(3, 6, 30, team_id=2, mins=0.0),
            star_player_line(4, 9, None),
        ),
        *(star_player_line(5, 10, 4), star_player_line(6, 18, 4)),
    ],
    "player_index": [
        index_entry(
            7, season_year="2023-24", player_last_name="Old", fetched_at=SECOND_FETCH
        ),
        index_entry(
            7,
            player_last_name="Star",
            player_position="G",
            country="Peru",
            height="6-7",
        ),
    ],
    "stats_responses": [
        response(1, "<html>", endpoint="playergamelogs"),
        response(
            2, PLAYER_LOG_JSON, endpoint="playergamelogs", request_id=1, attempt=2
        ),
        response(3, "[]", endpoint="playergamelogs"),
        response(4, PLAYER_INDEX_JSON, endpoint="playerindex", season_type=None),
        response(5, "[]", http_status=500),
        response(6, None, http_status=None, request_id=5, attempt=2),
    ],
}

EXPECTED = {
    "player_log_corrections": [
        (SEASON, REGULAR, SECOND_FETCH, *change, *rebounds, None, None)
        for *change, rebounds in [
            (1, 7, "changed", 99, 12, (None, 10)),
            (1, 8, "removed", 10, None, (None, None)),
            *(
                (n, 7, "added", None, pts, (None, None))
                for n, pts in enumerate([20, 30, None], 2)
            ),
            *((n, 7, "added", None, 4, (None, None)) for n in (5, 6)),
        ]
    ],
    "player_team_stints": [
        (7, 1, 1, nov(1), nov(2), 2, 2),
        (7, 2, 2, nov(6), nov(6), 1, 1),
        (7, 3, 1, nov(9), nov(18), 3, None),
        (8, 1, 2, nov(1), nov(1), 1, None),
    ],
    "box_score_reconciliation": [
        (1, 1, "mismatch", 1, 12, 12, None, 10, None, None),
        *(
            (n, 1, "no_team_row", 1, None, pts, *[None] * 4)
            for n, pts in [(4, None), (5, 4)]
        ),
        (6, 1, "no_team_row", 1, None, 4, None, None, None, None),
        *(
            (game_id, team, "no_player_rows", 0, pts, *[None] * 5)
            for game_id, team, pts in [
                *((2, 2, 10), (3, 1, 5), (11, 1, 9), (11, 2, 8)),
                *((12, 2, 9), (12, 1, 8), (13, 3, 9), (13, 1, 8)),
            ]
        ),
    ],
    "team_standings": [
        (1, SEASON, 1, 2, 1, 2 / 3, 1, 0.0, 2, 1),
        (1, SEASON, 2, 1, 2, 1 / 3, 2, 1.0, 1, 2),
    ],
    "team_efficiency": [
        (1, SEASON, 1, 2, 32, 20, 100.0, 16.0, 10.0),
        (1, SEASON, 2, 2, 20, 32, 100.0, 10.0, 16.0),
    ],
    "rest_and_venue_splits": [
        *(
            (SEASON, "home", "first", 1, 1, 1.0, 12.0),
            (SEASON, "away", "first", 1, 0, 0.0, 10.0),
        ),
        *(
            (SEASON, "home", "0", 1, 0, 0.0, 10.0),
            (SEASON, "away", "0", 1, 1, 1.0, 20.0),
        ),
        *(
            (SEASON, "home", "3+", 1, 0, 0.0, 5.0),
            (SEASON, "away", "3+", 1, 1, 1.0, 30.0),
        ),
    ],
    "playoff_series": [
        (1, SEASON, 1, 2, 2, 1, 1, nov(20), nov(21), None, False),
        (1, SEASON, 1, 3, 1, 0, 1, nov(25), nov(25), 3, True),
    ],
    "player_season_stats": [
        (7, SEASON, REGULAR, 6, 2, 100.0, 70, 10, None, 14.0, 0.5, 1),
        (8, SEASON, REGULAR, 1, 1, 20.0, 10, None, None, 10.0, None, 0),
    ],
    "player_careers": [
        (7, 1, 6, 70, 30, "Star", "G", "Peru", 79, True),
        (8, 1, 1, 10, 10, None, None, None, None, False),
    ],
    "player_rolling_form": [
        (1, 8, SEASON, 1, None, None, 0, 0),
        (1, 7, SEASON, 1, None, None, 0, 0),
        (2, 7, SEASON, 2, 12.0, 20.0, 12, 1),
        (3, 7, SEASON, 3, 16.0, 20.0, 32, 2),
        (4, 7, SEASON, 4, 62 / 3, 40 / 3, 62, 2),
        (5, 7, SEASON, 5, 62 / 3, 15.0, 62, 2),
        (6, 7, SEASON, 6, 16.5, 16.0, 66, 0),
    ],
    "season_leaders": [(1, SEASON, "pts", 7, 1, 5, 70, 14.0)],
    "fetch_retry_report": [
        ("playergamelogs", SEASON, 2, 3, 1, 1, 0, 1, 1, 1),
        ("playerindex", SEASON, 1, 1, 0, 0, 0, 0, 0, 1),
        ("teamgamelogs", SEASON, 1, 2, 2, 0, 1, 0, 0, 0),
    ],
    "fetch_retry_queue": [
        (5, "teamgamelogs", SEASON, REGULAR, 2, 2, "timeout", FIRST_FETCH)
    ],
    "json_player_logs_land": [
        (1, 1, 2024, "regular_season", 1, None, None, None, 2.0, None, True)
    ],
    "json_player_index_land": [
        (4, 1, 2024, 7, None, None, None, None, "X", ["Ace"], None)
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("league"), **TABLES)
    return run_jobs_concurrently(
        spark, [*EXPECTED, "lake_partition_manifest"], data_dir
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_manifest_lists_expected_partitions_with_latest_fetch(results):
    manifest = results["lake_partition_manifest"].result()
    assert len(manifest) == 395
    assert (
        "playerindex/season=1999",
        "playerindex",
        1999,
        "1999-00",
        None,
        0,
        None,
        0,
    ) in manifest
    assert {row[0]: row[5:] for row in manifest if row[5]} == {
        "teamgamelogs/season=2024/season_type=regular_season": (1, FIRST_FETCH, 8),
        "teamgamelogs/season=2024/season_type=playoffs": (1, FIRST_FETCH, 6),
        "playergamelogs/season=2024/season_type=regular_season": (2, SECOND_FETCH, 7),
        "playerindex/season=2023": (1, SECOND_FETCH, 1),
        "playerindex/season=2024": (1, FIRST_FETCH, 1),
    }
