"""Tests that every job with a SQL definition returns exactly the same rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from boxtally.definitions import definition_files
from boxtally.registry import all_jobs
from tests.comparison import assert_matches_definition

JOBS = all_jobs()
JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if name in definition_files()]

# Jobs that use a different query plan for very large groups.
SPLITTING = [
    "daily_chart_ranks",
    "draft_missed_picks",
    "draft_round_returns",
    "draft_standings",
    "draft_standings_by_day",
    "land_player_game_logs",
    "player_rolling_form",
    "player_team_stints",
    "rest_and_venue_splits",
    "team_standings",
]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Return a future with the comparison result for each selected job.

    Jobs run concurrently because a single small job leaves cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }

    def check_job(name: str) -> None:
        assert_matches_definition(JOBS[name](spark, data_dir), data_dir, name)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_job, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SPLITTING)
def test_large_group_plan_matches_sql_definition(spark, awkward_dir, tiny_limits, name):
    assert_matches_definition(JOBS[name](spark, awkward_dir), awkward_dir, name)
