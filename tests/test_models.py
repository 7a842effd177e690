"""Tests for the ML jobs: accuracy on held-out rows and no leakage of future data."""

from __future__ import annotations

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from boxtally.definitions import expand_includes
from boxtally.plans.models.anomalies import gross_anomaly_scores
from boxtally.plans.models.gross import gross_forecast
from boxtally.plans.models.scoring import player_scoring_projection
from boxtally.plans.models.styles import (
    FEATURES,
    player_archetypes,
    similar_player_seasons,
)
from boxtally.plans.models.winners import game_winner_forecast
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.rows import chart_run, player_line, snapshot, team_line, write_tables

# (forecast job, prediction column, SQL definition of the remaining columns)
FORECASTS = [
    (gross_forecast, "predicted_gross", "forecast_titles"),
    (game_winner_forecast, "home_win_probability", "forecast_games"),
    (player_scoring_projection, "projected_ppg", "projected_players"),
]


def copy_with_replaced_column(
    tmp_path, data_dir: str, table: str, replacement: str
) -> str:
    """Copy the forecast input tables, replacing one column with a SQL expression."""
    projections = {"movie_ratings": "*", table: f"* replace ({replacement})"}
    tables = {
        name: run_sql(data_dir, f"select {columns} from {name}").to_pylist()
        for name, columns in projections.items()
    }
    return write_tables(tmp_path, **tables)


def profiles(data_dir: str) -> tuple[list[tuple], np.ndarray]:
    rows = collect_rows(
        run_sql(data_dir, expand_includes("from {{style_profiles}} order by all"))
    )
    return [row[:3] for row in rows], np.array([row[3:] for row in rows])


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("forecast", "learned", "definition"), FORECASTS)
def test_forecast_returns_finite_non_negative_prediction_for_every_row(
    spark, request, tables, forecast, learned, definition
):
    data_dir = request.getfixturevalue(tables)
    result_df = forecast(spark, data_dir)
    assert_matches_definition(result_df.drop(learned), data_dir, definition)
    assert all(
        0 <= value < math.inf for (value,) in collect_rows(result_df.select(learned))
    )


def test_gross_forecast_beats_median_growth_baseline(spark, large_dir, out_dir):
    result_df = gross_forecast(spark, large_dir, out_dir)
    assert_matches_definition(
        result_df.drop("predicted_gross"), large_dir, "forecast_titles"
    )
    growth_sql = "select median(actual_gross / early_gross) from {{title_weeks}} where is_training"
    ((median_growth,),) = collect_rows(run_sql(large_dir, expand_includes(growth_sql)))
    early_gross, actual, predicted = np.array(
        [row[2:] for row in collect_rows(result_df)]
    ).T
    model_error, baseline_error = (
        np.abs(np.log(estimate / actual)).mean()
        for estimate in (predicted, early_gross * median_growth)
    )
    assert model_error <= 0.95 * baseline_error
    report_df = spark.read.parquet(f"{out_dir}/gross_forecast/report")
    assert_same_rows(report_df, [(len(actual), model_error, baseline_error)])
    assert LinearRegressionModel.load(f"{out_dir}/gross_forecast/model").numFeatures


def test_winner_forecast_beats_home_win_rate_baseline(spark, large_dir, out_dir):
    result_df = game_winner_forecast(spark, large_dir, out_dir)
    home_won, probability = np.array(
        collect_rows(result_df.select("home_won", "home_win_probability"))
    ).T
    report = spark.read.parquet(f"{out_dir}/game_winner_forecast/report").first()
    assert report.model_error == pytest.approx(
        -np.log(np.where(home_won, probability, 1 - probability)).mean()
    )
    assert report.model_error <= 0.99 * report.baseline_error
    assert LogisticRegressionModel.load(
        f"{out_dir}/game_winner_forecast/model"
    ).numFeatures


def test_scoring_projection_beats_previous_season_baseline(spark, large_dir, out_dir):
    result_df = player_scoring_projection(spark, large_dir, out_dir)
    previous, actual, projected = np.array(
        [row[1:] for row in collect_rows(result_df)]
    ).T
    model_rmse, baseline_rmse = (
        np.sqrt(((estimate - actual) ** 2).mean()) for estimate in (projected, previous)
    )
    assert model_rmse < baseline_rmse
    report_df = spark.read.parquet(f"{out_dir}/player_scoring_projection/report")
    assert_same_rows(report_df, [(len(actual), model_rmse, baseline_rmse)])


def test_gross_forecast_ignores_revenue_after_first_week(spark, tmp_path):
    training_rows = [
        row
        for i in range(20)
        for row in chart_run(f"Past {i}", date(2025, 1, 1), 28, 1e6, 2 + i)
    ]
    original_rows = chart_run("New", date(2025, 3, 7), 28, 1e6, 5)
    restated_rows = original_rows[:7] + [
        {**row, "worldwide": "$999,999,999"} for row in original_rows[7:]
    ]
    forecasts = [
        gross_forecast(
            spark,
            write_tables(tmp_path / name, chart_snapshots=training_rows + holdout_rows),
        ).first()
        for name, holdout_rows in [
            ("as scraped", original_rows),
            ("restated", restated_rows),
        ]
    ]
    assert forecasts[0].predicted_gross == pytest.approx(forecasts[1].predicted_gross)
    assert forecasts[0].predicted_gross == pytest.approx(
        forecasts[0].actual_gross, rel=0.2
    )


def test_winner_forecast_ignores_results_on_or_after_game_date(
    spark, sample_dir, tmp_path
):
    flip_condition = "season_year >= '2024-25' and game_date >= '2025-01-01'"
    flipped_dir = copy_with_replaced_column(
        tmp_path,
        sample_dir,
        "team_game_logs",
        f"if({flip_condition}, -pts, pts) as pts",
    )
    through_first_flip_sql = f"""
        select game_id from team_game_logs
        where game_date <= (select min(game_date) from team_game_logs where {flip_condition})
    """
    game_ids = {
        game_id
        for (game_id,) in collect_rows(run_sql(sample_dir, through_first_flip_sql))
    }
    before, after = (
        [row for row in collect_rows(result_df.drop("home_won")) if row[0] in game_ids]
        for result_df in (
            game_winner_forecast(spark, data_dir)
            for data_dir in (sample_dir, flipped_dir)
        )
    )
    assert before
    assert_same_rows(before, after, tolerance=1e-7)


def test_winner_forecast_predicts_even_odds_without_history(spark, tmp_path):
    rows = [
        team_line(day, team, matchup=matchup, pts=team, game_date=date(2024, 11, day))
        for day in (1, 2)
        for team, matchup in [(1, "A vs. B"), (2, "B @ A")]
    ]
    result_df = game_winner_forecast(spark, write_tables(tmp_path, team_game_logs=rows))
    assert collect_rows(result_df.select("home_win_probability")) == [(0.5,), (0.5,)]


def test_scoring_projection_ignores_target_season(spark, sample_dir, tmp_path):
    doubled_pts_expr = "if(season_year >= '2024-25', 2 * pts, pts) as pts"
    before, after = (
        collect_rows(player_scoring_projection(spark, data_dir).drop("actual_ppg"))
        for data_dir in (
            sample_dir,
            copy_with_replaced_column(
                tmp_path, sample_dir, "player_game_logs", doubled_pts_expr
            ),
        )
    )
    assert before
    assert_same_rows(before, after)


def test_archetype_clusters_are_compact_and_converged(spark, sample_dir, out_dir):
    keys, points = profiles(sample_dir)
    assignments = sorted(collect_rows(player_archetypes(spark, sample_dir, out_dir)))
    assert [row[:3] for row in assignments] == keys
    labels = np.array([row[3] for row in assignments])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    saved_centroids_df = (
        spark.read.parquet(f"{out_dir}/archetypes")
        .orderBy("archetype")
        .select(*FEATURES)
    )
    assert np.array(collect_rows(saved_centroids_df)) == pytest.approx(
        centroids, abs=0.01
    )


@pytest.mark.parametrize("styles", [[], [3], [3] * 30 + [4, 500, 100_000]])
def test_archetypes_and_neighbours_handle_few_distinct_profiles(
    spark, tmp_path, styles
):
    rows = [
        player_line(game, player, **dict.fromkeys(FEATURES, 1) | {"pts": pts})
        for player, pts in enumerate(styles)
        for game in range(5)
    ]
    data_dir = write_tables(tmp_path, player_game_logs=rows)
    archetypes = collect_rows(player_archetypes(spark, data_dir).select("archetype"))
    assert (len(archetypes), len(set(archetypes))) == (len(styles), len(set(styles)))
    assert similar_player_seasons(spark, data_dir).count() == len(styles) * min(
        5, len(styles) - 1
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_similar_seasons_are_nearest_neighbours_from_other_players(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    keys, points = profiles(data_dir)
    expected = []
    for (player, season, _), point in zip(keys, points, strict=True):
        distances = np.linalg.norm(points - point, axis=1).tolist()
        candidates = sorted(
            (distance, *key[:2])
            for distance, key in zip(distances, keys)
            if key[0] != player
        )
        for rank, (distance, *neighbour_key) in enumerate(candidates[:5], start=1):
            expected.append((player, season, rank, *neighbour_key, distance))
    assert_same_rows(similar_player_seasons(spark, data_dir), expected)


def test_anomaly_scores_flag_only_injected_errors(spark, tmp_path):
    # Both the chart runs and the injected digit errors are synthetic.
    rng, rows, injected_errors = Random(0), [], set()
    for i in range(150):
        release_date = date(2025, 1, 1) + timedelta(i % 30)
        title_rows = chart_run(
            f"Film {i}", release_date, 40, 10 ** rng.uniform(4, 9), i % 9 + 4
        )
        if i % 2:
            bad_row = rng.choice(title_rows)
            bad_row["worldwide"] = rng.choice(
                [bad_row["worldwide"] + "0", bad_row["worldwide"][:-1]]
            )
            injected_errors.add((bad_row["release_group"], bad_row["scraped_date"]))
        rows += title_rows
    rows += [
        snapshot("Alone"),
        snapshot("Alone"),
        snapshot(None),
        snapshot("Unread", "-"),
    ]
    rows += [
        snapshot("Untitled", f"${7**n}", day) for n in range(9) for day in range(1, 9)
    ]
    for i in range(5):
        title_rows = chart_run("Shared", date(2025, 1, 3 + i), 40, 2000 * 15**i, 8)
        if i == 1:
            title_rows[20]["worldwide"] += "0"
            injected_errors.add(("Shared", title_rows[20]["scraped_date"]))
        rows += title_rows

    scores = gross_anomaly_scores(
        spark, write_tables(tmp_path, chart_snapshots=rows)
    ).toPandas()
    assert scores.row_count.sum() == len(rows) - 2
    assert scores.anomaly_score.between(0, 1).all()
    flagged = scores[scores.anomaly_score > 0.5]
    assert set(zip(flagged.title, flagged.scraped_date)) == injected_errors
    assert len(flagged) == len(injected_errors)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_parseable_amount_gets_one_anomaly_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    amounts_sql = """
        select release_year, release_group, scraped_date, worldwide_amount, count(*)
        from {{snapshot_amounts}}
        where release_group is not null and worldwide_amount is not null group by all
    """
    scored_rows = collect_rows(gross_anomaly_scores(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in scored_rows],
        collect_rows(run_sql(data_dir, expand_includes(amounts_sql))),
    )
    assert all(0 <= row[-1] <= 1 for row in scored_rows)
