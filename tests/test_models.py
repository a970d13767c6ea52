"""Test ratings against brute force, models on held-out seasons and sketches against exact values."""

import math
import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.models import queries
from pitwall.warehouse.store import Warehouse
from pitwall.warehouse.tables import (
    LAP_TIMES,
    LOOKUP_NAMES,
    RACE_RESULTS,
    RACE_SESSIONS,
    RACE_WEATHER,
    RACES,
)
from tests.support import assert_same_rows, rows_of

LAPS_WITH_RACE_SQL = """
    lap_times JOIN race_sessions USING (session_id) JOIN races USING (race_id)
    LEFT JOIN lookup_names kinds ON kinds.name_id = session_type_id
    LEFT JOIN lookup_names tyres ON tyres.name_id = compound_id
    WHERE lap_time_ms IS NOT NULL
"""


def reference_driver_strengths(results, drivers):
    finishers_by_race = defaultdict(list)
    for _, race, driver, _, _, position in results:
        if position is not None:
            finishers_by_race[race].append((driver, position))
    weights = np.zeros((drivers, drivers))
    wins = np.ones(drivers)
    for finishers in finishers_by_race.values():
        for (driver_a, position_a), (driver_b, position_b) in permutations(
            finishers, 2
        ):
            weights[driver_a, driver_b] += 1 / (len(finishers) - 1)
            wins[driver_a] += (
                (np.sign(position_b - position_a) + 1) / 2 / (len(finishers) - 1)
            )
    strength = np.ones(drivers)
    for _ in range(10_000):
        pairwise_sums = (weights / np.add.outer(strength, strength)).sum(axis=1)
        strength = wins / (pairwise_sums + 2 / (strength + 1))
    return {
        driver: strength[driver] for driver in range(drivers) if weights[driver].any()
    }


def test_driver_strengths_match_pairwise_reference_fit(spark, folder_of):
    rng = random.Random(1)
    lineups = [sorted(rng.sample(range(30), rng.randint(2, 8))) for _ in range(60)]
    # Edge cases: a huge race, a one-sided pairing, a duplicate entry and a single-driver race.
    lineups += [list(range(120)), *[[120, 121]] * 40, [5, 5, 6], [122]]
    entries = [
        (
            race,
            driver,
            rng.choice([index + 1] * 8 + [3, None]) if driver < 120 else index + 1,
        )
        for race, lineup in enumerate(lineups)
        for index, driver in enumerate(lineup)
    ]
    results = [
        (n, race, driver, 1, 1, pos) for n, (race, driver, pos) in enumerate(entries)
    ]
    ratings_df = queries.driver_strength(spark, folder_of(race_results=results))
    expected = reference_driver_strengths(results, drivers=123)
    assert dict(rows_of(ratings_df, "driver_id", "strength")) == pytest.approx(
        expected, rel=0.005
    )


@pytest.mark.parametrize(("field", "races"), [(2, 30), (1000, 2)])
def test_driver_strengths_are_accurate_for_small_and_large_races(
    spark, folder_of, field, races
):
    entries = [(race, driver) for race in range(races) for driver in range(field)]
    results = [
        (n, race, driver, 1, 1, driver + 1) for n, (race, driver) in enumerate(entries)
    ]
    ratings_df = queries.driver_strength(spark, folder_of(race_results=results))
    strength = np.array(rows_of(ratings_df, "driver_id", "strength"))[:, 1]
    wins = 1 + races * np.arange(field)[::-1] / (field - 1)
    expected = np.ones(field)
    for _ in range(100 * races):
        pairwise_sums = (1 / np.add.outer(expected, expected)).sum(axis=1) - 1 / (
            2 * expected
        )
        expected = wins / (races / (field - 1) * pairwise_sums + 2 / (expected + 1))
    assert strength == pytest.approx(expected, rel=0.005)


def test_pace_factors_match_dense_least_squares(spark, folder_of):
    rng = random.Random(2)
    num_sessions, num_drivers = 40, 30
    pairs = {(0, driver) for driver in range(25)} | {(39, 29)}
    pairs |= {
        (session, (session + step) % 29)
        for session in range(1, 39)
        for step in range(3)
    }
    best = {
        (s, d): int(rng.gauss(1, 0.01) * (60_000 + 900 * s) * (1 + d / 200))
        for s, d in pairs
    }
    times = [
        (*pair, ms)
        for pair in pairs
        for ms in (best[pair], best[pair], 999_999, 0, None)
    ]
    laps = [
        (lap_id, session, driver, 1, ms)
        for lap_id, (session, driver, ms) in enumerate(times)
    ]

    design_matrix = np.zeros((len(best) + num_drivers, num_sessions + num_drivers))
    for row, (session, driver) in enumerate(best):
        design_matrix[row, [session, num_sessions + driver]] = 1
    design_matrix[len(best) :, num_sessions:] = np.eye(num_drivers)
    targets = [*map(math.log, best.values()), *[0] * num_drivers]
    expected = dict(
        enumerate(np.exp(np.linalg.lstsq(design_matrix, targets)[0][num_sessions:]))
    )

    pace_df = queries.adjusted_driver_pace(spark, folder_of(lap_times=laps))
    assert dict(rows_of(pace_df, "driver_id", "pace_factor")) == pytest.approx(
        expected, rel=0.0003
    )


def test_percentiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir, sample_db
):
    groups = sample_db.sql(
        f"""SELECT season, kinds.name, tyres.name, list(lap_time_ms ORDER BY lap_time_ms)
        FROM {LAPS_WITH_RACE_SQL} AND kinds.name IS NOT NULL AND tyres.name IS NOT NULL GROUP BY ALL"""
    )
    exact = {row[:3]: row[3] for row in groups.fetchall()}
    estimated = rows_of(queries.lap_time_percentiles(spark, sample_dir))
    assert {row[:3]: row[3] for row in estimated} == {
        key: len(ms) for key, ms in exact.items()
    }
    for row in estimated:
        times = np.array(exact[row[:3]])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:], strict=True):
            ranks = np.flatnonzero(times == estimate) + 1
            assert np.abs(ranks - quantile * len(times)).min() <= 0.002 * len(times) + 1


def test_approx_driver_counts_are_close_to_exact_counts(spark, sample_dir, sample_db):
    exact = sample_db.sql(
        f"""SELECT tyres.name, coalesce(season::VARCHAR, 'all'), count(*), count(DISTINCT driver_id)
        FROM {LAPS_WITH_RACE_SQL} AND tyres.name IS NOT NULL GROUP BY tyres.name, ROLLUP (season)"""
    )
    estimated = rows_of(queries.approx_tyre_drivers(spark, sample_dir))
    for estimate, expected in zip(estimated, sorted(exact.fetchall()), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_lap_time_model_beats_median_baseline_without_target_leakage(
    spark, sample_dir, sample_db, tmp_path
):
    race_laps = f"{LAPS_WITH_RACE_SQL} AND kinds.name = 'R'"
    held_out = sample_db.sql(
        f"SELECT lap_id, session_id FROM {race_laps} AND season >= 2023"
    )
    lap_ids, session_ids = zip(*held_out.fetchall(), strict=True)
    train_median = sample_db.sql(
        f"SELECT median(lap_time_ms) FROM {race_laps} AND season < 2023"
    )
    predictions = rows_of(queries.lap_time_model(spark, sample_dir))
    ids, actual, predicted = np.array(predictions).T
    assert list(ids) == sorted(lap_ids)
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    baseline_error = np.median(np.abs(actual - train_median.fetchall()[0][0]))
    assert np.median(np.abs(actual - predicted)) < 0.25 * baseline_error

    original = Warehouse(spark, sample_dir)
    modified = original.copy_to(
        str(tmp_path), [LOOKUP_NAMES, RACES, RACE_SESSIONS, RACE_WEATHER]
    )
    factor = F.when(F.col("session_id").isin(set(session_ids)), 2).otherwise(1)
    scaled_cols = {
        name: F.col(name) * factor for name in LAP_TIMES.columns if name.endswith("_ms")
    }
    modified.append(LAP_TIMES, original.read(LAP_TIMES).withColumns(scaled_cols))
    rerun_rows = rows_of(
        queries.lap_time_model(spark, modified.root), "lap_id", "predicted_ms"
    )
    assert_same_rows(
        rerun_rows, [(lap_id, prediction) for lap_id, _, prediction in predictions]
    )


@pytest.mark.parametrize("stoppages", [0, 250])
def test_lap_time_model_fits_races_much_slower_than_qualifying(
    spark, folder_of, stoppages
):
    times = [(1, 80_000), (3, 100_000), *[(2, 108_000)] * 2500, *[(4, 135_000)] * 2500]
    times += [(2, 600_000)] * stoppages
    data_dir = folder_of(
        lookup_names=[(1, "session_type", "Q"), (2, "session_type", "R")],
        races=[(1, 1, 2022, 1), (2, 1, 2024, 1)],
        race_sessions=[(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 2, 2)],
        lap_times=[
            (n, session, 1, 2 + n % 50, ms) for n, (session, ms) in enumerate(times)
        ],
    )
    predicted = [
        ms for (ms,) in rows_of(queries.lap_time_model(spark, data_dir), "predicted_ms")
    ]
    assert predicted == pytest.approx([135_000] * 2500, rel=0.005)


def test_podium_model_beats_base_rate_without_leaking_current_or_future_results(
    spark, sample_dir, sample_db, tmp_path
):
    starts = "race_results JOIN races USING (race_id) WHERE grid > 0"
    rate_sql = f"SELECT avg(coalesce(position <= 3, false)::INT) FROM {starts} AND season < 2023"
    predictions = rows_of(queries.podium_model(spark, sample_dir))
    _, labels, probabilities = np.array(predictions, dtype=float).T
    baseline_error = np.mean((labels - sample_db.sql(rate_sql).fetchall()[0][0]) ** 2)
    assert np.mean((labels - probabilities) ** 2) < 0.8 * baseline_error
    assert ((probabilities >= 0) & (probabilities <= 1)).all()

    original = Warehouse(spark, sample_dir)
    modified = original.copy_to(str(tmp_path), [RACES])
    reversed_position = F.expr(
        "if(season * 100 + round >= 202302, 22 - position, position)"
    )
    results_df = original.read(RACE_RESULTS).join(original.read(RACES), "race_id")
    modified.append(RACE_RESULTS, results_df.withColumn("position", reversed_position))
    early = sample_db.sql(
        f"SELECT result_id FROM {starts} AND season = 2023 AND round <= 2"
    )
    unaffected = {result_id for (result_id,) in early.fetchall()}
    rerun_rows = rows_of(queries.podium_model(spark, modified.root))
    assert unaffected
    assert_same_rows(
        *(
            [row[::2] for row in rows if row[0] in unaffected]
            for rows in (rerun_rows, predictions)
        )
    )


def test_models_predict_without_training_data(spark, folder_of):
    data_dir = folder_of(
        lookup_names=[(1, "session_type", "R")],
        races=[(1, 1, 2024, 1)],
        race_sessions=[(1, 1, 1)],
        lap_times=[(1, 1, 1, None, 75_000)],
        race_results=[(1, 1, 1, 1, 1, None), (2, 1, 2, 1, 15, 2), (3, 1, 3, 1, 0, 1)],
    )
    assert_same_rows(
        queries.lap_time_model(spark, data_dir).collect(), [(1, 75_000, 90_000)]
    )
    pole_starter, back_starter = rows_of(queries.podium_model(spark, data_dir))
    assert (pole_starter[:2], back_starter[:2]) == ((1, False), (2, True))
    assert 0 < back_starter[2] < pole_starter[2] < 1


def test_weather_clusters_are_compact_and_assigned_by_nearest_centroid(
    spark, sample_dir
):
    rows = np.array(rows_of(queries.weather_regimes(spark, sample_dir)))
    means = rows[:, 1:4]
    regime = rows[:, 4].astype(int)
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    assert set(regime) == {0, 1, 2, 3}
    centroids = np.array(
        [points[regime == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == regime) >= 0.98
    assert ((points - centroids[regime]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_regimes_group_identical_weather_and_are_numbered_coldest_first(
    spark, folder_of
):
    observations = [
        (race, race, "t", 30.0 - 20 * (race % 2), 5.0, 0.0) for race in range(4)
    ]
    data_dir = folder_of(race_weather=[*observations, (9, 9, "t", 20.0, None, 0.0)])
    regimes = rows_of(queries.weather_regimes(spark, data_dir), "race_id", "regime")
    assert regimes == [(0, 1), (1, 0), (2, 1), (3, 0)]


def test_lap_anomalies_flags_only_injected_anomalies(spark, folder_of):
    rng = random.Random(4)
    normal_sectors = [
        [round(rng.gauss(30_000, 150)) for _ in range(3)] for _ in range(200)
    ]
    laps = [
        (n, 1, n % 10, n, sum(sectors), *sectors)
        for n, sectors in enumerate(normal_sectors)
    ]
    laps += [
        (1001, 1, 1, 1, 400_000, 30_000, 340_000, 30_000),
        (1002, 1, 1, 1, 60_000, 20_000, 20_000, 20_000),
        (1003, 1, 1, 1, 90_000, 38_000, 26_000, 26_000),
        (1004, 1, 1, 1, 90_000, 30_000, 30_000, 30_200),
        (1005, 2, 1, 1, 150_000),
        (1006, 1, 1, None, 90_100),
        (1007, 99, 1, 1, 0),
        (1008, 1, 1, 1, None),
        (1009, 1, 1, 1, None, 30_000, 30_000, 30_000),
        (1010, 98, 1, 1, None, 30_000),
    ]
    data_dir = folder_of(
        lookup_names=[(1, "session_type", "R")],
        races=[(1, 1, 2024, 1, None, None, 7), (2, 1, 2024, 2, None, None, 7)],
        race_sessions=[(1, 1, 1), (2, 2, 1)],
        lap_times=laps,
    )
    scored = rows_of(
        queries.lap_anomalies(spark, data_dir), "lap_id", "finding", "anomaly_score"
    )
    assert len(scored) == len(laps)
    assert all(math.isfinite(score) for _, _, score in scored)
    assert [(lap_id, finding) for lap_id, finding, _ in scored if finding] == [
        (1001, "slow_lap"),
        (1002, "fast_lap"),
        (1003, "sector_pattern"),
        (1004, "timing_fault"),
        (1005, "slow_lap"),
        (1008, "untimed"),
        (1009, "timing_fault"),
        (1010, "untimed"),
    ]


def test_short_session_anomaly_scores_are_consistent_and_isolated_by_series(
    spark, folder_of
):
    sizes_and_times = [(200, 90_000), (11, 120_000), (12, 120_000), (11, 120_000)]
    lap_times = [
        (n, ms) for n, (size, ms) in enumerate(sizes_and_times) for _ in range(size)
    ]
    data_dir = folder_of(
        lookup_names=[(1, "session_type", "R")],
        races=[
            (n, series, 2024, n, None, None, 7) for n, series in enumerate([1, 1, 1, 2])
        ],
        race_sessions=[(n, n, 1) for n in range(4)],
        lap_times=[
            (lap, session, 1, lap, ms) for lap, (session, ms) in enumerate(lap_times)
        ],
    )
    scores = dict(
        rows_of(queries.lap_anomalies(spark, data_dir), "session_id", "anomaly_score")
    )
    assert scores[1] == pytest.approx(scores[2], rel=0.1)
    assert scores[1] < 2
    assert scores[3] == pytest.approx(0, abs=1e-6)
