"""Test approximate and ML jobs for accuracy against exact results or holdout data, and for invariants."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from emberlog import jobs
from tests.support.expected import query
from tests.support.tables import (
    make_device_log,
    read_rows,
    collect_dicts,
    make_telemetry_log,
    collect_tuples,
    write_tables,
)

READINGS = "(SELECT * FROM telemetry_log WHERE record_key IS NOT NULL AND temperature IS NOT NULL)"
ESTIMATES = [
    jobs.approx_active_devices,
    jobs.approx_sensor_quantiles,
    jobs.device_clusters,
    jobs.humidity_imputation,
    jobs.overheat_risk,
    jobs.sales_forecast,
]


@pytest.fixture(params=["medium_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def with_latest_days_changed(rows, time_col, days, **overrides):
    """Return the rows in reverse order, applying `overrides` to non-null fields in the last `days` days."""
    start_date = max(row[time_col] for row in rows).date() - timedelta(days=days - 1)
    return [
        (
            row
            | {
                name: value
                for name, value in overrides.items()
                if row[name] is not None
            }
            if row[time_col].date() >= start_date
            else row
        )
        for row in reversed(rows)
    ]


@pytest.mark.parametrize("job", ESTIMATES)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert collect_dicts(job(spark, empty_dir)) == []


def test_active_device_counts_are_exact_at_low_cardinality(spark, data_dir):
    expected = query(
        data_dir,
        f"""SELECT grain, date_trunc(grain, record_time) AS period_start, count(*), count(DISTINCT record_key)
            FROM {READINGS}, (VALUES ('hour'), ('day')) grains (grain) GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_tuples(jobs.approx_active_devices(spark, data_dir))
    assert estimates == [tuple(row.values()) for row in expected.to_pylist()]


def test_high_cardinality_device_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    log = make_telemetry_log(
        *[(str(device_id), device_id % 2 * 3600, 20) for device_id in range(100_000)]
    )

    def estimate_counts(rows):
        data_dir = write_tables(tmp_path, telemetry_log=rows)
        return [
            count
            for *_, count in collect_tuples(jobs.approx_active_devices(spark, data_dir))
        ]

    initial_counts = estimate_counts(log)
    assert initial_counts == pytest.approx([100_000, 50_000, 50_000], rel=0.05)
    assert (
        estimate_counts([row | {"log_partition": 1} for row in log[::-3]])
        == initial_counts
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "sensor_readings"):
        for metric in ("temperature", "humidity"):
            if row[metric] is not None and np.isfinite(row[metric]):
                groups[metric, row["read_time"].date()].append(row[metric])
    estimates = collect_tuples(jobs.approx_sensor_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for metric, day, _, *quantiles in estimates:
        values = np.array(groups[metric, day])
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles, strict=True):
            assert estimate in values
            assert np.mean(values < estimate) <= probability + 0.002
            assert np.mean(values <= estimate) >= probability - 0.002


def test_humidity_is_imputed_for_missing_and_holdout_values(spark, data_dir):
    expected = query(
        data_dir,
        f"""SELECT log_partition, log_offset, record_key, humidity FROM {READINGS}
            QUALIFY humidity IS NULL OR record_time::DATE = max(record_time::DATE) OVER () ORDER BY ALL""",
    )
    estimates = collect_tuples(jobs.humidity_imputation(spark, data_dir))
    assert [row[:4] for row in estimates] == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
    assert all(0 <= row[4] <= 100 for row in estimates)


def test_humidity_imputation_beats_mean_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    estimates_df = jobs.humidity_imputation(spark, medium_dir)
    holdout_pdf = estimates_df.dropna().toPandas()
    rmse = np.sqrt(
        np.mean((holdout_pdf.estimated_humidity - holdout_pdf.humidity) ** 2)
    )
    assert rmse <= 0.5 * holdout_pdf.humidity.std()

    log = with_latest_days_changed(
        read_rows(medium_dir, "telemetry_log"), "record_time", 1, humidity=3
    )
    perturbed_df = jobs.humidity_imputation(
        spark, write_tables(tmp_path, telemetry_log=log)
    )
    assert collect_tuples(perturbed_df.drop("humidity")) == collect_tuples(
        estimates_df.drop("humidity")
    )


def test_imputed_humidity_is_null_only_without_training_data(spark, tmp_path):
    train_row, holdout_row = make_telemetry_log(("1", 0, 255), ("2", 86_400, 20))
    data_dir = write_tables(tmp_path, telemetry_log=[holdout_row | {"humidity": 9}])
    assert collect_tuples(
        jobs.humidity_imputation(spark, data_dir), "estimated_humidity"
    ) == [(None,)]
    write_tables(tmp_path, telemetry_log=[train_row | {"humidity": 40}])
    assert collect_tuples(
        jobs.humidity_imputation(spark, data_dir), "estimated_humidity"
    ) == [(40.0,)]


def test_overheat_risk_scores_every_current_device(spark, data_dir):
    expected = query(
        data_dir,
        f"""SELECT record_key, EXISTS (
                FROM {READINGS} r WHERE r.record_key = d.record_key AND temperature > temperature_threshold
                AND r.record_time::DATE = (SELECT max(record_time)::DATE FROM {READINGS})
            ) FROM device_log d WHERE record_key IS NOT NULL
            QUALIFY log_offset = max(log_offset) OVER (PARTITION BY record_key)
                AND temperature_threshold IS NOT NULL ORDER BY ALL""",
    )
    risks = collect_tuples(jobs.overheat_risk(spark, data_dir))
    assert [row[:2] for row in risks] == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
    assert all(0 <= risk <= 1 for *_, risk in risks)


def test_overheat_risk_ranks_alerting_devices_higher_without_data_leakage(
    spark, medium_dir, tmp_path
):
    risks = jobs.overheat_risk(spark, medium_dir).toPandas().sort_values("record_key")
    positive_scores = risks.risk[risks.alerted].to_numpy()
    negative_scores = risks.risk[~risks.alerted].to_numpy()
    assert np.mean(positive_scores[:, None] > negative_scores) >= 0.8

    log = with_latest_days_changed(
        read_rows(medium_dir, "telemetry_log"), "record_time", 1, temperature=99
    )
    perturbed_dir = write_tables(
        tmp_path, telemetry_log=log, device_log=read_rows(medium_dir, "device_log")
    )
    perturbed_scores = [
        risk for *_, risk in collect_tuples(jobs.overheat_risk(spark, perturbed_dir))
    ]
    assert perturbed_scores == pytest.approx(list(risks.risk))


def test_overheat_risk_falls_back_to_past_alert_rate_with_short_history(
    spark, tmp_path
):
    log = make_telemetry_log(("hot", 0, 50), ("cool", 0, 10), ("cool", 86_400, 10))
    devices = make_device_log(("hot", 0, 35), ("cool", 0, 35))
    risks_df = jobs.overheat_risk(
        spark, write_tables(tmp_path, telemetry_log=log, device_log=devices)
    )
    assert collect_tuples(risks_df) == [("cool", False, 0.25), ("hot", False, 0.75)]


def test_sales_forecast_beats_mean_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    sales = read_rows(medium_dir, "sales_transactions")
    sales_pdf = pd.DataFrame(sales).assign(day=lambda pdf: pdf.inserted_at.dt.date)
    daily = sales_pdf.pivot_table("quantity", "category", "day", "sum", fill_value=0)
    train_categories = sorted(
        set(sales_pdf.category[sales_pdf.day < daily.columns[-7]])
    )
    actual = daily.loc[train_categories].iloc[:, -7:].to_numpy()
    baseline = daily.loc[train_categories].iloc[:, :-7].mean(axis=1).to_numpy()[:, None]

    forecast = collect_tuples(jobs.sales_forecast(spark, medium_dir))
    assert [row[:2] for row in forecast] == [
        (name, day) for name in train_categories for day in daily.columns[-7:]
    ]
    assert [row[2] for row in forecast] == actual.ravel().tolist()
    assert (
        sum(abs(units - predicted) for *_, units, predicted in forecast)
        <= 0.8 * np.abs(actual - baseline).sum()
    )

    perturbed_sales = with_latest_days_changed(sales, "inserted_at", 7, quantity=500)
    rerun = collect_tuples(
        jobs.sales_forecast(
            spark, write_tables(tmp_path, sales_transactions=perturbed_sales)
        )
    )
    assert [row[3] for row in rerun] == [row[3] for row in forecast]


def test_sales_forecast_is_finite_on_edge_case_data(spark, rough_dir):
    forecast = collect_tuples(jobs.sales_forecast(spark, rough_dir), "forecast_units")
    assert len(forecast) == 4 * 7 and np.isfinite(forecast).all()


def test_clusters_are_numbered_in_order_and_assign_points_to_nearest_centroid(
    spark, splitting, data_dir
):
    rows = collect_tuples(jobs.device_clusters(spark, data_dir))
    expected = query(
        data_dir,
        f"""SELECT avg(temperature), stddev_pop(temperature) FROM {READINGS}
            GROUP BY record_key HAVING count(*) >= 10 ORDER BY record_key""",
    )
    points = np.array([row[1:3] for row in rows])
    labels = np.array([row[3] for row in rows])
    assert points == pytest.approx(expected.to_pandas().to_numpy())

    centroids = sorted({row[4:] for row in rows})
    assert sorted({row[3:] for row in rows}) == [
        (label, *centroid) for label, centroid in enumerate(centroids, 1)
    ]
    means = np.array([points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)])
    assert means == pytest.approx(np.array(centroids))
    distances = np.linalg.norm(points[:, None] - np.array(centroids), axis=2)
    assert (
        distances[np.arange(len(rows)), labels - 1] <= distances.min(axis=1) + 0.05
    ).all()

    splitting.conf.set("spark.sql.adaptive.enabled", "false")
    assert collect_tuples(jobs.device_clusters(splitting, data_dir)) == rows


def test_cluster_inertia_is_well_below_quartile_baseline(spark, medium_dir):
    rows = np.array(
        collect_tuples(jobs.device_clusters(spark, medium_dir).drop("record_key"))
    )
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(rows[:, :2], 4)
    )
    assert ((rows[:, :2] - rows[:, 3:]) ** 2).sum() <= 0.3 * baseline_inertia


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [([5, 5], 1), ([5, 5, 6], 2), ([1, 2, 3, 4, 2_000_000_000], 4)],
)
def test_cluster_count_is_capped_by_distinct_points(spark, tmp_path, levels, clusters):
    log = make_telemetry_log(
        *[(str(key), 0, temperature) for key, temperature in enumerate(levels)] * 10
    )
    labels = collect_tuples(
        jobs.device_clusters(spark, write_tables(tmp_path, telemetry_log=log)),
        "cluster_no",
    )
    assert set(labels) == {(i + 1,) for i in range(clusters)}
