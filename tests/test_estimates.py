"""Tests for sketch-based estimates and sampling, validated against exact results."""

from collections import Counter
from math import ceil, floor

import pytest

from dwellmap.plans.population.density import approx_cell_reach, weekly_reach
from dwellmap.plans.population.panel import (
    sample_stratified_panel,
    subscriber_panel_sample,
)
from dwellmap.plans.quality.floods import approx_heavy_keys, find_heavy_hitters
from dwellmap.plans.usage.geography import approx_label_rolling_reach
from dwellmap.plans.usage.labels import QUANTILES, approx_flow_quantiles, flow_quantiles
from tests.support.results import assert_rows, rows, run_sql


def assert_close_counts(actual, expected):
    """Assert that rows match, allowing the last column to differ by 2 or 5%, whichever is larger."""
    approx_counts, exact_counts = (
        {row[:-1]: row[-1] for row in records} for records in (actual, expected)
    )
    assert len(actual) == len(expected) and approx_counts.keys() == exact_counts.keys()
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_cell_reach_is_reproducible_from_stored_sketches(spark, tables_dir, tmp_path):
    actual = rows(approx_cell_reach(spark, tables_dir, str(tmp_path / "sketches")))
    exact_sql = """
        SELECT date_trunc('week', day)::DATE, x, y, count(DISTINCT day), count(DISTINCT subscriber)
        FROM located GROUP BY ALL
    """
    assert_close_counts(actual, run_sql(tables_dir, exact_sql))
    assert_rows(weekly_reach(spark.read.parquet(str(tmp_path / "sketches"))), actual)


def test_rolling_reach(spark, tables_dir):
    exact_sql = """
        SELECT region, label_id, today.day, count(DISTINCT subscriber)
        FROM (SELECT DISTINCT region, label_id, day FROM daily_usage_rows) AS today
        JOIN daily_usage_rows AS earlier USING (region, label_id)
        WHERE today.day - earlier.day BETWEEN 0 AND 6 GROUP BY ALL
    """
    assert_close_counts(
        rows(approx_label_rolling_reach(spark, tables_dir)),
        run_sql(tables_dir, exact_sql),
    )


def test_flow_quantiles_are_observed_values_within_rank_error(spark, tables_dir):
    sorted_flows_sql = (
        "SELECT label_id, list(flows ORDER BY flows) FROM traffic_rows GROUP BY 1"
    )
    flows_by_label = dict(run_sql(tables_dir, sorted_flows_sql))
    actual = approx_flow_quantiles(spark, tables_dir).collect()
    assert sorted(row.label_id for row in actual) == sorted(flows_by_label)
    for row in actual:
        assert row.sessions == len(flows_by_label[row.label_id])
        for name, q in QUANTILES.items():
            min_rank = floor((q - 0.002) * row.sessions)
            max_rank = ceil((q + 0.002) * row.sessions)
            assert (
                row[name]
                in flows_by_label[row.label_id][max(min_rank - 1, 0) : max_rank]
            )


def test_flow_quantiles_are_accurate_when_input_far_exceeds_sketch_size(spark):
    n = 1_000_003
    traffic_df = spark.range(n).selectExpr(
        "'video' AS label_id", f"id * 7919 % {n} AS flows"
    )
    (row,) = flow_quantiles(traffic_df).collect()
    assert {name: row[name] / n for name in QUANTILES} == pytest.approx(
        QUANTILES, abs=0.002
    )


def test_heavy_keys(spark, tables_dir):
    exact_sql = """
        SELECT kind, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY kind) AS total
        FROM (
            SELECT unnest(['subscriber', 'station']) AS kind, unnest([f[3], f[4] || '_' || f[5]]) AS value
            FROM signal_fields WHERE len(f) = 9
        )
        GROUP BY kind, value QUALIFY 200 * n >= total
    """
    assert_rows(approx_heavy_keys(spark, tables_dir), run_sql(tables_dir, exact_sql))


def test_heavy_hitters_at_threshold_are_found_regardless_of_partitioning(spark):
    key = "CASE WHEN id % 200 = 0 THEN 'thin' WHEN id < 1006 THEN 'early' WHEN id % 3 > 0 THEN hex(id) END"
    df = spark.range(200_000, numPartitions=40).selectExpr(f"{key} AS key")
    assert_rows(
        find_heavy_hitters(df),
        [("key", "thin", 1000, 200_000), ("key", "early", 1000, 200_000)],
    )
    assert find_heavy_hitters(df.filter("key = 'absent'")).collect() == []


def test_panel_samples_ten_percent_per_region_with_complete_tracks(
    spark, tables_dir, tmp_path
):
    population = run_sql(
        tables_dir,
        """
        SELECT subscriber, coalesce(range_region, '未知'), count(*)
        FROM signals LEFT JOIN number_ranges ON prefix = subscriber[:7] GROUP BY ALL
        """,
    )
    panel = subscriber_panel_sample(
        spark, tables_dir, str(tmp_path / "tracks")
    ).collect()
    assert {row[:3] for row in panel} <= set(population)
    for region, stratum_size in Counter(region for _, region, _ in population).items():
        weights = [row.weight for row in panel if row.region == region]
        assert weights and abs(len(weights) - stratum_size / 10) <= 1
        assert weights == pytest.approx([stratum_size / len(weights)] * len(weights))
    signal_counts_df = (
        spark.read.parquet(str(tmp_path / "tracks")).groupBy("subscriber").count()
    )
    assert_rows(signal_counts_df, [(row.subscriber, row.signals) for row in panel])


def test_panel_is_deterministic_per_seed_and_unbiased(spark):
    def sample_ids(partitions, seed):
        ids_df = spark.range(0, 10_000, 1, partitions)
        df = ids_df.selectExpr("string(id) AS subscriber", "'all' AS region")
        return {
            int(row.subscriber)
            for row in sample_stratified_panel(df, "region", seed=seed).collect()
        }

    panel = sample_ids(partitions=3, seed=1)
    assert len(panel) == 1000 and panel == sample_ids(partitions=7, seed=1)
    assert 60 < len(panel & sample_ids(partitions=3, seed=2)) < 140
    assert 440 < sum(subscriber_id < 5000 for subscriber_id in panel) < 560
