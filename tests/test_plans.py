"""Test the physical plan properties that determine scalability."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from dwellmap import catalog
from dwellmap.feeds.archive import Archive
from dwellmap.feeds.usage import classify_traffic, classify_usage
from dwellmap.models.recommendations import repartition_baskets
from dwellmap.operators import anchors
from dwellmap.operators.keyed import sum_by
from dwellmap.operators.lookup import broadcast_if_small, skew_join_groups
from dwellmap.operators.usage import usage_totals

REPORTS = catalog.reports()


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final AQE plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture(scope="module")
def large_scale(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "anchor_location",
        "cell_residents_workers",
        "commute_flow_matrix",
        "impossible_jumps",
        "slot_position_fill",
        "station_handovers",
        "station_outages",
        "traffic_by_cell",
        "trip_matrix",
    ],
)
def test_signal_log_is_scanned_and_parsed_once_and_stays_distributed(
    large_scale, hostile_dir, plan_of, name
):
    plan = plan_of(REPORTS[name](large_scale, hostile_dir))
    (scan,) = re.findall("FileScan.*signal_lines.*", plan)
    read_schema = (
        "folder_day:date,line:string" if name == "anchor_location" else "line:string"
    )
    assert f"ReadSchema: struct<{read_schema}>" in scan
    assert plan.count("split(") == plan.count("FileScan")
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_lookup_table_is_broadcast_only_within_size_limit(
    large_scale, hostile_dir, plan_of
):
    archive = Archive(large_scale, hostile_dir)

    def get_join_plan(**kwargs):
        return plan_of(
            archive.signals().join(
                broadcast_if_small(archive.grid(), **kwargs), "station"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    assert "Broadcast" not in get_join_plan(max_file_bytes=100)


def test_dominant_cell_limits_each_group_before_the_shuffle(
    large_scale, hostile_dir, plan_of
):
    plan = plan_of(REPORTS["dominant_cells"](large_scale, hostile_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_home_and_work_share_one_shuffle_by_subscriber(
    large_scale, hostile_dir, plan_of
):
    plan = plan_of(REPORTS["home_work_anchors"](large_scale, hostile_dir))
    assert plan.count("Exchange hashpartitioning(subscriber") == 2


@pytest.mark.parametrize(
    ("name", "feed"), [("top_cells", "dwell"), ("cell_visitor_regions", "signal")]
)
def test_top_n_shares_use_partial_rank_and_sum_with_a_single_scan(
    large_scale, hostile_dir, plan_of, name, feed
):
    plan = plan_of(REPORTS[name](large_scale, hostile_dir))
    ranking, totals = re.findall(r"Exchange hashpartitioning\(_group.*\n(.*)", plan)
    assert re.search("WindowGroupLimit.*Partial", ranking) and "partial_sum" in totals
    assert (
        len(re.findall(f"FileScan.*{feed}_lines", plan)) == 1
        and "ReusedExchange" in plan
    )


def test_anchor_location_shuffles_signal_log_twice(large_scale, hostile_dir, plan_of):
    plan = plan_of(REPORTS["anchor_location"](large_scale, hostile_dir))
    assert plan.count("Exchange hashpartitioning(subscriber") == 2


def test_hash_first_aggregation_does_not_sort_input_rows(
    large_scale, hostile_dir, plan_of
):
    archive = Archive(large_scale, hostile_dir)
    usage = classify_usage(archive.lines("usage_lines"))
    traffic = classify_traffic(archive.lines("traffic_lines")).select(
        "c0", "c2", "c4", "c6"
    )
    for totals in (
        usage_totals(usage, hash_first=True),
        sum_by(traffic, ["c0"], ["c6"], hash_first=True),
    ):
        scan_stage = plan_of(totals).rpartition("Exchange")[2]
        assert "HashAggregate" in scan_stage and "Sort" not in scan_stage
    assert "Sort" not in plan_of(
        sum_by(usage.select("label_id", "times", "day"), ["label_id"], ["times"])
    )


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture(scope="module")
def eight_tasks(spark):
    """Return a session with AQE disabled, so even small shuffles keep all eight partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_hot_key_is_preaggregated_before_shuffle_by_subscriber(
    eight_tasks, monkeypatch
):
    """The synthetic subscriber ID ending in 000 accounts for a third of the rows."""
    subscriber_expr = "string(13000000000 + if(id % 3 = 0, 0, id % 997)) AS subscriber"
    signals = eight_tasks.range(300_000).selectExpr(
        subscriber_expr, "id % 2 x", "0 y", "id % 7 day", "int(id % 13) slot"
    )
    repartitioned_dfs = []
    repartition = type(signals).repartition

    def spy_repartition(*args):
        repartitioned_dfs.append(repartition(*args))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(type(signals), "repartition", spy_repartition)
    anchors.located_anchors(signals, [(0, 13)], "day")
    sizes = count_rows_per_partition(*repartitioned_dfs)
    assert sum(sizes) == 997 * 2 * 7 and max(sizes) < 1.3 * sum(sizes) / 8


def test_skew_join_spreads_hot_key_across_partitions(eight_tasks):
    df = eight_tasks.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 2) AS key"
    )
    sizes = count_rows_per_partition(
        skew_join_groups(df, df.groupBy("key").agg(count("*").alias("n")), ["key"], "n")
    )
    assert sum(sizes) == 90_000 and max(sizes) < 1.3 * 90_000 / 8


def test_skewed_basket_is_spread_across_partitions(eight_tasks):
    interactions = eight_tasks.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id div 9) AS subscriber", "id AS label_id"
    )
    sizes = count_rows_per_partition(repartition_baskets(interactions))
    assert sum(sizes) == 30_000 and max(sizes) < 1.3 * 30_000 / 8
