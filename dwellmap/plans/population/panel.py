"""Stratified sampling of a small, weighted subscriber panel for prototyping analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from dwellmap.feeds.archive import Archive
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.operators.ranking import with_rows_before
from dwellmap.operators.usage import with_region
from dwellmap.sources.scratch import checkpoint_df, output_path, materialize

_BAND_BITS = 12


def _sampling_hash(seed: int) -> Column:
    """Return the sampling sort key, which depends only on the seed and the subscriber ID."""
    return struct(xxhash64(lit(seed), "subscriber").alias("hash"), "subscriber")


def sample_stratified_panel(
    subscribers: DataFrame, stratum: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample ``fraction`` of each stratum and add a sampling ``weight``.

    Sample sizes are rounded to the nearest integer, with a minimum of one. Subscribers with the
    lowest hashes are selected, so the panel is independent of row order and partitioning.
    ``subscribers`` must have one row per subscriber and is read twice.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    hashed = subscribers.withColumn("lot", _sampling_hash(seed))
    hash_band = shiftright("lot.hash", 64 - _BAND_BITS)
    ranked = with_rows_before(hashed, [stratum], ["lot"], hash_band, copies=lit(1))
    sample_size = greatest(F.round(col("group_rows") * fraction), lit(1))
    weight = (col("group_rows") / sample_size).alias("weight")
    return ranked.filter(col("rows_before") < sample_size).select(
        *subscribers.columns, weight
    )


def filter_to_panel(
    df: DataFrame, panel: DataFrame, stratum: str, seed: int = 0
) -> DataFrame:
    """Filter ``df`` to panel members and add their ``weight``.

    The highest sampled hash in each stratum determines membership, which avoids shuffling ``df``
    to join it with the panel.
    """
    thresholds = panel.groupBy(stratum, "weight").agg(
        F.max(_sampling_hash(seed)).alias("last_lot")
    )
    joined = df.join(materialize_lookup(thresholds), stratum)
    return joined.filter(_sampling_hash(seed) <= col("last_lot")).select(
        *df.columns, "weight"
    )


def subscriber_panel_sample(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Sample a reproducible panel stratified by region and write its members' full tracks."""
    archive = Archive(spark, tables_dir)
    tracks = archive.signals().select("subscriber", "ts", "lac", "ci")
    regions = archive.regions()
    signal_counts = tracks.groupBy("subscriber").agg(count("*").alias("signals"))
    population = checkpoint_df(with_region(signal_counts, regions))
    panel = checkpoint_df(sample_stratified_panel(population, "region", fraction, seed))
    tracks_path = output_path(spark, output, "panel-tracks")
    materialize(
        filter_to_panel(with_region(tracks, regions), panel, "region", seed),
        tracks_path,
    )
    return panel.select("subscriber", "region", "signals", "weight")
