"""Find pairs of related subscribers without an all-pairs comparison within large groups.

Both searches first generate a small set of candidate pairs, then verify each candidate exactly.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from dwellmap.operators.lookup import skew_join_groups
from dwellmap.sources.scratch import checkpoint_df

PAIR_KEY = ("subscriber_a", "subscriber_b")
TILE_ROWS = 256
HASHES_PER_BAND = 4

_MINUTES_PER_DAY = 24 * 60
_VISIT_KEY = ("station", "minute")


def find_colocated_pairs(
    visits: DataFrame, min_days: int, min_stations: int
) -> DataFrame:
    """Return pairs co-located on at least ``min_days`` days and at ``min_stations`` or more stations.

    ``visits`` has columns ``subscriber``, ``station`` and ``minute`` (a running minute index).
    Two subscribers are co-located when they share a station and minute. The result is exact and
    includes ``meetings``, ``days`` and ``stations`` counts. Three optimizations limit the search:

    * Visits shared with no other subscriber are dropped.
    * Candidate generation skips each subscriber's ``min_stations - 2`` busiest stations, since a
      qualifying pair must also be co-located at two stations skipped for neither member.
    * Subscribers who still appear often in large groups are matched on pairs of their own visits,
      which avoids comparing those who share only a single visit.
    """
    if min_stations < 2:
        raise ValueError("min_stations must be at least 2")
    visits = checkpoint_df(visits.select("subscriber", *_VISIT_KEY).distinct())
    shared_visits = checkpoint_df(drop_singleton_groups(visits, _VISIT_KEY))
    pruned_visits = checkpoint_df(
        _without_busiest_stations(shared_visits, min_stations - 2)
    )
    candidates = _sparse_candidate_pairs(pruned_visits).union(
        _dense_candidate_pairs(pruned_visits)
    )
    return (
        _intersect_pair_rows(candidates, shared_visits.drop("group_size"))
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("meetings"),
            count_distinct(floor(col("minute") / _MINUTES_PER_DAY))
            .cast("int")
            .alias("days"),
            count_distinct("station").cast("int").alias("stations"),
        )
        .filter((col("days") >= min_days) & (col("stations") >= min_stations))
    )


def _without_busiest_stations(shared: DataFrame, num_to_skip: int) -> DataFrame:
    """Drop visits to each subscriber's ``num_to_skip`` busiest stations, ranked by global load.

    Flag a subscriber as ``in_crowds`` if their remaining visits produce more co-locations with
    other subscribers than cross-station visit pairs.
    """
    visit_stats = shared.groupBy("subscriber", "station").agg(
        count("*").alias("n"), F.sum(col("group_size") - 1).alias("company")
    )
    station_loads = shared.groupBy("station").agg(F.sum("group_size").alias("load"))
    subscriber_window = Window.partitionBy("subscriber")
    n = col("n").cast("double")
    num_visit_pairs = (
        F.pow(F.sum(n).over(subscriber_window), 2)
        - F.sum(n * n).over(subscriber_window)
    ) / 2
    retained_stations = (
        visit_stats.join(station_loads, "station")
        .withColumn(
            "place",
            row_number().over(subscriber_window.orderBy(desc("load"), "station")),
        )
        .filter(col("place") > num_to_skip)
        .select(
            "subscriber",
            "station",
            F.sum("n").over(subscriber_window).alias("visits"),
            (F.sum("company").over(subscriber_window) > num_visit_pairs).alias(
                "in_crowds"
            ),
            count("*").over(subscriber_window).alias("stations"),
        )
    )
    return shared.join(
        retained_stations.filter(col("stations") >= 2).drop("stations"),
        ["subscriber", "station"],
    )


def _sparse_candidate_pairs(visits: DataFrame) -> DataFrame:
    """Return pairs co-located at two or more stations where at least one member is not ``in_crowds``."""
    is_canonical_pair = col("b.in_crowds") | (col("a.subscriber") < col("b.subscriber"))
    station_hash = xxhash64("station")
    return (
        tiled_join(visits.filter(~col("in_crowds")), visits, _VISIT_KEY)
        .filter(is_canonical_pair)
        .groupBy(*_ordered_pair("a.subscriber", "b.subscriber"))
        .agg((F.min(station_hash) < F.max(station_hash)).alias("two_stations"))
        .filter("two_stations")
        .select(*PAIR_KEY)
    )


def _dense_candidate_pairs(visits: DataFrame) -> DataFrame:
    """Return pairs co-located at two or more stations where both members are ``in_crowds``."""
    shared_visits = drop_singleton_groups(
        visits.filter("in_crowds").drop("group_size"), _VISIT_KEY
    )
    subscriber_visits = shared_visits.select(
        "subscriber", *_VISIT_KEY, col("visits").alias("group_size")
    )
    visit_pair_hash = xxhash64("a.station", "a.minute", "b.station", "b.minute")
    signatures = (
        tiled_join(subscriber_visits, subscriber_visits, ["subscriber"])
        .filter(col("a.station") < col("b.station"))
        .select("subscriber", visit_pair_hash.alias("two_visits"))
    )
    return _pairs_sharing_signatures(checkpoint_df(signatures), "two_visits")


def find_similar_sets(
    items: DataFrame,
    threshold: float,
    min_size: int = 1,
    recall: float = 0.995,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Return subscriber pairs whose item sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``items`` has columns ``subscriber`` and ``item``. Each set is aggregated into a fixed-size
    signature without being collected. Subscribers with identical sets share one representative.
    Candidates must match in at least two MinHash bands, which is rare for pairs that only share a
    popular item. The band count is chosen to find a pair at the threshold with probability ``recall``.
    False negatives are possible but false positives are not, and whether a pair is found depends
    only on its two sets. Increasing ``hashes_per_band`` reduces bucket collisions between dissimilar
    sets but needs more bands for the same recall. Pairs with a size ratio below ``threshold`` are pruned.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and hashes_per_band > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and a band needs a hash"
        )
    # Partition by subscriber so MinHash values are fully aggregated map-side before the shuffle.
    items = checkpoint_df(
        items.select("subscriber", "item").distinct().hint("rebalance", "subscriber")
    )
    members = checkpoint_df(_with_representatives(items, min_size))
    representatives = members.filter(col("delegate") == col("subscriber"))
    num_bands = _bands_needed(threshold**hashes_per_band, recall)
    min_hashes = (
        F.min(xxhash64("band", lit(hash_index), "code"))
        for hash_index in range(hashes_per_band)
    )
    buckets = checkpoint_df(
        items.join(representatives, "subscriber", "left_semi")
        .select("subscriber", xxhash64("item").alias("code"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("subscriber", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"), count("*").alias("size"))
        .drop("band")
    )
    intersection_size = count("*")
    size_filter = least("a.size", "b.size") / greatest("a.size", "b.size") >= threshold
    similar_pairs = (
        _intersect_pair_rows(
            _pairs_sharing_signatures(buckets, "bucket", at_least=2, fit=size_filter),
            items,
        )
        .groupBy(*PAIR_KEY)
        .agg(
            (
                intersection_size
                / (F.max("rows_a") + F.max("rows_b") - intersection_size)
            ).alias("similarity")
        )
        .filter(col("similarity") >= threshold)
        .join(members.toDF(PAIR_KEY[0], "one"), PAIR_KEY[0])
        .join(members.toDF(PAIR_KEY[1], "other"), PAIR_KEY[1])
        .select(*_ordered_pair("one", "other"), "similarity")
    )
    return similar_pairs.union(
        _pairs_sharing_signatures(members, "delegate").withColumn(
            "similarity", lit(1.0)
        )
    )


def _bands_needed(match_prob: float, recall: float) -> int:
    """Return the minimum number of bands for at least two to match with probability ``recall``.

    Each band matches independently with probability ``match_prob``.
    """
    miss_prob = 1 - match_prob
    return next(
        n
        for n in itertools.count(2)
        if miss_prob**n + n * match_prob * miss_prob ** (n - 1) <= 1 - recall
    )


def _with_representatives(items: DataFrame, min_size: int) -> DataFrame:
    """Map each ``subscriber`` with at least ``min_size`` items to a representative.

    The representative, ``delegate``, is the lowest subscriber ID with an identical item set.
    """
    fingerprint = array(*(bit_xor(xxhash64(lit(salt), "item")) for salt in (1, 2)))
    fingerprints = items.groupBy("subscriber").agg(
        count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    fingerprints = fingerprints.filter(col("size") >= min_size)
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("subscriber").alias("delegate")
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "delegate", "subscriber"
    )


def _intersect_pair_rows(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` common to both members of each candidate pair.

    The result includes each member's row count as ``rows_a`` and ``rows_b``. The member with fewer
    rows is joined first and matched against the other, avoiding fan-out on high-volume subscribers.
    """
    value_cols = [name for name in rows.columns if name != "subscriber"]
    row_counts = rows.groupBy("subscriber").count()
    a_has_fewer = col("rows_a") <= col("rows_b")
    subscriber_a, subscriber_b = map(col, PAIR_KEY)
    return (
        candidates.join(row_counts.toDF(PAIR_KEY[0], "rows_a"), PAIR_KEY[0])
        .join(row_counts.toDF(PAIR_KEY[1], "rows_b"), PAIR_KEY[1])
        .withColumn(
            "subscriber", when(a_has_fewer, subscriber_a).otherwise(subscriber_b)
        )
        .join(rows.hint("merge"), "subscriber")
        .withColumn(
            "subscriber", when(a_has_fewer, subscriber_b).otherwise(subscriber_a)
        )
        .join(rows.hint("merge"), ["subscriber", *value_cols])
    )


def drop_singleton_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose keys occur more than once and add a ``group_size`` column."""
    group_sizes = df.groupBy(*keys).agg(count("*").alias("group_size"))
    return df.join(group_sizes.filter(col("group_size") > 1), list(keys))


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys``, salting large groups to spread them across tasks.

    Both sides must have ``group_size`` and are aliased as ``a`` and ``b``. Right rows are hashed
    into tiles, and left rows are replicated to every tile in their group.
    """
    num_tiles = ceil(col("group_size") / TILE_ROWS)
    replicated_left = left.withColumn("_tile", explode(sequence(lit(0), num_tiles - 1)))
    salted_right = right.withColumn("_tile", pmod(xxhash64(*right.columns), num_tiles))
    return replicated_left.alias("a").join(salted_right.alias("b"), [*keys, "_tile"])


def _pairs_sharing_signatures(
    df: DataFrame, signature: str, at_least: int = 1, fit: Column | bool = True
) -> DataFrame:
    """Return distinct subscriber pairs that satisfy ``fit`` and share ``at_least`` or more signatures.

    ``df`` is read twice. Counting, joining and pairing for skewed signatures are spread across tasks.
    """
    group_sizes = (
        df.groupBy(signature)
        .agg(count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    shared_signatures = checkpoint_df(
        skew_join_groups(df, group_sizes, [signature], "group_size")
    )
    return (
        tiled_join(shared_signatures, shared_signatures, [signature])
        .filter((col("a.subscriber") < col("b.subscriber")) & fit)
        .groupBy(*_ordered_pair("a.subscriber", "b.subscriber"))
        .count()
        .filter(col("count") >= at_least)
        .select(*PAIR_KEY)
    )


def _ordered_pair(one: str, other: str) -> list[Column]:
    return [
        least(one, other).alias(PAIR_KEY[0]),
        greatest(one, other).alias(PAIR_KEY[1]),
    ]
