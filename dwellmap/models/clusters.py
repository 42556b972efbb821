"""K-means clustering of cells by time-of-day profile and of subscribers by service usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_count,
    col,
    collect_list,
    count_distinct,
    from_json,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from dwellmap.feeds.archive import Archive
from dwellmap.functions.clock import SLOTS_PER_DAY, count_by_slot
from dwellmap.functions.text import is_valid_subscriber_id
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.operators.presence import presence_masks
from dwellmap.operators.ranking import with_rows_before
from dwellmap.sources.scratch import checkpoint_df, materialize

MAX_STARTS = 8
MAX_ITERATIONS = 1000

# K-means broadcasts every centroid as a dense vector, which takes 8 MB at this dimensionality.
MAX_DIMENSIONS = 2**20

_LABEL_BANDS = 1024


def with_cluster(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Fit k-means on ``features`` and add a ``cluster`` column. ``points`` must not be empty.

    Random initialization can leave a cluster empty when most points are identical. Such fits, and those
    that do not converge, are retried with more initialization steps. Raises after ``MAX_STARTS`` attempts.
    """
    expected_clusters = points.select(xxhash64("features")).distinct().limit(k).count()
    for attempt in range(MAX_STARTS):
        k_means = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + 2 * attempt,
            maxIter=MAX_ITERATIONS,
            tol=1e-3,
        )
        model = k_means.setPredictionCol("cluster").fit(points)
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            non_empty_clusters >= expected_clusters
            and model.summary.numIter < MAX_ITERATIONS
        ):
            return model.transform(points)
    raise RuntimeError(
        f"k-means did not settle on {expected_clusters} clusters in {MAX_STARTS} starts"
    )


def cluster_cells_by_time_profile(
    masks_df: DataFrame, k: int, min_presences: int = SLOTS_PER_DAY, seed: int = 0
) -> DataFrame:
    """Cluster cells by their share of presences per time slot and add the ``distance`` to the centroid."""
    cells_df = checkpoint_df(
        masks_df.groupBy("x", "y")
        .agg(
            F.sum(bit_count("slots")).alias("presences"),
            count_by_slot("slots").alias("profile"),
        )
        .filter(col("presences") >= min_presences)
        .withColumn("profile", transform("profile", lambda n: n / col("presences")))
    )
    if cells_df.isEmpty():
        return cells_df.drop("profile").withColumns(
            {"cluster": lit(0), "distance": lit(0.0)}
        )
    clustered_df = with_cluster(
        cells_df.withColumn("features", array_to_vector("profile")), k, seed
    )
    shares_df = clustered_df.select(
        "x", "y", "presences", "cluster", posexplode("profile").alias("slot", "share")
    )
    centroids_df = shares_df.groupBy("cluster", "slot").agg(avg("share").alias("mean"))
    return (
        shares_df.join(centroids_df, ["cluster", "slot"])
        .groupBy("x", "y", "presences", "cluster")
        .agg(sqrt(F.sum(F.pow(col("share") - col("mean"), 2))).alias("distance"))
    )


def cell_rhythm_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Cluster cells by time-of-day presence to distinguish residential, work and leisure areas."""
    return cluster_cells_by_time_profile(
        presence_masks(Archive(spark, tables_dir).located_signals()), k
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column without a UDF. Parsing JSON is the only built-in way to create one."""
    vector_schema = (
        "struct<type: int, size: int, indices: array<int>, values: array<double>>"
    )
    vector_struct = struct(lit(0), lit(size), indices, values).cast(vector_schema)
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _reassign_clusters(shares_df: DataFrame, members: DataFrame) -> DataFrame:
    """Run one k-means step with a sparse centroid table. Return the nearest ``cluster`` and a ``moved`` flag."""
    sizes = dict(members.groupBy("cluster").count().collect())
    is_member = {cluster: col("cluster") == cluster for cluster in sizes}
    means = (
        (F.sum(col("share") * is_member[c].cast("int")) / n).alias(f"mean{c}")
        for c, n in sizes.items()
    )
    centroids_df = materialize_lookup(
        shares_df.join(members, "subscriber").groupBy("label_id").agg(*means)
    )
    squared_norms = dict(
        zip(
            sizes,
            centroids_df.agg(*(F.sum(F.pow(f"mean{c}", 2)) for c in sizes)).first(),
        )
    )
    costs = (
        (squared_norms[c] - 2 * F.sum(col("share") * col(f"mean{c}"))).alias(f"cost{c}")
        for c in sizes
    )
    # Bias slightly toward the current cluster so rounding errors cannot make assignments oscillate.
    candidates = (
        struct((col(f"cost{c}") - 1e-9 * is_member[c].cast("int")), lit(c).alias("to"))
        for c in sizes
    )
    nearest = array_min(array(*candidates))["to"]
    costs_df = (
        shares_df.join(centroids_df, "label_id")
        .groupBy("subscriber")
        .agg(*costs)
        .join(members, "subscriber")
    )
    return costs_df.select(
        "subscriber",
        nearest.alias("cluster"),
        (nearest != col("cluster")).alias("moved"),
    )


def _refine_until_converged(days: DataFrame, clustered_df: DataFrame) -> DataFrame:
    """Continue k-means on all labels, regardless of cardinality, until no assignment changes."""
    totals_df = clustered_df.select("subscriber", "label_days")
    members = clustered_df.select("subscriber", "cluster")
    share = (col("days") / col("label_days")).alias("share")
    shares_df = materialize(
        days.join(totals_df, "subscriber").select("subscriber", "label_id", share)
    )
    while True:
        members = materialize(_reassign_clusters(shares_df, members))
        if members.filter("moved").isEmpty():
            return totals_df.join(members, "subscriber")


def cluster_subscribers_by_usage(
    usage_df: DataFrame, k: int, seed: int = 0
) -> DataFrame:
    """Cluster subscribers by each label's share of ``label_days``, their days of use summed over labels.

    Labels are indexed through a lookup join, so no vocabulary is collected to the driver. If there are too
    many for dense centroids, some share a dimension in the initial fit, which is then refined on all labels.
    """
    valid_usage_df = usage_df.filter(is_valid_subscriber_id("subscriber"))
    days = checkpoint_df(
        valid_usage_df.groupBy("subscriber", "label_id").agg(
            count_distinct("day").alias("days")
        )
    )
    hash_bucket = pmod(xxhash64("label_id"), lit(_LABEL_BANDS))
    indexed_df = with_rows_before(
        days.select("label_id").distinct(), [], ["label_id"], hash_bucket, lit(1)
    )
    labels_df = materialize_lookup(
        indexed_df.select(
            "label_id", (col("rows_before") % MAX_DIMENSIONS).alias("number")
        )
    )
    n_labels = labels_df.count()
    counts_df = days.join(labels_df, "label_id")
    if has_collisions := n_labels > MAX_DIMENSIONS:
        counts_df = counts_df.groupBy("subscriber", "number").agg(
            F.sum("days").alias("days")
        )
    sparse_entries = sort_array(collect_list(struct("number", "days"))).alias("mix")
    shares = transform("mix.days", lambda n: n / col("label_days"))
    features = _sparse_vector(min(n_labels, MAX_DIMENSIONS), col("mix.number"), shares)
    profiles_df = checkpoint_df(
        counts_df.groupBy("subscriber")
        .agg(F.sum("days").alias("label_days"), sparse_entries)
        .select("subscriber", "label_days", features.alias("features"))
    )
    clustered_df = (
        with_cluster(profiles_df, k, seed)
        if n_labels
        else profiles_df.withColumn("cluster", lit(0))
    )
    if has_collisions:
        clustered_df = _refine_until_converged(days, clustered_df)
    return clustered_df.select(
        "subscriber", "label_days", col("cluster").alias("segment")
    )


def usage_segments(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Segment subscribers by service usage for marketing."""
    return cluster_subscribers_by_usage(Archive(spark, tables_dir).usage(), k)
