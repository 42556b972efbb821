"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target divided by its size is the expected number of copies of each of its documents. The
integer part is deterministic. Fractional parts are rounded in pairs: words are randomly reallocated
between two items until one fraction is 0 or 1, preserving the pair's total and each item's expected
value. Each group's residual moves up a reduction tree, so a task only processes a small part of a
source, even a very large one.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from dwellmap.llm.corpus import read_documents, sanitized_text, words
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.operators.ranking import with_rows_before
from dwellmap.sources.scratch import materialize

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_COPIES = 2
FAN_IN = 512

# Large groups of duplicate rows are exploded into the plan in blocks of this size.
_BLOCK_ROWS = 4096

_ITEM_SCHEMA = "item bigint, source_hash bigint, size bigint, share double, node bigint, settled boolean"


def _source() -> Column:
    """Build a non-null source key that sorts null sources last."""
    return struct(
        isnull("source").alias("missing"), col("source").cast("string").alias("name")
    )


def _item_key(seed: int) -> Column:
    """Hash the id, source and text so that duplicate rows share one copy count."""
    return xxhash64(lit(seed), col("doc_id").cast("bigint"), _source(), "text")


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Assign weights by source name, or cyclically by source rank, computed over range partitions."""
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source.name").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    partitioned = materialize(
        sources.repartitionByRange("source").withColumn("range", spark_partition_id())
    )
    offset, offsets = 0, []
    for partition_id, count in sorted(partitioned.groupBy("range").count().collect()):
        offsets += [offset] * (partition_id + 1 - len(offsets))
        offset += count
    local_rank = row_number().over(Window.partitionBy("range").orderBy("source")) - 1
    rank = lit(offsets or [0])[col("range")] + local_rank
    weight_cycle = lit([float(weight) for weight in weights])
    return partitioned.withColumn(
        "weight", weight_cycle[(rank % len(weights)).cast("int")]
    ).drop("range")


def _with_target(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's word ``target``, redistributing the excess from capped sources by weight."""
    cap = max_copies * col("source_size")
    weight = col("weight")
    scale, n_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        totals = sources.agg(
            count_if(is_capped).alias("n_capped"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("capped_words"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_capped <= n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = (budget * totals.words - totals.capped_words) / totals.open_weight
        n_capped = totals.n_capped


def pivot(left: dict, right: dict) -> tuple[dict, dict]:
    """Reallocate words between two items until one has a ``share`` of 0 or 1, and return that item first."""
    draw = xxhash.xxh3_64_intdigest(f"{left['item']} {right['item']}".encode()) / 2**64

    def max_transfer(receiver: dict, donor: dict) -> float:
        return min(
            (1 - receiver["share"]) * receiver["size"], donor["share"] * donor["size"]
        )

    gain = max_transfer(left, right)
    loss = max_transfer(right, left)
    receiver, donor = (left, right) if draw * (gain + loss) < loss else (right, left)
    total = receiver["share"] * receiver["size"] + donor["share"] * donor["size"]
    if total >= receiver["size"]:
        return receiver | {"share": 1.0}, donor | {
            "share": (total - receiver["size"]) / donor["size"]
        }
    return donor | {"share": 0.0}, receiver | {"share": total / receiver["size"]}


def _pivotal_sample_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Round all but one item per node in a single pass over the sorted batches."""
    pending = None
    for batch in batches:
        output_rows = []
        for item in batch.to_pylist():
            if pending and (pending["source_hash"], pending["node"]) == (
                item["source_hash"],
                item["node"],
            ):
                rounded, item = pivot(pending, item)
                output_rows.append(rounded | {"settled": True})
            elif pending:
                output_rows.append(pending)
            pending = item
        yield pa.RecordBatch.from_pylist(output_rows, batch.schema)
    if pending:
        yield pa.RecordBatch.from_pylist([pending], batch.schema)


def _select_rounded_up_items(items: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Return the items that are rounded up. Each source has at most ``n_nodes`` nodes at this tree level."""
    partitioned = items.repartition("source_hash", "node").sortWithinPartitions(
        "source_hash", "node", "item"
    )
    sampled = materialize(partitioned.mapInArrow(_pivotal_sample_nodes, _ITEM_SCHEMA))
    if n_nodes <= 1:
        return sampled.filter(col("share") >= 0.5)
    residuals = sampled.filter(~col("settled")).withColumn(
        "node", floor(col("node") / fan_in)
    )
    rounded_up = sampled.filter(col("settled") & (col("share") == 1))
    return rounded_up.union(
        _select_rounded_up_items(residuals, -(-n_nodes // fan_in), fan_in)
    )


def _with_copies(items: DataFrame, sources: DataFrame, fan_in: int) -> DataFrame:
    """Join items to their sources and add ``copies``, the rounded total across each item's rows."""
    expected = when(
        col("size") > 0, col("target") / col("source_size") * col("n_rows")
    ).otherwise(0.0)
    n_leaves = ceil(col("n_items") / fan_in)
    with_shares = items.join(sources, "source").withColumns(
        {
            "source_hash": xxhash64("source"),
            "share": expected - floor(expected),
            "node": pmod("item", n_leaves),
        }
    )
    fractions = with_shares.filter(col("share") > 0).select(
        "item", "source_hash", "size", "share", "node", lit(False).alias("settled")
    )
    rounded_up = _select_rounded_up_items(
        fractions, sources.agg(F.max(n_leaves)).first()[0] or 0, fan_in
    )
    extra_copies = rounded_up.select("item", "source_hash", lit(1).alias("extra"))
    copies = floor(expected) + coalesce("extra", lit(0))
    return with_shares.join(extra_copies, ["item", "source_hash"], "left").withColumn(
        "copies", copies
    )


def _plan_items(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return one row per ``item``, with its row count ``n_rows`` and the total ``copies`` for those rows."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_copies) < 0 or fan_in < 2:
        raise ValueError(
            "weights are needed, no amount may be negative, and the fan-in must be 2 or more"
        )
    size = F.size(words(sanitized_text())).cast("bigint").alias("size")
    doc_sizes = docs.select(
        "doc_id", _source().alias("source"), size, _item_key(seed).alias("item")
    )
    items = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    source_size = F.sum(col("size") * col("n_rows")).alias("source_size")
    totals = items.groupBy("source").agg(source_size, F.count("*").alias("n_items"))
    sources = materialize_lookup(
        _with_target(materialize(_with_weight(totals, weights)), budget, max_copies)
    )
    return _with_copies(items, sources, fan_in)


def _copies_for_row(row_index: Column) -> Column:
    """Return the copy count for an item's row at a zero-based index. The first rows get the remainder."""
    return call_function(
        "div", col("copies") + col("n_rows") - 1 - row_index, col("n_rows")
    ).cast("int")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each input row to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and the ``item`` hash.

    Sizes are in words. A total of ``budget`` times the corpus size is allocated to the sources by
    ``weights``: either a mapping by name or a sequence cycled over the sorted sources, nulls last.
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to
    the other sources. The final residual at a source's root node is rounded to the nearest integer,
    so each source is within half a document of its target. The result is deterministic for the same
    rows and seed, regardless of row order or partitioning.

    Null and empty texts have size 0 and get no copies, and long texts are not truncated. Null ids are
    allowed. Rows with the same id, source and text split their whole copies evenly, and only the
    remainder is rounded. Empty input gives an empty plan, and other columns are ignored.
    """
    last, first = col("n_rows") - 1, col("first")
    items = _plan_items(docs, weights, budget, max_copies, seed, fan_in)
    blocks = items.withColumn(
        "first", explode(sequence(lit(0), last, lit(_BLOCK_ROWS)))
    )
    row_indices = explode(sequence(first, least(first + _BLOCK_ROWS - 1, last)))
    rows = blocks.repartition("item", "first").withColumn("place", row_indices)
    return rows.withColumn("copies", _copies_for_row(col("place"))).select(
        "doc_id",
        col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        "copies",
        "item",
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to :func:`plan_mix`, preserving all columns regardless of their names.

    Rows with null or empty text are dropped, long texts are not truncated, and empty input gives empty
    output. Among rows with the same id, source and text, which ones get an extra copy is unspecified.
    """
    items = _plan_items(docs, weights, budget, max_copies, seed, FAN_IN).filter(
        col("copies") > 0
    )
    plan = materialize(
        items.select(struct("item", "source").alias("key"), "n_rows", "copies")
    )
    join_key = struct(_item_key(seed).alias("item"), _source().alias("source"))
    keyed = docs.select(join_key.alias("key"), struct("*").alias("row"))
    is_even_split = col("copies") % col("n_rows") == 0
    sampled = keyed.join(plan.filter(is_even_split).hint("shuffle_hash"), "key").select(
        "row", _copies_for_row(lit(0))
    )
    if not (uneven_plan := plan.filter(~is_even_split)).isEmpty():
        duplicates = keyed.withColumn("task", spark_partition_id()).join(
            materialize_lookup(uneven_plan), "key"
        )
        numbered = with_rows_before(
            materialize(duplicates), ["key"], ["task"], col("task"), lit(1)
        )
        sampled = sampled.union(
            numbered.select("row", _copies_for_row(col("rows_before")))
        )
    return sampled.toDF("row", "copies").select(inline(array_repeat("row", "copies")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and its contribution to the mix, in words."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(read_documents(spark, tables_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )
