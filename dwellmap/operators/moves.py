"""Moves between grid cells and the movement graph built from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, greatest, isnotnull, least

from dwellmap.functions.clock import seconds_between
from dwellmap.functions.geometry import cell
from dwellmap.operators.graph import symmetrize_edges
from dwellmap.operators.sequences import consecutive_pairs, with_neighbours


def cell_moves(located: DataFrame, within: int | None = 1800) -> DataFrame:
    """Return each subscriber's pairs of consecutive points whose cells ``src`` and ``dst`` differ.

    The points must be at most ``within`` seconds apart; ``None`` disables the limit.
    """
    if within is None:
        pairs = consecutive_pairs(located, "subscriber", ["x", "y"])
    else:
        pairs = with_neighbours(located, "subscriber", ["x", "y"], within, next=1)
    return pairs.filter(isnotnull("next") & (cell() != cell("next."))).select(
        "subscriber",
        col("ts").alias("depart_ts"),
        col("next.ts").alias("arrive_ts"),
        cell().alias("src"),
        cell("next.").alias("dst"),
        seconds_between("ts", "next.ts").alias("seconds"),
    )


def remove_ping_pong(located: DataFrame, within: int = 120) -> DataFrame:
    """Deduplicate points and drop ping-pong handovers, where a handset briefly leaves a cell and returns."""
    points = with_neighbours(
        located, "subscriber", ["x", "y"], within, previous=-1, next=1
    )
    returns_to_cell = isnotnull("previous") & (cell("previous.") == cell("next."))
    return points.filter(~(returns_to_cell & (cell() != cell("next.")))).drop(
        "previous", "next"
    )


def build_movement_edges(moves: DataFrame) -> DataFrame:
    """Build symmetric edges between cells; ``weight`` counts distinct subscribers who moved either way."""
    return symmetrize_edges(
        moves.groupBy(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        ).agg(count_distinct("subscriber").alias("weight"))
    )
