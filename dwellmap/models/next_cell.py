"""Predict the next cell a subscriber will enter."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    inline_outer,
    isnotnull,
    lag,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from dwellmap.feeds.archive import LAST_WEEK_START, Archive
from dwellmap.functions.clock import to_day
from dwellmap.operators.sequences import deduplicate_hot_keys, consecutive_pairs
from dwellmap.sources.scratch import (
    scratch_path,
    scratch_scope,
    new_shuffle_cleanup_session,
    materialize,
    materialize_for_session,
)

# The conditioning columns of each context and its ensemble weight. Per-subscriber contexts have the
# most weight; population-wide contexts are the fallback when a subscriber has no matching history.
CONTEXT_WEIGHTS = {
    ("subscriber", "came_from", "here"): 1.0,
    ("subscriber", "here"): 1.0,
    ("subscriber",): 0.5,
    ("came_from", "here"): 0.5,
    ("here",): 0.5,
}
# Smoothing pseudocount added to each context's total to down-weight contexts with few observations.
PRIOR_MOVES = 3
# Initial number of top candidates read per context, and its growth factor for unresolved states.
FIRST_DEPTH = 4
DEPTH_GROWTH = 4

_STATE_KEY = ["subscriber", "here", "came_from"]


def _encode_cell() -> Column:
    """Pack the cell into a bigint that sorts by ``x``, then ``y``, and is a quarter of the size of a struct."""
    return shiftleft(col("x").cast("bigint"), 32) + (col("y").cast("bigint") + 2**31)


def _decode_cell(number: str, prefix: str = "") -> list[Column]:
    x = shiftright(number, 32)
    y = pmod(number, lit(2**32)) - 2**31
    return [x.cast("int").alias(f"{prefix}x"), y.cast("int").alias(f"{prefix}y")]


def _extract_transitions(session: SparkSession, located: DataFrame) -> DataFrame:
    """Return the transitions from ``here`` to ``entered``, with that day's previous cell as ``came_from``."""
    day_window = Window.partitionBy("subscriber", to_day("ts")).orderBy("ts", "here")
    output_path = scratch_path(session, "moves")
    with scratch_scope(session):
        points = materialize_for_session(
            session, located.select("subscriber", "ts", _encode_cell().alias("here"))
        )
        points = deduplicate_hot_keys(points, "subscriber")
        transitions = (
            consecutive_pairs(points, "subscriber", ["here"], collapse_first=False)
            .withColumns({"entered": col("next.here"), "end_day": to_day("next.ts")})
            .filter(col("here") != col("entered"))
            .drop("next")
        )
        return materialize(
            materialize(transitions).withColumn(
                "came_from", lag("here").over(day_window)
            ),
            output_path,
        )


def _explode_contexts(df: DataFrame) -> DataFrame:
    contexts = (
        struct(
            xxhash64(lit(index), *columns).alias("context"), lit(weight).alias("weight")
        )
        for index, (columns, weight) in enumerate(CONTEXT_WEIGHTS.items())
    )
    return df.select("*", inline(array(*contexts)))


def _learn_successors(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Build a ``ranking`` of ``candidate`` cells by weighted ``vote`` for each context in ``states``."""
    counts = (
        _explode_contexts(transitions).groupBy("context", "weight", "entered").count()
    )
    matched_counts = counts.join(
        _explode_contexts(states).select("context").hint("merge"),
        "context",
        "left_semi",
    )
    successors = sort_array(collect_list(struct("count", "entered")), asc=False).alias(
        "followers"
    )

    def score_successor(successor: Column) -> Column:
        # Integer sums are order-independent, which keeps tie-breaking deterministic across runs.
        vote = ceil(
            10**9 * col("weight") * successor["count"] / (col("seen") + PRIOR_MOVES)
        )
        return struct(successor["entered"].alias("candidate"), vote.alias("vote"))

    contexts = matched_counts.groupBy("context", "weight").agg(
        successors, F.sum("count").alias("seen")
    )
    return contexts.select(
        "context", transform("followers", score_successor).alias("ranking")
    )


def _tally_votes(states: DataFrame, successors: DataFrame, depth: int) -> DataFrame:
    """Select each state's ``leader`` from the top ``depth`` candidates of each of its contexts.

    A context's ``rest`` is the vote of its first unread candidate, an upper bound for all unread ones.
    The leader is final (``sure``) if all candidates were read, or if no other cell could tie with it
    even after receiving every remaining upper bound.
    """
    unread_bound = coalesce(get("ranking", depth)["vote"], lit(0)).alias("rest")
    top_candidates = successors.select(
        "context", F.slice("ranking", 1, depth).alias("head"), unread_bound
    )
    state_window = Window.partitionBy(_STATE_KEY)
    vote = when(col("candidate") != col("here"), col("vote"))
    is_resolved = (col("unread") == 0) | (
        zeroifnull("rival") + col("unread") < zeroifnull("votes")
    )
    return (
        _explode_contexts(states)
        .join(top_candidates.hint("merge"), "context", "left")
        .repartition(*_STATE_KEY)
        .withColumn("unread", zeroifnull(F.sum("rest").over(state_window)))
        .select("*", inline_outer("head"))
        .groupBy(*_STATE_KEY, "unread", "candidate")
        .agg(F.sum(vote).alias("votes"), F.sum(vote - col("rest")).alias("above_rests"))
        .withColumn(
            "place", row_number().over(state_window.orderBy(desc("votes"), "candidate"))
        )
        .groupBy(*_STATE_KEY, "unread")
        .agg(
            F.max(
                when((col("place") == 1) & isnotnull("votes"), col("candidate"))
            ).alias("leader"),
            F.max(when(col("place") > 1, col("above_rests"))).alias("rival"),
            F.max("votes").alias("votes"),
        )
        .select(*_STATE_KEY, "leader", is_resolved.alias("sure"))
    )


def _select_top_candidates(
    states: DataFrame, successors: DataFrame, depth: int
) -> DataFrame:
    """Return each state's overall ``leader``, increasing ``depth`` only for unresolved states."""
    tally = materialize(_tally_votes(states, successors, depth))
    unresolved = tally.filter(~col("sure")).select(_STATE_KEY)
    if unresolved.isEmpty():
        return tally
    return tally.filter("sure").union(
        _select_top_candidates(unresolved, successors, depth * DEPTH_GROWTH)
    )


def predict_moves(located: DataFrame, cutoff: date) -> DataFrame:
    """Predict each move on or after ``cutoff`` using Markov chains trained on earlier moves.

    The chains of all contexts form a voting ensemble, evaluated once per distinct state. If there
    is no candidate, the prediction falls back to the previous cell, then to the current cell.
    """
    spark = located.sparkSession
    output_path = scratch_path(spark, "predictions")
    with scratch_scope(spark):
        transitions = _extract_transitions(new_shuffle_cleanup_session(spark), located)
        test_df = transitions.filter(to_day("ts") >= cutoff)
        states = materialize(test_df.select(_STATE_KEY).distinct())
        successors = materialize(
            _learn_successors(transitions.filter(col("end_day") < cutoff), states)
        )
        predictions = _select_top_candidates(states, successors, FIRST_DEPTH).select(
            struct(_STATE_KEY).alias("situation"),
            coalesce("leader", "came_from", "here").alias("predicted"),
        )
        predicted_moves = test_df.join(
            predictions.hint("merge"), struct(_STATE_KEY) == col("situation")
        )
        cell_cols = [
            *_decode_cell("here"),
            *_decode_cell("entered", "next_"),
            *_decode_cell("predicted", "predicted_"),
        ]
        return materialize_for_session(
            spark, predicted_moves.select("subscriber", "ts", *cell_cols), output_path
        )


def next_cell_prediction(
    spark: SparkSession, tables_dir: str, cutoff: date = LAST_WEEK_START
) -> DataFrame:
    """Return the predicted and actual next cell for the archive's moves on or after ``cutoff``."""
    return predict_moves(Archive(spark, tables_dir).located_signals(), cutoff)
