"""Generic count-by-key and sum-by-key jobs for delimited files. Column positions are zero-based."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import concat_ws

from dwellmap.feeds.generic import classify_delimited
from dwellmap.feeds.rejects import write_rejects
from dwellmap.functions.text import TAB
from dwellmap.jobs import Counters
from dwellmap.jobs.outputs import require_new_outputs
from dwellmap.operators.fields import positional_names
from dwellmap.operators.keyed import count_by, sum_by
from dwellmap.operators.quality import RejectCounter
from dwellmap.sources.scratch import materialize
from dwellmap.sources.text import Paths, read_lines, write_delimited


def run_keyed_count(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    separator: str,
    keys: Sequence[int],
    n_fields: int,
    typed_output: str | None = None,
    rejects: str | None = None,
) -> Counters:
    """Count lines by key and write the comma-joined key columns, a tab and the count.

    ``separator`` is a regular expression. Rows are grouped by the individual key columns, so distinct
    keys that concatenate to the same string still produce separate lines. To distinguish them, set
    ``typed_output`` to also write the counts as a Parquet table with separate key columns.
    """
    key_cols = positional_names(keys, n_fields)
    require_new_outputs(spark, output, typed_output, rejects)
    classify = partial(classify_delimited, separator=separator, n_fields=n_fields)
    parsed = RejectCounter(classify(read_lines(spark, inputs)))
    counts = count_by(parsed.accepted, key_cols)
    if typed_output:
        counts = materialize(counts, typed_output)
    write_delimited(
        counts, output, columns=[concat_ws(",", *key_cols), "n"], sort_by=key_cols
    )
    write_rejects(spark, inputs, classify, rejects)
    return {"input": parsed.counts()}


def run_keyed_sum(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    keys: Sequence[int],
    measures: Sequence[int],
    n_fields: int,
    rejects: str | None = None,
    hash_first: bool = False,
) -> Counters:
    """Aggregate tab-separated files to one line per key, summing measures and preserving column order."""
    key_cols = positional_names(keys, n_fields)
    measure_cols = positional_names(measures, n_fields)
    require_new_outputs(spark, output, rejects)
    classify = partial(
        classify_delimited, separator=TAB, n_fields=n_fields, measures=measures
    )
    parsed = RejectCounter(classify(read_lines(spark, inputs)))
    totals = sum_by(
        parsed.accepted.drop("line"), key_cols, measure_cols, hash_first=hash_first
    )
    write_delimited(totals, output, sort_by=key_cols)
    write_rejects(spark, inputs, classify, rejects)
    return {"input": parsed.counts()}
