"""Usage jobs that combine historical totals with new usage to produce updated totals or profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, nullif

from dwellmap.feeds.rejects import write_rejects
from dwellmap.feeds.side_files import read_prefixes
from dwellmap.feeds.usage import classify_usage
from dwellmap.functions.text import format_compact_date
from dwellmap.jobs import Counters
from dwellmap.jobs.outputs import require_new_outputs
from dwellmap.operators.keyed import union_batches
from dwellmap.operators.quality import RejectCounter
from dwellmap.operators.usage import USAGE_KEY, usage_profile, usage_totals
from dwellmap.sources.charsets import UTF8
from dwellmap.sources.text import Paths, normalize_paths, read_lines, write_delimited


def _read_usage(spark: SparkSession, *inputs: Paths) -> RejectCounter:
    return RejectCounter(
        classify_usage(union_batches(*(read_lines(spark, paths) for paths in inputs)))
    )


def _write_usage(df: DataFrame, output: str) -> None:
    """Write tab-separated rows with the day as ``yyyyMMdd`` and one field per attribute, if any."""
    formatted_cols = {
        "day": format_compact_date("day"),
        "attrs": nullif("attrs", lit("")),
    }
    line = concat_ws("\t", *(formatted_cols.get(name, name) for name in df.columns))
    write_delimited(df, output, columns=[line], sort_by=USAGE_KEY)


def run_usage_totals(
    spark: SparkSession,
    history: Paths,
    recent: Paths,
    output: str,
    rejects: str | None = None,
    hash_first: bool = False,
) -> Counters:
    """Aggregate both inputs by subscriber and label. The output can be the next run's history."""
    require_new_outputs(spark, output, rejects)
    usage = _read_usage(spark, history, recent)
    _write_usage(usage_totals(usage.accepted, hash_first=hash_first), output)
    write_rejects(
        spark,
        normalize_paths(history) + normalize_paths(recent),
        classify_usage,
        rejects,
    )
    return {"input": usage.counts()}


def run_usage_profile(
    spark: SparkSession,
    history: Paths,
    recent: Paths,
    output: str,
    prefixes: str,
    as_of: date | None = None,
    rejects: str | None = None,
    dictionary_rejects: str | None = None,
    hash_first: bool = False,
    charset: str = UTF8,
) -> Counters:
    """Write usage totals enriched with region and days since last use. ``as_of`` defaults to today."""
    require_new_outputs(spark, output, rejects, dictionary_rejects)
    regions = read_prefixes(spark, prefixes, dictionary_rejects, charset)
    usage = _read_usage(spark, history, recent)
    _write_usage(
        usage_profile(usage.accepted, regions.table, as_of, hash_first), output
    )
    write_rejects(
        spark,
        normalize_paths(history) + normalize_paths(recent),
        classify_usage,
        rejects,
    )
    return {"input": usage.counts(), "dictionary": regions.counts}
