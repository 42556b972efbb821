"""Single-stage jobs of the location pipeline: logs -> presence -> dwell counts -> totals -> anchors.

Each job reads the previous stage's output: tab-separated text, sorted by key within each file. If a
``rejects`` path is given, rejected lines are written there.
"""

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from dwellmap.feeds.dwell import classify_dwell, classify_presence
from dwellmap.feeds.rejects import write_rejects
from dwellmap.feeds.side_files import read_grid
from dwellmap.feeds.signalling import SIGNAL_FIELDS, classify_periodic, classify_signals
from dwellmap.functions.clock import SlotRanges, check_slot_ranges
from dwellmap.jobs import Counters
from dwellmap.jobs.outputs import require_new_outputs
from dwellmap.operators.anchors import (
    DWELL_KEY,
    classify_dominant_cell,
    dwell_counts,
    merge_dwell,
)
from dwellmap.operators.presence import (
    PRESENCE_COLUMNS,
    distinct_presence,
    online_counts,
)
from dwellmap.operators.quality import RejectCounter
from dwellmap.sources.charsets import UTF8
from dwellmap.sources.text import (
    Paths,
    day_folder,
    days_between,
    read_day_range,
    read_lines,
    write_delimited,
)


def run_grid_presence(
    spark: SparkSession,
    dictionary: str,
    inputs: Paths,
    output: str,
    n_fields: int = SIGNAL_FIELDS,
    rejects: str | None = None,
    dictionary_rejects: str | None = None,
    charset: str = UTF8,
) -> Counters:
    """Write one presence record per distinct subscriber, cell and half-hour slot.

    The output has no date column, so run the job on one daily folder at a time to keep days separate.
    """
    require_new_outputs(spark, output, rejects, dictionary_rejects)
    grid = read_grid(spark, dictionary, dictionary_rejects, charset)
    classify = partial(classify_signals, grid=grid.table, n_fields=n_fields)
    signals = RejectCounter(classify(read_lines(spark, inputs)))
    write_delimited(
        distinct_presence(signals.accepted), output, sort_by=PRESENCE_COLUMNS
    )
    write_rejects(spark, inputs, classify, rejects)
    return {"input": signals.counts(), "dictionary": grid.counts}


def run_slot_dwell(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    ranges: SlotRanges,
    rejects: str | None = None,
) -> Counters:
    """Write the number of presence records per subscriber and cell within the slot ranges."""
    check_slot_ranges(ranges)
    require_new_outputs(spark, output, rejects)
    presence = RejectCounter(classify_presence(read_lines(spark, inputs)))
    write_delimited(dwell_counts(presence.accepted, ranges), output, sort_by=DWELL_KEY)
    write_rejects(spark, inputs, classify_presence, rejects)
    return {"input": presence.counts()}


def run_dwell_merge(
    spark: SparkSession, inputs: Paths, output: str, rejects: str | None = None
) -> Counters:
    """Sum batches of dwell counts in packed or plain format and write the totals in plain format."""
    require_new_outputs(spark, output, rejects)
    dwell = RejectCounter(classify_dwell(read_lines(spark, inputs)))
    write_delimited(merge_dwell(dwell.accepted), output, sort_by=DWELL_KEY)
    write_rejects(spark, inputs, classify_dwell, rejects)
    return {"input": dwell.counts()}


def run_dominant_cell(
    spark: SparkSession, inputs: Paths, output: str, rejects: str | None = None
) -> Counters:
    """Write each subscriber's dominant cell, computed from dwell counts in plain format."""
    require_new_outputs(spark, output, rejects)
    classify = partial(classify_dwell, allow_packed=False)
    dwell = RejectCounter(classify(read_lines(spark, inputs)))
    anchors = RejectCounter(classify_dominant_cell(dwell.accepted))
    write_delimited(anchors.accepted, output, sort_by=["subscriber"])
    write_rejects(spark, inputs, classify, rejects)
    return {"input": dwell.counts(), "subscribers": anchors.counts()}


def run_online_count(
    spark: SparkSession,
    root: str,
    first_day: date,
    last_day: date,
    output: str,
    rejects: str | None = None,
) -> Counters:
    """Write the number of periodic updates per subscriber across a range of daily folders."""
    require_new_outputs(spark, output, rejects)
    updates = RejectCounter(
        classify_periodic(read_day_range(spark, root, first_day, last_day))
    )
    write_delimited(online_counts(updates.accepted), output, sort_by=["subscriber"])
    input_paths = [day_folder(root, day) for day in days_between(first_day, last_day)]
    write_rejects(spark, input_paths, classify_periodic, rejects)
    return {"input": updates.counts()}
