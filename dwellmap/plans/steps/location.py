"""Location pipeline steps, from raw signalling lines to anchor cells, run on the archived feeds."""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.feeds import signalling
from dwellmap.feeds.archive import Archive
from dwellmap.functions.clock import NIGHT_SLOTS, SlotRanges
from dwellmap.functions.text import PIPE
from dwellmap.operators import anchors, presence, quality
from dwellmap.operators.fields import require_fields, with_fields

SIGNAL_LAYOUT = (
    "prefix",
    "time_text",
    "subscriber",
    "lac",
    "ci",
    "kind",
    "radio",
    "cause",
    "result",
)


def signal_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse event log lines with the expected field count into named string columns."""
    lines = with_fields(Archive(spark, tables_dir).lines("signal_lines"), PIPE)
    parsed = require_fields(lines, len(SIGNAL_LAYOUT), columns=SIGNAL_LAYOUT)
    return parsed.select("folder_day", *SIGNAL_LAYOUT)


def numbered_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep parsed signals with a numeric subscriber ID of valid length, and normalize the ID."""
    valid = quality.filter_valid_subscribers(
        signal_fields(spark, tables_dir), numeric=True
    )
    return valid.select("folder_day", "subscriber", "time_text", "lac", "ci")


def slotted_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each parsed signal's time slot from ``time_text``, or null if no slot can be extracted."""
    slotted = presence.with_time_slot(signal_fields(spark, tables_dir), "time_text")
    return slotted.select("folder_day", "subscriber", "time_text", "slot")


def classified_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every event log line with its first failed validation check, or null if it is accepted."""
    classified = Archive(spark, tables_dir).classified_signals()
    return classified.select("folder_day", "line", "reject_reason")


def located_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the signals whose station is in the grid, with their cell coordinates."""
    located = Archive(spark, tables_dir).located_signals()
    return located.select("subscriber", "ts", "station", "x", "y")


def unmatched_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the signals whose station is missing from the grid."""
    archive = Archive(spark, tables_dir)
    unmatched = presence.unmatched_signals(archive.signals(), archive.grid())
    return unmatched.select("subscriber", "ts", "station")


def signal_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the lines the grid job accepts, and the lines it rejects for each reason."""
    return quality.reject_counts(Archive(spark, tables_dir).classified_signals())


def grid_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute subscriber presence by cell and half-hour slot, across all days combined."""
    archive = Archive(spark, tables_dir)
    return signalling.grid_presence(archive.lines("signal_lines"), archive.grid())


def folder_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute grid presence separately for each daily folder, matching daily runs of the grid job."""
    archive = Archive(spark, tables_dir)
    return signalling.grid_presence(
        archive.lines("signal_lines"), archive.grid(), per_day=True
    )


def presence_in_slots(
    spark: SparkSession, tables_dir: str, ranges: SlotRanges = NIGHT_SLOTS
) -> DataFrame:
    """Filter the archived presence rows to the given slot ranges."""
    filtered = presence.filter_slots(Archive(spark, tables_dir).presence(), ranges)
    return filtered.select("folder_day", *presence.PRESENCE_COLUMNS)


def slot_dwell(
    spark: SparkSession, tables_dir: str, ranges: SlotRanges = NIGHT_SLOTS
) -> DataFrame:
    """Compute dwell counts per subscriber and cell within the slot ranges, from the presence files."""
    return anchors.dwell_counts(Archive(spark, tables_dir).presence(), ranges)


def unpacked_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows of all dwell batches in the plain layout, with packed keys split into columns."""
    return (
        Archive(spark, tables_dir).dwell().select("folder_day", *anchors.DWELL_COLUMNS)
    )


def merged_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum dwell counts per subscriber and cell across all batches."""
    return anchors.merge_dwell(Archive(spark, tables_dir).dwell())


def top_cells(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Return each subscriber's top ``k`` cells by merged dwell count, with rank and share."""
    return anchors.top_cells(merged_dwell(spark, tables_dir), k)


def dominant_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each subscriber's dominant cell in the merged dwell batches."""
    return anchors.dominant_cell(merged_dwell(spark, tables_dir))


def anchor_location(
    spark: SparkSession, tables_dir: str, ranges: SlotRanges = NIGHT_SLOTS
) -> DataFrame:
    """Find each subscriber's anchor cell for the slot ranges, running all location jobs as one plan."""
    archive = Archive(spark, tables_dir)
    valid = quality.accepted(
        signalling.classify_signals(archive.lines("signal_lines"), archive.grid())
    )
    return anchors.located_anchors(valid, ranges, "folder_day")


def online_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each subscriber's periodic updates across all folders."""
    lines = Archive(spark, tables_dir).lines("periodic_lines")
    return presence.online_counts(quality.accepted(signalling.classify_periodic(lines)))
