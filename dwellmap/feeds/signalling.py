"""Parsers for the two signalling logs: ``prefix|<letter><time>|subscriber|lac|ci`` plus four optional fields.

The event log has all nine fields; periodic location updates have the first five. There are two
parsing modes. The daily grid job uses lenient parsing (:func:`classify_signals`), which needs only
an hour and a minute because the date comes from the folder. Event-time processing uses strict parsing
(:func:`signals`, :func:`updates`), which requires a valid ID and a complete, valid timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit

from dwellmap.functions.text import (
    PIPE,
    as_long,
    as_timestamp,
    has_id_length,
    is_valid_subscriber_id,
)
from dwellmap.operators import quality
from dwellmap.operators.fields import field, width, with_fields, with_parsed
from dwellmap.operators.presence import (
    distinct_presence,
    locate_signals,
    with_time_slot,
)

SIGNAL_FIELDS = 9
UPDATE_FIELDS = 5


def collector_name() -> Column:
    """Return the ``collector`` column with nulls replaced by an empty string."""
    return coalesce("collector", lit("")).alias("collector")


def split_signalling(lines: DataFrame) -> DataFrame:
    """Extract the leading fields without validation. ``station`` is a string of the form ``lac_ci``."""
    return with_fields(lines, PIPE).withColumns(
        {
            "time_text": field(1),
            "subscriber": field(2),
            "lac": field(3),
            "ci": field(4),
            "station": concat_ws("_", field(3), field(4)),
        }
    )


def classify_signals(
    lines: DataFrame, grid: DataFrame, n_fields: int = SIGNAL_FIELDS
) -> DataFrame:
    """Validate each line for the grid job and add its ``subscriber``, cell and ``slot``.

    The subscriber ID is normalized as an integer, which strips any plus sign and leading zeros.
    """
    parsed = with_parsed(split_signalling(lines), number=as_long("subscriber"))
    located = locate_signals(
        with_time_slot(parsed, "time_text"), grid, keep_unknown=True
    )
    classified = quality.classify(
        located,
        (quality.BAD_FIELD_COUNT, width() != n_fields, width()),
        (quality.BAD_ID_LENGTH, ~has_id_length("subscriber"), "subscriber"),
        (quality.BAD_ID_FORMAT, isnull("number"), "subscriber"),
        (quality.UNKNOWN_STATION, isnull("x"), "station"),
        (quality.BAD_TIME, isnull("slot"), "time_text"),
    )
    subscriber = col("number").cast("string").alias("subscriber")
    return classified.select(
        *lines.columns, subscriber, "station", "x", "y", "slot", "reject_reason"
    )


def grid_presence(
    lines: DataFrame, grid: DataFrame, per_day: bool = False
) -> DataFrame:
    """Validate signals, map them to cells and deduplicate, per ``folder_day`` if ``per_day`` is set."""
    valid_signals = quality.accepted(classify_signals(lines, grid))
    return distinct_presence(valid_signals, per_day, day_col="folder_day")


def classify_periodic(lines: DataFrame, n_fields: int = UPDATE_FIELDS) -> DataFrame:
    """Validate each line for the online count, checking only the field count and ID length."""
    classified = quality.classify(
        split_signalling(lines),
        (quality.BAD_FIELD_COUNT, width() != n_fields, width()),
        (quality.BAD_ID_LENGTH, ~has_id_length("subscriber"), "subscriber"),
    )
    return classified.select(*lines.columns, "subscriber", "reject_reason")


def classify_events(lines: DataFrame, n_fields: int = SIGNAL_FIELDS) -> DataFrame:
    """Strictly validate each line and add ``subscriber``, ``ts``, ``lac``, ``ci`` and ``station``."""
    classified = quality.classify(
        with_parsed(
            split_signalling(lines), ts=as_timestamp("time_text", prefix="[A-Za-z]")
        ),
        (quality.BAD_FIELD_COUNT, width() != n_fields, width()),
        (quality.BAD_ID_FORMAT, ~is_valid_subscriber_id("subscriber"), "subscriber"),
        (quality.BAD_TIME, isnull("ts"), "time_text"),
    )
    return classified.select(
        *lines.columns, "subscriber", "ts", "lac", "ci", "station", "reject_reason"
    )


def signals(lines: DataFrame) -> DataFrame:
    """Return event log rows with a valid ID and timestamp, including those at unknown stations."""
    return quality.accepted(classify_events(lines, SIGNAL_FIELDS))


def updates(lines: DataFrame) -> DataFrame:
    """Return periodic log rows with a valid ID and timestamp, including those at unknown stations."""
    return quality.accepted(classify_events(lines, UPDATE_FIELDS))
