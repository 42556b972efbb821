"""Parsers for the two tab-separated service usage feeds: daily usage and individual data sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, isnotnull, isnull

from dwellmap.feeds.generic import classify_delimited, build_numeric_checks
from dwellmap.functions.text import (
    TAB,
    as_compact_date,
    as_long,
    as_timestamp,
    is_valid_subscriber_id,
)
from dwellmap.operators import quality
from dwellmap.operators.fields import (
    field,
    fields_from,
    width,
    with_fields,
    with_parsed,
)

USAGE_FIXED_FIELDS = 5

TRAFFIC_FIELDS = 10
TRAFFIC_KEYS = (0, 3)  # subscriber, label
TRAFFIC_MEASURES = (6, 7)  # visits, bytes


def classify_usage(lines: DataFrame) -> DataFrame:
    """Parse and validate lines of ``subscriber``, ``day``, ``label_id``, ``times`` and ``flows``.

    Any trailing fields are attributes and are kept in ``attrs`` as a single tab-separated string.
    """
    parsed = with_parsed(
        with_fields(lines, TAB),
        day=as_compact_date(field(1)),
        times=as_long(field(3)),
        flows=as_long(field(4)),
    ).withColumns(
        {
            "subscriber": field(0),
            "label_id": field(2),
            "attrs": array_join(fields_from(USAGE_FIXED_FIELDS), "\t"),
        }
    )
    return quality.classify(
        parsed,
        (quality.BAD_FIELD_COUNT, width() < USAGE_FIXED_FIELDS, width()),
        *build_numeric_checks(times=3, flows=4),
        (quality.BAD_DATE, isnull("day"), field(1)),
    ).drop("fields")


def classify_traffic(lines: DataFrame) -> DataFrame:
    """Validate the field count and both measures of session lines; columns keep positional names."""
    return classify_delimited(lines, TAB, TRAFFIC_FIELDS, TRAFFIC_MEASURES)


def traffic_rows(lines: DataFrame) -> DataFrame:
    """Return the accepted sessions that also have a valid subscriber ID and start time."""
    sessions = with_parsed(
        quality.accepted(classify_traffic(lines)), ts=as_timestamp("c1")
    )
    renamed = sessions.withColumnsRenamed(
        {"c0": "subscriber", "c3": "label_id", "c6": "times", "c7": "flows"}
    )
    return renamed.filter(
        is_valid_subscriber_id("subscriber") & isnotnull("ts")
    ).select(*lines.columns, "subscriber", "ts", "label_id", "times", "flows")
