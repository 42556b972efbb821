"""Row-level validation and data quality counts.

Parsers first *classify* their input: they keep every line and set ``reject_reason`` to the first failed
check, or to null if all pass. Jobs, quarantine and quality reports all rely on that column.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from dwellmap.functions import ColumnOrName, as_column
from dwellmap.functions.text import as_long, has_id_length

OK = "ok"
BAD_FIELD_COUNT = "bad_field_count"
BAD_ID_LENGTH = "bad_id_length"
BAD_ID_FORMAT = "bad_id_format"
UNKNOWN_STATION = "unknown_station"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
BAD_ENCODING = "bad_encoding"
BAD_ENTRY = "bad_entry"
NO_POSITIVE_COUNT = "no_positive_count"

SIGNAL_FAULTS = (
    BAD_FIELD_COUNT,
    BAD_ID_LENGTH,
    BAD_ID_FORMAT,
    UNKNOWN_STATION,
    BAD_TIME,
)
OUTCOMES = (
    OK,
    *SIGNAL_FAULTS,
    BAD_NUMBER,
    BAD_DATE,
    BAD_ENCODING,
    BAD_ENTRY,
    NO_POSITIVE_COUNT,
)

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33

logger = logging.getLogger(__name__)


def classify(df: DataFrame, *checks: tuple[str, Column, ColumnOrName]) -> DataFrame:
    """Set ``reject_reason`` from the first failing ``(reason, failed, checked value)`` check.

    If the input has a ``bad_value`` column, it is set to the failing value cast to a string.
    """
    result_cols = {
        "reject_reason": coalesce(
            *(when(failed, reason) for reason, failed, _ in checks)
        )
    }
    if "bad_value" in df.columns:
        bad_values = (
            when(failed, as_column(value).cast("string")) for _, failed, value in checks
        )
        result_cols["bad_value"] = coalesce(*bad_values)
    return df.withColumns(result_cols)


def accepted(classified: DataFrame) -> DataFrame:
    """Return the rows that passed every check."""
    return classified.filter(isnull("reject_reason")).drop("reject_reason")


def filter_rejected(classified: DataFrame) -> DataFrame:
    """Return the rows that failed a check, with their reject reason."""
    return classified.filter(isnotnull("reject_reason"))


def _outcome() -> Column:
    return coalesce("reject_reason", lit(OK))


def reject_counts(classified: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each ``reason``; accepted rows count as ``ok``."""
    return classified.groupBy(_outcome().alias("reason")).agg(count("*").alias("n"))


def count_outcomes(classified: DataFrame) -> dict[str, int]:
    """Collect the small result of :func:`reject_counts` into a dictionary."""
    return dict(reject_counts(classified).collect())


class RejectCounter:
    """Collects exact row counts by outcome while a job consumes ``accepted``, usually without a second scan.

    The counts are observed metrics, which Spark double-counts when it reruns a completed task after
    executor loss. To detect this, each task also records a marker for its partition. If a marker appears
    twice, the metrics are discarded and the rows are counted with a separate query.
    """

    def __init__(self, classified: DataFrame) -> None:
        self._classified = classified
        self._observation = Observation()
        outcome_code = coalesce(
            *(when(_outcome() == outcome, i) for i, outcome in enumerate(OUTCOMES))
        )
        encoded = classified.withColumns(
            {"_outcome": outcome_code, "_row": monotonically_increasing_id()}
        )
        counts = (
            count_if(col("_outcome") == i).alias(outcome)
            for i, outcome in enumerate(OUTCOMES)
        )
        partition_marker = when(col("_row") % 2**_ROW_BITS == 0, col("_row"))
        num_reruns = (
            count(partition_marker) - size(collect_set(partition_marker))
        ).alias("repeats")
        self.accepted = accepted(
            encoded.observe(self._observation, *counts, num_reruns)
        ).drop("_outcome", "_row")

    def _observed(self) -> dict[str, int]:
        """Return the observed metrics, or an empty dictionary if they are missing or unreliable."""
        try:
            metrics = dict(self._observation.get)
        except Py4JJavaError as error:
            # When no row is accepted, AQE prunes the stage along with its metrics.
            # That leaves an empty row, which PySpark then fails to convert.
            if "toPyRow" not in error.errmsg:
                raise
            return {}
        if num_reruns := metrics.pop("repeats", 0):
            logger.warning(
                "%d tasks were repeated, so the lines are counted again", num_reruns
            )
            return {}
        return metrics

    def counts(self) -> dict[str, int]:
        """Return the nonzero counts by outcome. Call this after an action on ``accepted`` has finished."""
        counts = self._observed() or count_outcomes(self._classified)
        return {outcome: n for outcome, n in counts.items() if n}


def filter_valid_subscribers(df: DataFrame, numeric: bool = False) -> DataFrame:
    """Keep rows whose ``subscriber`` ID has a valid length.

    If ``numeric`` is set, the ID must also be an integer. It is normalized by removing any plus sign
    and leading zeros, which can shorten it.
    """
    df = df.filter(has_id_length("subscriber"))
    if numeric:
        df = df.withColumn("subscriber", as_long("subscriber").cast("string"))
        df = df.filter(isnotnull("subscriber"))
    return df
