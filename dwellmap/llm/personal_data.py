"""Personal data (PII) detection using bootstrapped contextual extraction (Agichtein and Gravano, 2000).

Validated email addresses, IP addresses, card numbers and phone numbers are the seeds. All identifiers
in the corpus and their surrounding lexical patterns form a bipartite graph. A pattern is trusted if
most of its distinct values are known to be of one kind. Trusted patterns label more values, which in
turn support more patterns, until convergence. Duplicate texts add no evidence.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    product,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from dwellmap.llm.corpus import (
    read_documents,
    row_key,
    summarize_spans,
    configure_arrow_batch_size,
    sanitized_text,
    join_findings,
)
from dwellmap.llm.identifiers import KINDS, PREFILTER_PATTERN, mentions, seed_spans
from dwellmap.sources.scratch import materialize

MIN_CONFIDENCE = 0.6

# Score each pattern as if it had also occurred with this many non-PII values, so that a few
# chance co-occurrences with seeds do not make it trusted.
CONFIDENCE_SMOOTHING = 5

# Label a value only if at least this fraction of its patterns is trusted. This excludes, for example,
# a date that follows "call me on" once but also appears in many other contexts.
MIN_TRUSTED_SHARE = 0.125

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_MENTIONS_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"value": pa.string(), "patterns": pa.list_(pa.string())})
)


def _apply_text_udf(
    func: Callable, return_type: pa.DataType, *extra_cols: Column
) -> Column:
    """Apply ``func`` to the text and extra columns. Return null for texts that cannot contain an identifier."""

    @arrow_udf(from_arrow_type(return_type))
    def apply_to_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            results[row] = func(*(column[row].as_py() for column in (texts, *columns)))
        return pa.array(results, return_type)

    return apply_to_batch(sanitized_text(), *extra_cols)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each identifier's document ``key``, ``start``, ``end``, ``patterns`` and, for seeds, ``kind``.

    The ``value`` column is hashed so that mention tables do not contain personal data in plain text.
    """
    configure_arrow_batch_size(docs.sparkSession)
    mentions_df = docs.select(
        row_key().alias("key"), inline(_apply_text_udf(mentions, _MENTIONS_TYPE))
    )
    return mentions_df.withColumn("value", xxhash64("value"))


def _most_likely_kind(agg_func: Callable[[Column], Column]) -> Column:
    """Aggregate confidences per kind and return the highest ``confidence`` with its ``kind``."""

    def score_kind(kind: str) -> Column:
        confidence = agg_func(when(col("kind") == kind, col("confidence")))
        return struct(confidence.alias("confidence"), lit(kind).alias("kind"))

    return greatest(*map(score_kind, KINDS))


def _find_trusted_patterns(
    edges: DataFrame, known_values: DataFrame, min_confidence: float
) -> DataFrame:
    """Return patterns whose values have a smoothed mean confidence of at least ``min_confidence`` for a kind."""
    best = _most_likely_kind(
        lambda confidence: F.round(
            F.sum(confidence) / (count("*") + CONFIDENCE_SMOOTHING), 6
        )
    )
    scored = (
        edges.join(known_values, "value", "left")
        .groupBy("pattern")
        .agg(best.alias("best"))
    )
    return scored.select("pattern", "best.*").where(col("confidence") >= min_confidence)


def _score_values(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Score each value as the noisy-OR of its trusted patterns, taking its kind from the most confident one."""
    return (
        edges.join(patterns, "pattern", "left")
        .groupBy("value")
        .agg(
            _most_likely_kind(F.max)["kind"].alias("kind"),
            F.round(1 - product(1 - col("confidence")), 6).alias("confidence"),
            (count("kind") / count("*")).alias("trusted_share"),
        )
        .where(col("trusted_share") >= MIN_TRUSTED_SHARE)
        .drop("trusted_share")
    )


def bootstrap(
    mentions_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> tuple[DataFrame, DataFrame]:
    """Learn trusted patterns and known values from mentions, keyed by ``pattern`` and ``value`` respectively.

    Both results have ``kind`` and ``confidence``. Known values are never updated, so the loop terminates.
    """
    edges = materialize(
        mentions_df.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    seeds = (
        mentions_df.where(isnotnull("kind"))
        .groupBy("value")
        .agg(F.min("kind").alias("kind"))
    )
    known_values = materialize(seeds.withColumn("confidence", lit(1.0)))
    while True:
        patterns = materialize(
            _find_trusted_patterns(edges, known_values, min_confidence)
        )
        if patterns.isEmpty():
            return patterns, known_values
        new_values = materialize(
            _score_values(edges, patterns).join(known_values, "value", "left_anti")
        )
        if new_values.isEmpty():
            return patterns, known_values
        known_values = known_values.unionByName(new_values)


def _discover_spans(docs: DataFrame, min_confidence: float) -> DataFrame:
    """For each ``key``, collect the spans discovered by bootstrapping into ``found``."""
    mentions_df = materialize(find_mentions(docs))
    patterns, known_values = bootstrap(mentions_df, min_confidence)
    span_cols = ("key", "start", "end")
    unlabeled = mentions_df.where(isnull("kind"))
    by_value = (
        unlabeled.select(*span_cols, "value").join(known_values, "value").drop("value")
    )
    by_context = unlabeled.select(
        *span_cols, explode("patterns").alias("pattern")
    ).join(patterns, "pattern")

    def collect_sorted_spans(kind: str) -> Column:
        span = struct(lit(f"{kind}_like").alias("kind"), "start", "end")
        return sort_array(collect_list(when(col("kind") == kind, span)))

    return (
        by_value.unionByName(by_context.drop("pattern"))
        .groupBy(*span_cols)
        .agg(_most_likely_kind(F.max)["kind"].alias("kind"))
        .groupBy("key")
        .agg(concat(*map(collect_sorted_spans, KINDS)).alias("found"))
    )


def with_personal_data(
    docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add the ``spans`` of each document's personal data: ``kind``, ``start`` and ``end`` in code points.

    Seed spans come first, ordered by kind (``email``, ``ip``, ``card``, ``phone``) and then by start. They
    are followed by ``email_like`` and so on: identifiers that match a trusted pattern or a known value.

    Null and empty texts have no spans, and long texts are not truncated. Ties between kinds resolve to
    the last one alphabetically. All rows are preserved, including those with null or duplicate ids.
    Empty input gives empty output, and an existing ``spans`` column is overwritten.
    """
    with_seeds = docs.withColumn("spans", _apply_text_udf(seed_spans, _SPANS_TYPE))
    joined, discovered_col = join_findings(
        with_seeds, _discover_spans(docs, min_confidence)
    )
    spans = concat(*(coalesce(name, array()) for name in ("spans", discovered_col)))
    return joined.withColumn("spans", spans).drop(discovered_col)


def _redact_text(text: str, discovered: list[dict] | None) -> str | None:
    """Replace seed and discovered spans with ``[KIND]`` placeholders. Return ``None`` if there are no spans."""
    spans = seed_spans(text) + [tuple(span.values()) for span in discovered or ()]
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += text[position:start], f"[{kind.upper()}]"
        position = max(position, end)
    return "".join(parts) + text[position:] if spans else None


def redact_personal_data(
    docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace each span from :func:`with_personal_data` with ``[KIND]``, preserving all rows and columns.

    Overlapping spans are merged and use the kind of the first. Texts without spans, including nulls,
    are unchanged. If an ``n_chars`` column exists, it is recomputed for redacted texts.
    """
    joined, temp_col = join_findings(docs, _discover_spans(docs, min_confidence))
    redacted = joined.withColumn(
        temp_col, _apply_text_udf(_redact_text, pa.string(), col(temp_col))
    )
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(temp_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return redacted.withColumns(updates).drop(temp_col)


def personal_data_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's validated identifier counts by kind and the locations of all personal data."""
    return summarize_spans(with_personal_data(read_documents(spark, tables_dir)), KINDS)
