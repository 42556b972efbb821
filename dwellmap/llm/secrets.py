"""Scan for secrets, using a trigram index to prefilter candidate documents for each rule's regex."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from dwellmap.llm.corpus import (
    read_documents,
    summarize_spans,
    configure_arrow_batch_size,
    sanitized_text,
    join_findings,
)
from dwellmap.llm.trigrams import search_index, build_trigram_index, trigram_query

_OFFSET_FIELDS = ("start", "end", "secret_start", "secret_end")
_MATCHES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("start", "rule", *_OFFSET_FIELDS[1:]), pa.int64()))
)


@dataclass(frozen=True)
class SecretRule:
    """A regex, matched with ``re.ASCII``, whose ``group`` captures a secret of at least ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[str, int, int, int, int]]:
        """Yield the kind, match offsets and secret offsets of each leftmost non-overlapping match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield self.kind, *match.span(), *match.span(self.group)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer",
        r"(?i)\bauthorization:\x20*bearer\x20+([A-Za-z0-9._~+/=-]{16,})",
        group=1,
    ),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)@", group=1, min_length=4),
)


def _find_matches(rules: Sequence[SecretRule], rule_ids: Column) -> Column:
    """Match the text against the rules in ``rule_ids``, returning structs sortable by start, then rule."""

    def scan_text(text: str, ids: list[int]) -> list[tuple]:
        return [
            (start, i, *rest) for i in ids for _, start, *rest in rules[i].spans(text)
        ]

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def find_batch_matches(texts: pa.Array, id_lists: pa.Array) -> pa.Array:
        return pa.array(
            list(map(scan_text, map(str, texts), id_lists.to_pylist())), _MATCHES_TYPE
        )

    return find_batch_matches(sanitized_text(), rule_ids)


def _matches_to_spans(rules: Sequence[SecretRule], matches: Column) -> Column:
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def to_span(match: Column) -> Column:
        return struct(
            kinds[match["rule"]].alias("kind"),
            *(match[name].alias(name) for name in _OFFSET_FIELDS),
        )

    return transform(sort_array(matches), to_span)


def with_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add the ``spans`` of each document's secrets, sorted by start offset and then by rule order.

    Each span has its rule's ``kind``, the ``start`` and ``end`` of the match, and the ``secret_start``
    and ``secret_end`` of the captured secret. Offsets are in code points and end-exclusive. Rules with
    required trigrams run only on their candidates, and other rules run on all texts; the result is the
    same as a full scan with every rule. ``index`` may be a precomputed ``build_trigram_index`` result
    for the documents. No text is shuffled to find the spans, regardless of their number.

    Null and empty texts have no spans, and long texts are not truncated. All rows are preserved,
    including those with null or duplicate ids. Empty input produces empty output, and an existing
    ``spans`` column is overwritten.
    """
    configure_arrow_batch_size(docs.sparkSession)
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := trigram_query(rule.pattern))
    }
    full_scan_rule_ids = [
        rule_id for rule_id in range(len(rules)) if rule_id not in queries
    ]

    scanned = docs.withColumn(
        "spans", _find_matches(rules, lit(full_scan_rule_ids).cast("array<int>"))
    )
    if not queries:
        return scanned.withColumn("spans", _matches_to_spans(rules, col("spans")))
    if index is None:
        index = build_trigram_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    match = explode(_find_matches(rules, array("query"))).alias("match")
    verified = search_index(index, queries).select("key", match)
    joined, findings_col = join_findings(
        scanned, verified.groupBy("key").agg(collect_set("match").alias("found"))
    )
    matches = concat("spans", coalesce(findings_col, array()))
    return joined.withColumn("spans", _matches_to_spans(rules, matches)).drop(
        findings_col
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's assignment, access key and hex secret counts, and the spans of all secrets."""
    scanned = with_secrets(read_documents(spark, tables_dir))
    return summarize_spans(scanned, [rule.kind for rule in BASE_RULES])
