"""A trigram inverted index, searched with Boolean queries derived from regular expressions (Cox, 2012).

A trigram is three ASCII-lowercased UTF-8 bytes packed into an integer. The index is split into
segments of a few megabytes of text, which keeps posting lists short even for common trigrams. Each
segment also stores its texts, so candidates can be verified locally without a shuffle.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
)

from dwellmap.llm.batches import to_list_array, iter_slices, text_bytes
from dwellmap.llm.corpus import row_key, configure_arrow_batch_size, sanitized_text

# A subpattern that expands to more exact strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 16

_SEGMENT_SCHEMA = (
    "keys array<struct<doc_id: bigint, text_hash: bigint>>, texts array<string>, "
    "postings map<int, array<int>>"
)


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: tuple["int | Query", ...]

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, int) else term.trigrams()
                for term in self.terms
            )
        )

    def matches(self, postings: Column) -> Column:
        """Return the positions of the documents in a segment that satisfy the query."""
        posting_lists = (
            (
                coalesce(postings[term], array())
                if isinstance(term, int)
                else term.matches(postings)
            )
            for term in self.terms
        )
        return reduce(array_intersect if self.needs_all else array_union, posting_lists)


def _all_of(terms: Iterable[int | Query | None]) -> Query | None:
    """Combine terms with AND. Throughout this module, a ``None`` query matches every text."""
    required_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return Query(True, required_terms) if required_terms else None


def _any_of(terms: Iterable[Query | None]) -> Query | None:
    alternatives = tuple(dict.fromkeys(terms))
    return None if None in alternatives else Query(False, alternatives)


def _as_query(part: set[bytes] | Query | None) -> Query | None:
    if not isinstance(part, set):
        return part
    return _any_of(
        _all_of(
            int.from_bytes(literal[i : i + 3], "big") for i in range(len(literal) - 2)
        )
        for literal in sorted(part)
    )


def _expand_char_class(members: list) -> set[bytes] | None:
    """Expand a character class to its exact strings, or return ``None`` if too large or unsupported."""
    code_points: list[int] = []
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        low, high = (value, value) if opcode is syntax.LITERAL else value
        if len(code_points) + high - low >= MAX_EXACT_STRINGS:
            return None
        code_points += range(low, high + 1)
    return {chr(code_point).encode().lower() for code_point in code_points}


def _analyze_node(opcode, value) -> set[bytes] | Query | None:
    """Return a regex node's exact strings if there are few, otherwise a query that all its matches satisfy."""
    if opcode is syntax.LITERAL:
        return _expand_char_class([(opcode, value)])
    if opcode is syntax.IN:
        return _expand_char_class(value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches) if all_exact else _any_of(map(_as_query, branches))
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_node(syntax.BRANCH, (None, [[], body]))
        required = _analyze_sequence(list(body) * min(min_repeats, 3))
        return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return None


def _analyze_sequence(nodes: Iterable) -> set[bytes] | Query | None:
    """Apply :func:`_analyze_node` to a sequence, concatenating adjacent exact strings so trigrams span nodes."""
    parts, exact_strings = [], {b""}
    for part in (_analyze_node(*node) for node in nodes):
        if not isinstance(part, set):
            parts, exact_strings = [*parts, exact_strings, part], {b""}
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            parts, exact_strings = [*parts, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return _all_of(map(_as_query, [*parts, exact_strings])) if parts else exact_strings


def trigram_query(pattern: str) -> Query | None:
    """Build a query satisfied by every text that contains a match for the pattern under ``re.ASCII``.

    Return ``None`` if the pattern has no required trigrams, in which case the index cannot prune candidates.
    """
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def _build_segment(
    keys: pa.Array, texts: pa.Array, is_indexed: np.ndarray
) -> pa.RecordBatch:
    data, offsets = text_bytes(pc.ascii_lower(texts))
    data_int32 = data.astype(np.int32)
    codes = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]
    positions = np.flatnonzero(is_indexed[codes])
    rows = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + 3 <= offsets[rows + 1]
    entries = np.sort(
        codes[positions[in_bounds]].astype(np.int64) << 32 | rows[in_bounds]
    )
    entries = entries[np.diff(entries, prepend=-1) != 0]
    trigrams, starts = np.unique((entries >> 32).astype(np.int32), return_index=True)
    posting_lists = to_list_array(
        entries.astype(np.int32), np.append(starts, len(entries))
    )
    postings = pa.MapArray.from_arrays([0, len(trigrams)], trigrams, posting_lists)
    doc_columns = (
        pa.ListArray.from_arrays([0, len(column)], column) for column in (keys, texts)
    )
    return pa.record_batch([*doc_columns, postings], ["keys", "texts", "postings"])


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[int] | None = None
) -> DataFrame:
    """Build one row per segment, with ``keys``, ``texts`` and ``postings`` (trigram to document positions).

    Index all trigrams when persisting for later searches. If the queries are known, pass ``trigrams``
    to index only those they use. Null and empty texts do not appear in any posting list.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(1 << 24, trigrams is None)
        is_indexed[list(trigrams or ())] = True
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                yield _build_segment(
                    batch["key"][rows], batch["text"][rows], is_indexed
                )

    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        row_key().alias("key"), sanitized_text().alias("text")
    ).mapInArrow(build_segments, _SEGMENT_SCHEMA)


def search_index(index_df: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return a row of ``key``, ``text`` and ``query`` id for each document and each query it satisfies."""

    def find_matches(query_id: int) -> Column:
        def build_match(position: Column) -> Column:
            key = col("keys")[position]
            text = col("texts")[position]
            return struct(
                key.alias("key"), text.alias("text"), lit(query_id).alias("query")
            )

        return transform(queries[query_id].matches(col("postings")), build_match)

    return index_df.select(inline(concat(*map(find_matches, queries))))
