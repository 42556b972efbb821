"""Licence detection using k-gram matching and diagonal voting.

The word k-grams of each text are joined to the template k-grams. Each hit votes for the diagonal
``position in the text - position in the template``. Inserting or deleting a word shifts the diagonal
by one, so neighbouring diagonals are merged into bands. A passage within ``e`` edits of a template of
``n`` words shares at least ``n - k + 1 - k * e`` of its k-grams, so bands with fewer votes can be
filtered out without false negatives. The remaining candidates are verified by word-level alignment
with the template. Alignment only needs a dictionary-encoded text, in which all words outside the
template vocabulary share one code.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from dwellmap.llm.batches import (
    to_list_array,
    byte_set,
    gram_hashes,
    rolling_hashes,
    iter_slices,
    word_hashes,
)
from dwellmap.llm.corpus import (
    unique_column_name,
    read_documents,
    row_key,
    configure_arrow_batch_size,
    sanitized_text,
    with_struct_fields,
    join_findings,
)
from dwellmap.llm.license_texts import BASE_PHRASES, TEMPLATES, Template
from dwellmap.operators.lookup import materialize_lookup

# Every non-alphanumeric ASCII character is a word separator.
_WORD_SEPARATORS = byte_set(bytes(range(128))) & ~byte_set(
    (ascii_letters + digits).encode()
)

_MATCH_FIELDS = {
    "template": pa.int32(),
    "label": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "score": pa.float64(),
}
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "licenses": pa.list_(pa.struct(_MATCH_FIELDS))}
)


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template's word hashes and the maximum edit distance allowed for a match."""

    label: str
    words: np.ndarray
    max_edits: int

    def min_votes(self, k: int) -> int:
        return len(self.words) - k + 1 - k * self.max_edits


def _compile_template(template: Template, k: int) -> _CompiledTemplate:
    words, _ = word_hashes(pa.array([template.text]), _WORD_SEPARATORS)
    compiled = _CompiledTemplate(
        template.label, words, int(round(len(words) * (1 - template.min_score), 6))
    )
    if compiled.min_votes(k) < 1 or compiled.max_edits < 0:
        raise ValueError(
            f"a match of {template.label!r} need not share {k} consecutive words with it"
        )
    return compiled


def _extract_ngram_positions(docs: DataFrame, k: int) -> DataFrame:
    """Return one row per word k-gram, with its document ``key``, ``position`` and ``gram`` hash."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                grams = gram_hashes(
                    *word_hashes(batch["text"][rows], _WORD_SEPARATORS), k
                )
                yield pa.record_batch(
                    {"key": batch["key"][rows], "grams": to_list_array(*grams)}
                )

    return (
        docs.select(row_key().alias("key"), sanitized_text().alias("text"))
        .mapInArrow(
            hash_ngrams,
            "key struct<doc_id: bigint, text_hash: bigint>, grams array<bigint>",
        )
        .select("key", posexplode("grams").alias("position", "gram"))
    )


def _find_candidate_spans(
    docs: DataFrame, templates: Sequence[_CompiledTemplate], k: int
) -> DataFrame:
    """For each ``key``, collect the spans that meet a template's vote threshold into ``found``."""
    template_grams = docs.sparkSession.createDataFrame(
        [
            (gram, template_id, offset, template.max_edits, template.min_votes(k))
            for template_id, template in enumerate(templates)
            for offset, gram in enumerate(rolling_hashes(template.words, k).tolist())
        ],
        "gram bigint, template int, offset int, max_edits int, min_votes int",
    )
    diagonal = (col("position") - col("offset")).alias("diagonal")
    diagonals = (
        _extract_ngram_positions(docs, k)
        .join(materialize_lookup(template_grams.coalesce(1)), "gram")
        .groupBy("key", "template", "max_edits", "min_votes", diagonal)
        .agg(
            count("*").alias("votes"),
            F.min("position").alias("start"),
            F.max("position").alias("last"),
        )
    )
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "max_edits"
    )
    return (
        diagonals.withColumn("band", count_if(is_band_start).over(diagonal_window))
        .groupBy("key", "template", "min_votes", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            (F.max("last") + k).alias("end"),
        )
        .where(col("votes") >= col("min_votes"))
        .groupBy("key")
        .agg(sort_array(collect_list(array("template", "start", "end"))).alias("found"))
    )


def _encode_words(vocabulary: np.ndarray, code_type: np.dtype) -> Column:
    """Encode words as indices into a sorted vocabulary, packed as bytes. Unknown words map to 0."""

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoded_texts = []
        for rows in iter_slices(texts):
            words, offsets = word_hashes(texts[rows], _WORD_SEPARATORS)
            indices = np.searchsorted(vocabulary, words, "right") - 1
            codes = np.where(vocabulary[indices] == words, indices, 0).astype(code_type)
            encoded_texts += [
                codes[start:end].tobytes() for start, end in pairwise(offsets)
            ]
        return pa.array(encoded_texts, pa.binary())

    return encode(sanitized_text())


def _edit_distances(
    template: np.ndarray, passage: np.ndarray, free_start: bool
) -> np.ndarray:
    """Compute the template's word-level edit distance at each end position in the passage, row by row."""
    positions = np.arange(len(passage) + 1)
    row = np.zeros_like(positions) if free_start else positions
    for word in template:
        costs = row + 1
        np.minimum(costs[1:], row[:-1] + (passage != word), out=costs[1:])
        row = np.minimum.accumulate(costs - positions) + positions
    return row


def _find_alignments(
    template: _CompiledTemplate, passage: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield (start, end, score) for all exact matches and the best fuzzy matches that overlap no better one."""
    size = len(template.words)
    edits = _edit_distances(template.words, passage, free_start=True)
    ends = np.flatnonzero(edits <= template.max_edits)
    covered = np.zeros(len(passage), bool)
    for end in ends[np.argsort(edits[ends], kind="stable")].tolist():
        start = end - size
        if edits[end]:
            if covered[end - size + template.max_edits : end].any():
                continue
            reversed_span = passage[max(start - template.max_edits, 0) : end][::-1]
            start = end - int(
                np.argmin(
                    _edit_distances(
                        template.words[::-1], reversed_span, free_start=False
                    )
                )
            )
            if covered[start:end].any():
                continue
        covered[start:end] = True
        yield start, end, 1 - int(edits[end]) / size


def _verify_spans(
    words: np.ndarray,
    spans: list[list[int]],
    templates: Sequence[_CompiledTemplate],
    k: int,
) -> list[tuple]:
    """Pad sorted spans to cover words whose votes may be lost to edits, then merge and align them."""
    passages: list[list[int]] = []
    for template_id, start, end in spans:
        margin = k * templates[template_id].max_edits
        if (
            passages
            and passages[-1][0] == template_id
            and start - margin <= passages[-1][2]
        ):
            passages[-1][2] = max(passages[-1][2], end + margin)
        else:
            passages.append([template_id, max(start - margin, 0), end + margin])
    matches = (
        (template_id, templates[template_id].label, low + start, low + end, score)
        for template_id, low, high in passages
        for start, end, score in _find_alignments(
            templates[template_id], words[low:high]
        )
    )
    return sorted(matches, key=lambda match: match[2])


def with_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 2
) -> DataFrame:
    """Add each document's ``n_words`` and its ``licenses``, ordered by start and then by template.

    Each match contains the ``template`` index and ``label``, zero-based ``start`` and ``end`` word
    offsets, and a ``score`` that is 1 for an exact match. Matching ignores ASCII case, punctuation and
    whitespace. When overlapping fuzzy matches tie, the first is returned. Regardless of the number
    of matches, the text column is only shuffled if it is used downstream.

    Null and empty texts have no words and no matches, and long texts are not truncated. All rows are
    preserved, including those with null or duplicate ids. Empty input gives empty output, and
    existing columns with the output names are overwritten.
    """
    configure_arrow_batch_size(docs.sparkSession)
    compiled = [_compile_template(template, k) for template in templates]
    vocabulary = np.unique(
        np.concatenate(
            [np.zeros(1, np.uint64), *(template.words for template in compiled)]
        )
    )
    code_type = np.min_scalar_type(len(vocabulary) - 1).newbyteorder("<")

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def verify(encoded_texts: pa.Array, candidates: pa.Array) -> pa.Array:
        results = []
        for encoded_text, spans in zip(
            encoded_texts.to_pylist(), candidates.to_pylist()
        ):
            codes = np.frombuffer(encoded_text, code_type)
            results.append(
                (
                    len(codes),
                    (
                        _verify_spans(vocabulary[codes], spans, compiled, k)
                        if spans
                        else []
                    ),
                )
            )
        return pa.array(results, _RESULT_TYPE)

    encoded_col = unique_column_name(docs, "outline")
    encoded_docs = docs.withColumn(encoded_col, _encode_words(vocabulary, code_type))
    joined, candidates_col = join_findings(
        encoded_docs, _find_candidate_spans(docs, compiled, k)
    )
    return with_struct_fields(joined, verify(encoded_col, candidates_col)).drop(
        encoded_col, candidates_col
    )


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report where each document mentions the four main licences, plus all its labels and its best score."""
    base = F.filter("licenses", lambda match: match["template"] < len(BASE_PHRASES))
    labels = {"base_labels": base["label"], "labels": col("licenses.label")}
    return with_licenses(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        array_min(base["start"]).alias("first_word"),
        array_max(base["start"]).alias("last_word"),
        *(
            array_join(sort_array(array_distinct(column)), ",").alias(name)
            for name, column in labels.items()
        ),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )
