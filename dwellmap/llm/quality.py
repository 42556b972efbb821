"""Document quality rules, compiled from a threshold table into one projection of built-in functions.

No shuffle is needed and no Python runs on the executors. Time complexity per text is ``O(n log n)``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from dwellmap.llm.corpus import (
    WHITE_SPACE,
    let,
    read_documents,
    sanitized_text,
    with_struct_fields,
    words,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that for it was with on as be by at this have are".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas plus".split(),
    "es": "de la que el en y a los del se las por un para con no una su al es".split(),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds for a ratio; ``None`` leaves that side unbounded."""

    ratio: str
    low: float | None = None
    high: float | None = None

    def is_broken(self, value: Column) -> Column:
        """Return whether the value is out of range, or null if the value is null."""
        return (value < lit(self.low)) | (value > lit(self.high))


# Based on the filters of Rae et al. (2021), with a looser duplicate-line limit to suit short documents.
THRESHOLDS = (
    Threshold("mean_word_length", 3, 10),
    Threshold("symbols_per_word", high=0.1),
    Threshold("letterless_word_share", high=0.3),
    Threshold("stop_word_share", low=0.02),
    Threshold("duplicate_line_share", high=0.5),
    Threshold("bullet_line_share", high=0.9),
    Threshold("ellipsis_line_share", high=0.3),
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by word trigrams that occur more than once."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram["hash"].isin(
                get(sorted_trigrams, i - 1)["hash"], get(sorted_trigrams, i + 1)["hash"]
            )

        positions = transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda t: sequence(t["at"], t["at"] + 2),
        )
        return size(array_distinct(flatten(positions)))

    def count_from_hashes(hashes: Column) -> Column:
        trigrams = transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("at"))
        )
        all_unique = size(array_distinct(hashes)) == size(hashes)
        return when(all_unique, 0).otherwise(
            let(sort_array(trigrams), count_covered_words)
        )

    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0)))
    return let(
        transform(start_tokens, lambda w, i: xxhash64(w, tokens[i + 1], tokens[i + 2])),
        count_from_hashes,
    )


def _compute_text_counts(
    text: Column, stop_words: Sequence[str], use_stop_words: Column
) -> Column:
    """Return a struct of the counts used to compute the quality ratios."""
    space = f"[{WHITE_SPACE}]"

    def build_counts(tokens: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        n_stop_words = size(
            F.filter(tokens, lambda word: lower(word).isin(*stop_words))
        )
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_letterless_words": size(
                F.filter(tokens, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_stop_words": when(use_stop_words, n_stop_words),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching_lines(f"^{space}*+[-*•]"),
            "n_ellipsis_lines": count_matching_lines(rf"[.…](?<=…|\.\.\.){space}*+\z"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _with_verdict(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    def check_threshold(threshold: Threshold) -> Column:
        numerator, denominator = RATIOS[threshold.ratio]
        return when(
            threshold.is_broken(try_divide(counts[numerator], counts[denominator])),
            threshold.ratio,
        )

    n_words = counts["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )
    failed_rules = array_compact(
        array(*map(check_threshold, thresholds)).cast("array<string>")
    )
    return (
        counts.withField("base_failed", base_failed)
        .withField("failed_rules", failed_rules)
        .withField("kept", ~base_failed & (size(failed_rules) == 0))
    )


def _build_quality_expr(
    docs: DataFrame,
    thresholds: Sequence[Threshold],
    stop_words: Mapping[str, Sequence[str]],
) -> Column:
    """Compile the thresholds into a single column expression."""
    if unknown := {threshold.ratio for threshold in thresholds} - RATIOS.keys():
        raise ValueError(
            f"unknown ratios {sorted(unknown)}; choose from {sorted(RATIOS)}"
        )
    language = col("lang") if "lang" in docs.columns else lit(None)
    use_stop_words = coalesce(language.cast("string").isin(*stop_words), lit(True))
    counts = _compute_text_counts(
        sanitized_text(), sorted(set().union(*stop_words.values())), use_stop_words
    )
    return let(counts, lambda bound_counts: _with_verdict(bound_counts, thresholds))


def with_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Add text counts, ``base_failed``, ``failed_rules`` and the ``kept`` flag to each document.

    A text fails the base check if it has fewer than 50 words or more than half are in repeated word
    trigrams. Otherwise it is kept unless a ratio is out of range; bounds are inclusive.

    Null and empty texts have no words and are not kept. Stop words from all configured languages are
    counted, and the stop word check is skipped if ``lang`` specifies any other language. Texts are not
    truncated, duplicate rows are evaluated independently, empty input produces empty output, and
    existing columns with the output names are overwritten.
    """
    return with_struct_fields(docs, _build_quality_expr(docs, thresholds, stop_words))


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`with_quality` marks as kept, without adding or overwriting columns.

    Null and empty texts are dropped. Long texts are not truncated, duplicate rows and rows with null
    ids are evaluated normally, and empty input produces empty output.
    """
    return docs.filter(_build_quality_expr(docs, thresholds, stop_words)["kept"])


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's main counts, pass/fail flags and failed rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = with_quality(read_documents(spark, tables_dir))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )
