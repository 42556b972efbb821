"""Test PII seed detection against reference regexes, and test bootstrapping. All personal data is synthetic."""

import random
import re
import time
from hashlib import sha256
from math import prod

from dwellmap.llm import personal_data
from dwellmap.llm.corpus import read_documents
from dwellmap.llm.identifiers import KINDS, mentions, seed_spans
from dwellmap.llm.personal_data import (
    personal_data_findings,
    redact_personal_data,
    with_personal_data,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
)
from tests.support.results import assert_rows


def is_luhn_valid(digits):
    return sum(digits[-1::-2] + [2 * d - 9 * (d > 4) for d in digits[-2::-2]]) % 10 == 0


def reference_spans(text):
    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(c) for c in match[0] if c.isdigit()])
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = "a @ b.example . . - + ( ) 1 25 256 007 10.0.0 4111111111111111 4111 +1555 é % ٣".split() + [
        " "
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(40_000)
    ]
    assert [seed_spans(text) for text in texts] == [
        reference_spans(text) for text in texts
    ]
    assert {span[0] for text in texts for span in seed_spans(text)} == set(KINDS)


def test_long_runs_take_linear_time():
    start = time.process_time()
    for run in ("a", "1", "1 ", "a.", "+1", "a@", "1."):
        mentions(run * 100_000 + " @")
    assert time.process_time() - start < 10


def test_bootstrap_iteratively_learns_patterns_and_values_from_seeds(spark):
    texts = [f"please ring +1 555 010 {1000 + i} soon" for i in range(80)]
    texts += [f"please ring 555-{2000 + i} soon" for i in range(20)]
    texts += [f"our hotline 555-{2000 + i} waits" for i in range(21)]
    texts += ["somewhere 555-2001 stands", "please ring 2014-10-20 soon"]
    texts += [f"{a}{b} 2014-10-20 {b}{a}" for a in "abcdefgh" for b in "ijklm"]
    texts += [f"order number {700_000 + i} shipped" for i in range(30)]
    texts += ["order number +1 555 010 9999"] * 50
    scanned = with_personal_data(documents(spark, enumerate(texts))).collect()
    spans = (
        (row.text, span.kind, row.text[span.start : span.end])
        for row in scanned
        for span in row.spans
    )
    learned_spans = {span for span in spans if span[1] != "phone"}
    assert learned_spans == {
        (text, "phone_like", re.search("[0-9-]+", text)[0]) for text in texts[80:123]
    }


def test_spans_match_reference_on_edge_case_rows(spark):
    rows = make_edge_case_rows("made.up@mail.example 10.0.0.1")
    scanned = with_personal_data(documents(spark, rows, clashing=True))
    assert_extra_columns_preserved(scanned, ["spans"])
    actual = scanned.select("text", "spans").collect()
    assert len(actual) == len(rows)
    assert all(
        list(map(tuple, spans)) == reference_spans(text or "") for text, spans in actual
    )


def test_redaction_changes_only_spans_and_length(spark):
    rows = make_edge_case_rows("x@10.0.0.1 or 4111 1111 1111 1111.")
    redacted = redact_personal_data(documents(spark, rows, clashing=True))
    assert_extra_columns_preserved(redacted)
    expected = documents(spark, make_edge_case_rows("[EMAIL] or [CARD]."))
    assert_rows(redacted.select(expected.columns), expected.collect())
    assert redact_personal_data(documents(spark, [])).collect() == []


def test_sample_with_random_contexts_yields_only_seed_matches(spark, small_dir):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    texts = read_documents(spark, small_dir).select("doc_id", "text").collect()
    assert_rows(
        personal_data_findings(spark, small_dir),
        [build_expected_row(*row) for row in texts],
    )


def reference_bootstrap(edges, seeds, min_confidence):
    """Return trusted patterns and known values, each mapped to ``(confidence, kind)``, and the iteration count."""
    known, n_iterations = {value: (1.0, kind) for value, kind in seeds.items()}, 0
    while n_iterations := n_iterations + 1:
        trusted, learned = {}, {}
        for pattern in {pattern for pattern, _ in edges}:
            scores = [
                known.get(value, (0, None))
                for edge_pattern, value in edges
                if edge_pattern == pattern
            ]
            n_values = len(scores) + personal_data.CONFIDENCE_SMOOTHING
            best = max(
                (
                    round(
                        sum(c for c, value_kind in scores if value_kind == kind)
                        / n_values,
                        6,
                    ),
                    kind,
                )
                for kind in KINDS
            )
            trusted |= {pattern: best} if best[0] >= min_confidence else {}
        for value in {value for _, value in edges} - known.keys():
            scores = [
                trusted.get(pattern)
                for pattern, edge_value in edges
                if edge_value == value
            ]
            if len(
                trusted_scores := list(filter(None, scores))
            ) >= personal_data.MIN_TRUSTED_SHARE * len(scores):
                learned[value] = (
                    round(1 - prod(1 - c for c, _ in trusted_scores), 6),
                    max(trusted_scores)[1],
                )
        if not learned:
            return trusted, known, n_iterations
        known |= learned


def test_bootstrap_scores_match_reference_on_random_graph(spark):
    rng = random.Random(3)
    edges = {
        (f"p{(value + rng.randrange(-12, 13)) // 10}", value)
        for value in range(300)
        for _ in range(2)
    }
    seeds = {value: KINDS[value // 80] for value in range(300) if value % 80 < 25}
    rows = [([pattern], value, seeds.get(value)) for pattern, value in edges] * 2
    mentions_df = spark.createDataFrame(
        rows, "patterns array<string>, value bigint, kind string"
    )
    *expected, n_iterations = reference_bootstrap(edges, seeds, 0.2)
    assert n_iterations > 2 and len(seeds) < len(expected[1]) < 300
    for table, expected_scores in zip(
        personal_data.bootstrap(mentions_df, 0.2), expected
    ):
        scored = {row[0]: row for row in table.collect()}
        assert {key: row.kind for key, row in scored.items()} == {
            key: best[1] for key, best in expected_scores.items()
        }
        assert all(
            abs(row.confidence - expected_scores[key][0]) < 1e-5
            for key, row in scored.items()
        )
