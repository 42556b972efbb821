"""Test that trigram-indexed secret scanning has no false negatives. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmap.llm.corpus import read_documents
from dwellmap.llm.secrets import RULES, SecretRule, secret_findings, with_secrets
from dwellmap.llm.trigrams import search_index, build_trigram_index, trigram_query
from dwellmap.sources.scratch import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.results import assert_rows

FAKE_SECRETS = {
    "assign": "PassWord' : \"hunter22",
    "access": "AKIA" + "X" * 16,
    "hex": "0123456789ab" * 2,
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nQUJD",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 10,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": ".".join(["eyJ" + "x" * 8] * 3),
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "db://user:madeup@host.example",
}

patterns = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "é", "[ab]", "[a-c]", "[^a]", ".", r"\w"]),
    lambda inner: st.builds(
        str.format, st.sampled_from(["{}{}", "{}{}", "({}|{})"]), inner, inner
    )
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}", "{0}"]),
    ),
    max_leaves=8,
)


def satisfies(text, term):
    if isinstance(term, int):
        return term.to_bytes(3, "big") in text.encode().lower()
    return term is None or (all if term.needs_all else any)(
        satisfies(text, subterm) for subterm in term.terms
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.data(), patterns)
def test_every_regex_match_satisfies_the_trigram_query(data, pattern):
    text = data.draw(
        st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True, alphabet="abcBé_ ")
    )
    assert satisfies(text, trigram_query(pattern))


@pytest.mark.parametrize("pattern", ["[0-9a-f]{24,}", "ab", "abc|d", "(abc)?", "a.c"])
def test_patterns_without_mandatory_trigrams_have_no_query(pattern):
    assert trigram_query(pattern) is None


def test_materialized_index_returns_exactly_the_matching_documents(spark):
    rows = [
        (1, "an API_KEY"),
        (2, "an apikey"),
        (3, "an api"),
        (4, "key"),
        (5, "tok"),
        (6, "en"),
        (7, None),
    ]
    index = materialize(
        build_trigram_index(
            documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
        )
    )
    matches = search_index(
        index, dict(enumerate(map(trigram_query, ["api_?key", "token", "key"])))
    )
    assert_rows(
        matches.select("key.doc_id", "query"), [(1, 0), (2, 0), (1, 2), (2, 2), (4, 2)]
    )
    scanned_df = with_secrets(
        documents(spark, rows), [SecretRule("word", "apikey")], index
    )
    assert_rows(scanned_df.filter("size(spans) > 0").select("doc_id"), [(2,)])


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(0)
    near_misses = [
        "token: token: abcdefg",
        "secret=short",
        "to\u212aen=abcdefg",
        "😀",
        generate_text(0, 3),
    ]
    fragments = [*FAKE_SECRETS.values(), *near_misses]
    rows = [
        (i, rng.choice(" \n;").join(rng.choices(fragments, k=3))) for i in range(200)
    ]
    rows += make_edge_case_rows("token=abcdef")
    scanned_df = with_secrets(documents(spark, rows, clashing=True))
    assert_extra_columns_preserved(scanned_df, ["spans"])
    actual = scanned_df.select("text", "spans").collect()
    assert len(actual) == len(rows)
    for text, spans in actual:
        expected = (span for rule in RULES for span in rule.spans(text or ""))
        assert list(map(tuple, spans)) == sorted(expected, key=lambda span: span[1])
    assert {span.kind for _, spans in actual for span in spans} == set(FAKE_SECRETS)


def test_handles_empty_input_and_full_scan_only_rules(spark):
    assert with_secrets(documents(spark, [])).count() == 0
    scanned_df = with_secrets(
        documents(spark, [(1, "é=42")]), [SecretRule("number", "=([0-9]+)", group=1)]
    )
    assert list(map(tuple, scanned_df.first().spans)) == [("number", 1, 4, 2, 4)]


def test_sample_findings_match_reference_regex_scan(spark, small_dir):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    reference_rules = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]

    def summarize_findings(doc_id, text):
        spans = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            ]
            for kind, pattern, min_length in reference_rules
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(sum(spans, []), key=lambda s: s[1])
        )
        return (
            doc_id,
            *map(len, spans),
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    texts = read_documents(spark, small_dir).select("doc_id", "text").collect()
    assert_rows(
        secret_findings(spark, small_dir), [summarize_findings(*row) for row in texts]
    )
