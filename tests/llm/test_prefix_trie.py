"""Test the prefix trie against a nested-dictionary reference. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from dwellmap.llm.prefix_trie import prefix_trie, with_end_digests
from tests.support.results import assert_rows
from tests.support.tables import create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(conversations):
    """Yield the expected node rows, without node IDs, from each conversation's list of turns."""
    nodes = [
        {
            "parent": None,
            "depth": 0,
            "size": 0,
            "members": [],
            "ends": [],
            "children": {},
        }
    ]
    for conv_id, turns in sorted(conversations.items()):
        node = nodes[0]
        node["members"].append(conv_id)
        for depth, (role, text) in enumerate(turns, 1):
            if (role, text) not in node["children"]:
                attrs = {"parent": node, "depth": depth, "size": len(text.encode())}
                nodes.append(attrs | {"members": [], "ends": [], "children": {}})
                node["children"][role, text] = nodes[-1]
            node = node["children"][role, text]
            node["members"].append(conv_id)
        node["ends"].append(str(conv_id))
    for node in reversed(nodes):
        members, children = node["members"], node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (
            sum(child["saved"] for child in children)
            + (len(members) - 1) * node["size"]
        )
        node_stats = (
            node["parent"] and node["parent"]["members"][0],
            len(members),
            len(children),
        )
        digest = hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()
        yield node["depth"], members[0], *node_stats, node["leaves"], node[
            "saved"
        ], digest


def create_turns_df(spark, conversations):
    rows = [
        (c, 3 * n - 7, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return create_df(spark, rows, TURNS_SCHEMA).repartition(3)


def assert_matches_reference(trie, conversations):
    assert_rows(
        with_end_digests(trie).drop("node", "parent"), reference_trie(conversations)
    )


@pytest.mark.parametrize("height", [3, 32])
def test_totals_match_reference_for_any_band_height(spark, height):
    rng = random.Random(height)
    conversations = {-3: []}
    for conv_id in range(200):
        prefix = rng.choice(list(conversations.values()))[: rng.randrange(25)]
        suffix = [
            (rng.choice("ab"), rng.choice(["", "é", "yes"]))
            for _ in range(rng.randrange(8))
        ]
        conversations[conv_id * 1001] = prefix + suffix
    conv_ids_df = create_df(
        spark, [(conv_id,) for conv_id in (*conversations, None, 0)], "conv_id bigint"
    )
    assert_matches_reference(
        prefix_trie(create_turns_df(spark, conversations), conv_ids_df, height),
        conversations,
    )


def test_handles_very_long_and_heavily_duplicated_conversations(spark):
    long_conv = [("user", f"step {n % 50}") for n in range(9000)]
    conversations = {
        1: long_conv,
        2: long_conv[:4096],
        3: [*long_conv[:8200], ("user", "stop")],
        4: long_conv[:1024],
    }
    conversations |= {
        conv_id: [("user", "hello"), ("assistant", "hi")] for conv_id in range(-5000, 0)
    }
    conversations |= {
        conv_id: [("user", f"question {conv_id}")] for conv_id in range(10, 1000)
    }
    assert_matches_reference(
        prefix_trie(create_turns_df(spark, conversations)), conversations
    )


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "long " * 200_000
    rows = [
        *[(1, 0, "user", long_text), (1, None, None, None), (1, 0, "user", long_text)],
        *[(2, -(2**63), "", ""), (2, 2**63 - 1, "user", long_text)],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "user", "nobody's")],
        *[(5, 0, "a", "x"), (5, 1, "a", "y"), (6, 0, "a", "y"), (6, 1, "a", "x")],
    ]
    extra_columns = dict.fromkeys(
        ["depth", "node", "parent", "digest", "above", "block", "high"], lit("extra")
    )
    prefix = [("", ""), ("user", long_text)]
    expected = {
        1: [*prefix, ("user", long_text)],
        2: prefix,
        3: [("ab", "c")],
        4: [("a", "bc")],
    }
    expected |= {5: [("a", "x"), ("a", "y")], 6: [("a", "y"), ("a", "x")]}
    assert_matches_reference(
        prefix_trie(create_df(spark, rows, TURNS_SCHEMA).withColumns(extra_columns)),
        expected,
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [(1, 0, "user", text) for text in "abc"] + [
        (2, None, "user", text) for text in "cba"
    ]
    assert (
        prefix_trie(create_df(spark, rows, TURNS_SCHEMA))
        .ends.groupBy("node")
        .count()
        .first()["count"]
        == 2
    )


def test_empty_input_has_no_root_and_invalid_height_raises(spark):
    assert (
        with_end_digests(prefix_trie(create_df(spark, [], TURNS_SCHEMA))).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 2"):
        prefix_trie(create_df(spark, [], TURNS_SCHEMA), height=1)
