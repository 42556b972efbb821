"""Test the token-counting automaton against a greedy WordPiece tokenizer."""

import random
import re
from string import punctuation

from tokenizers.models import WordPiece

from dwellmap.llm.corpus import read_documents, resolve_tokenizer_path
from dwellmap.llm.token_counts import (
    WordPieceCounter,
    document_token_counts,
    read_vocabulary,
    with_token_counts,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    split,
)
from tests.support.results import assert_rows

COUNT_COLUMNS = ("doc_id", "n_words", "n_tokens", "n_unknown")


def build_wordpiece_model(vocabulary):
    token_ids = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    return WordPiece(token_ids, unk_token="[UNK]", max_input_chars_per_word=10**6)


def reference_token_counts(model, doc_id, text):
    words = split(re.sub(f"[{re.escape(punctuation)}]", r" \g<0> ", text or ""))
    word_tokens = [model.tokenize(word) for word in words]
    return (
        doc_id,
        len(word_tokens),
        sum(map(len, word_tokens)),
        sum(tokens[0].id == 0 for tokens in word_tokens),
    )


def test_counts_match_greedy_tokenizer_on_random_vocabularies():
    rng = random.Random(0)

    def random_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    for _ in range(200):
        vocabulary = {
            rng.choice(["", "##"]) + random_word(4) for _ in range(rng.randrange(60))
        }
        counter, model = WordPieceCounter(vocabulary), build_wordpiece_model(vocabulary)
        for text in (random_word(12) for _ in range(100)):
            assert counter.count(text) == sum(
                token.id > 0 for token in model.tokenize(text)
            )


def test_counts_very_long_word_in_a_single_pass():
    counter = WordPieceCounter(["a", "##a", "##" + "a" * 5000 + "b"])
    assert counter.count("a" * 500_000) == 500_000


def test_handles_edge_case_rows_and_empty_input(spark):
    vocabulary = [
        "the",
        "of",
        "an",
        "##d",
        ",",
        "#",
        *"ghijklmnop",
        *(f"##{c}" for c in "ghijklmnopé"),
    ]
    rows = make_edge_case_rows("the,##and...")
    result = with_token_counts(documents(spark, rows, clashing=True), vocabulary)
    assert_extra_columns_preserved(result, COUNT_COLUMNS[1:])
    assert_rows(
        result.select(*COUNT_COLUMNS),
        [
            reference_token_counts(build_wordpiece_model(vocabulary), *row)
            for row in rows
        ],
    )
    assert with_token_counts(documents(spark, []), vocabulary).collect() == []


def test_sample_matches_wordpiece_tokenizer(spark, small_dir):
    model = build_wordpiece_model(
        read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    texts = read_documents(spark, small_dir).select("doc_id", "text").collect()
    counts = document_token_counts(spark, small_dir)
    assert_rows(
        counts.select(*COUNT_COLUMNS),
        [reference_token_counts(model, *row) for row in texts],
    )
