"""Test helpers: small synthetic corpora, edge-case rows and reference implementations."""

import random
import re
import struct
from collections import defaultdict

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dwellmap.llm.corpus import resolve_tokenizer_path
from dwellmap.llm.packing import TOKENIZER
from dwellmap.specs import spec_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key found record spans kept n_words size copies item slot shard row first licenses offset length "
    "partition weight value n_tokens own match outline"
).split()


def generate_text(seed, n_words):
    """Generate synthetic text with English stop words and almost no repeated phrases."""
    rng = random.Random(seed)

    def generate_word(position):
        return (
            "".join(rng.choices("ghijklmnopéü", k=6))
            if position % 5
            else rng.choice(["the", "of", "and"])
        )

    return " ".join(map(generate_word, range(n_words)))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(marker):
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicates and a very long text; several end in ``marker``."""
    duplicate_row = (9003, f"{generate_text(1, 60)} {marker}")
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n"),
        duplicate_row,
        duplicate_row,
        (9003, generate_text(2, 70)),
        (None, f"😀 {generate_text(3, 80)} {marker}"),
        (None, generate_text(4, 55)),
        (None, None),
        (-9004, f"{generate_text(5, 60_000)} {marker}"),
    ]


def documents(spark, rows, clashing=False):
    """Build a multi-partition documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        dict(
            zip(
                ("n_chars", "doc_id", "text", "source"),
                (len(row[1]) if row[1] else None, *row),
            )
        )
        for row in rows
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(3)
    return (
        docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def assert_extra_columns_preserved(result, replaced=()):
    """Assert that column names are unique and that conflicting columns not in ``replaced`` are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    assert set(result.columns) == {*SCHEMA.names, *CONFLICTING_COLUMNS, *replaced}
    preserved_columns = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert {
        value for row in result.select(preserved_columns).collect() for value in row
    } == {"extra"}


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            piece_ids = ids[max(end - capacity, 0) : end]
            yield doc_id, piece, end - len(piece_ids), len(piece_ids), struct.pack(
                f"<{len(piece_ids)}I", *piece_ids
            )


def collect_contiguous_sequences(packed, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    assert all(row.sequence_length == sum(sequences[row.sequence_id]) for row in packed)
    return sequences


def run_spec_sql(report, tables_dir):
    """Run a report's SQL spec in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return connection.sql(spec_path(report).read_text(encoding="utf-8")).fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
