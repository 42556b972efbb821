"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Every stage handles texts of any length without truncation,
leaves extra columns unchanged regardless of their names, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.llm.corpus import read_documents, resolve_tokenizer_path
from dwellmap.llm.jaccard import drop_near_duplicates
from dwellmap.llm.mixing import mix_sources
from dwellmap.llm.packing import TOKENIZER, assemble_sequences, place_pieces
from dwellmap.llm.personal_data import redact_personal_data
from dwellmap.llm.quality import filter_by_quality
from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.scratch import (
    output_path,
    scratch_path,
    scratch_scope,
    materialize,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Null and empty texts are dropped. Duplicate rows and null IDs get no special treatment.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Texts without words never match and are always kept. Duplicate rows with words are reduced to one.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's weight; copies keep their ID.

    Texts without words are dropped, null counts as its own source, and duplicate rows share their copies.
    """
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces of token ``ids`` and pack them into 2,048-token sequences.

    ``copy`` distinguishes the pieces of duplicate rows. A null or empty text yields a single end token.
    """
    return place_pieces(docs, resolve_tokenizer_path(TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("pii", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Writes three Parquet tables to the new directory ``output``: the redacted and mixed ``documents``,
    their ``pieces``, and the training ``sequences``. All intermediate tables, including any unredacted
    text, are deleted when the run completes or fails.
    """
    output = output_path(spark, output, "corpus")
    FileSystem(spark).require_absent(output)
    output_paths = {mix: f"{output}/documents", pack: f"{output}/pieces"}
    docs = read_documents(spark, sf_dir)
    with scratch_scope(spark):
        for name, stage in STAGES:
            stage_path = output_paths.get(stage) or scratch_path(spark, name)
            with scratch_scope(spark):
                docs = materialize(stage(spark, docs, sf_dir), stage_path)
    assemble_sequences(docs).write.parquet(f"{output}/sequences")
    return docs
