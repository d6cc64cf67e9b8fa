"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages but the last preserve the input schema and leave row values unchanged. Every stage
returns an empty DataFrame for empty input, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from walletkin.llm.exact_dedup import drop_exact_duplicates
from walletkin.llm.language_id import fit_language_model, filter_by_language_score
from walletkin.llm.mixing import mix_documents
from walletkin.llm.packing import pack_pieces
from walletkin.llm.queries import (
    MAX_BIT_DISTANCE,
    PIECE_COLUMNS,
    SEQUENCE_LENGTH,
    SHINGLE_WORDS,
    tokenize_with_checksums,
    load,
)
from walletkin.llm.simhash import drop_near_duplicates
from walletkin.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop texts with no letters or a low language score."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each SimHash group and all rows with a null id."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and drop texts with no words. Null counts as one source."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return pieces of token ``ids`` with their sequence positions."""
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_LENGTH).select(
        *PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
