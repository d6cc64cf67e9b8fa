"""Queries that run each operator with production settings on the ``documents``, ``embeddings`` and ``pages`` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, length, lower, lpad, sha2, size

from walletkin.llm.embeddings.dedup import group_near_duplicate_vectors
from walletkin.llm.exact_dedup import group_exact_duplicates
from walletkin.llm.language_id import fit_language_model, identify_languages
from walletkin.llm.line_dedup import remove_duplicate_lines
from walletkin.llm.mixing import build_mix_schedule
from walletkin.llm.packing import pack_pieces
from walletkin.llm.simhash import group_near_duplicates
from walletkin.llm.substrings.dedup import remove_repeats
from walletkin.llm.tokenizing import tokenize_and_split
from walletkin.llm.url_filter import RULE_SCHEMA, apply_url_rules
from walletkin.workspace import create_local_table

REPEAT_BYTES = 100
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.98
SEQUENCE_LENGTH = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]
# Each rule is (verdict, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces with an ``ids_crc32`` checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_and_split(docs, tokenizer_file, END_ID, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", crc32("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document statistics and a hash of the remaining bytes."""
    deduplicated = remove_repeats(
        load(spark, data_dir, "documents").select("doc_id", "text"), REPEAT_BYTES
    )
    n_removed = expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line, returning the remaining text and removed line numbers."""
    return remove_duplicate_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained with 20% of the documents held out."""
    docs = load(spark, data_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 5 = 0")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and are connected by a cosine similarity of at least 0.98."""
    return group_near_duplicate_vectors(load(spark, data_dir, "embeddings"), MIN_COSINE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its own URL or an alias."""
    return apply_url_rules(
        load(spark, data_dir, "pages"),
        create_local_table(spark, URL_RULES, RULE_SCHEMA),
    )


# Select the longest matching rule and its verdict for each page.
DECIDING_RULES_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, r.verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are connected by Hamming distances of at most four."""
    groups = group_near_duplicates(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text, marking the document with the largest id in each group as kept."""
    return group_exact_duplicates(load(spark, data_dir, "documents"), keep_largest=True)


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_with_checksums(load(spark, data_dir, "documents")).drop("ids")
    return pack_pieces(pieces, SEQUENCE_LENGTH).select(*PIECE_COLUMNS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling schedule that rebalances the sources, with a token budget equal to the corpus size."""
    return build_mix_schedule(load(spark, data_dir, "documents"))
