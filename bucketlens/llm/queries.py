"""Queries that run each operator with its production settings on a full table of an extract.

Results contain digests instead of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketlens.llm.exact_copies import find_exact_duplicates
from bucketlens.llm.language import identify_language, train_language_model
from bucketlens.llm.mixing import mix_sources, source_rates
from bucketlens.llm.near_copies import similarity_classes
from bucketlens.llm.neighbours import (
    build_index,
    nearest_neighbours,
    select_valid_vectors,
)
from bucketlens.llm.packing import pack_pieces
from bucketlens.llm.repeated_bytes import remove_repeated_strings
from bucketlens.llm.repeated_words import remove_repeated_passages
from bucketlens.llm.tasks import small_batches
from bucketlens.llm.tokens import CACHE_BITS, tokenize_and_split, tokenizer_path
from bucketlens.llm.warc import describe_payloads, read_records, write_archive
from bucketlens.sources.extract import table_path
from bucketlens.sources.scratch import scratch_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2_048

#: DuckDB equivalent of ``query_exact_copies``.
EXACT_COPIES_SQL = r"""
SELECT doc_id,
       first(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER equal_texts = 1 AS kept,
       sha256(normalised) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised FROM documents)
WINDOW equal_texts AS (PARTITION BY normalised ORDER BY length(coalesce(text, '')) DESC, doc_id)
"""

#: DuckDB equivalent of ``query_archived_pages``.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           if(strlen(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def packing_manifest(docs: DataFrame, *, cache_bits: int = CACHE_BITS) -> DataFrame:
    """Return the training sequence and offset of each piece of ``docs``, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_LENGTH, cache_bits=cache_bits
    )
    with small_batches(docs.sparkSession):
        return pack_pieces(
            pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
        )


def query_similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return similarity_classes(read_documents(spark, data_dir))


def query_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained, once the stream has finished."""
    groups = find_exact_duplicates(spark, table_path(data_dir, "documents"))
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", text_sha256
    )


def query_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source's share of the text by the square root of its size."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, source_rates(docs))


def query_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 35 words, and return word counts and a digest per document."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), min_words=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def query_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of those whose id is a multiple of 50."""
    vectors = select_valid_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    return nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("id") % 50 == 0), k=5
    )


def query_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the manifest."""
    return packing_manifest(read_documents(spark, data_dir))


def query_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, and return byte and span counts and a digest per document."""
    cleaned = remove_repeated_strings(read_documents(spark, data_dir), min_bytes=200)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def query_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read the records back and summarize their payloads."""
    archive_path = scratch_path(spark, "warc")
    index = write_archive(
        spark.read.parquet(table_path(data_dir, "pages")), archive_path
    )
    return describe_payloads(read_records(index, archive_path))
