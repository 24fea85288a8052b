"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, which is first materialized to shared storage, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input columns.

Every stage accepts nulls in any column, texts of any length, duplicate rows, extra columns and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketlens.llm.exact_copies import drop_exact_duplicates
from bucketlens.llm.language import filter_by_language_score, train_language_model
from bucketlens.llm.mixing import mix_sources, source_rates
from bucketlens.llm.near_copies import drop_near_duplicates
from bucketlens.llm.queries import packing_manifest, read_documents
from bucketlens.llm.tasks import small_batches
from bucketlens.sources.scratch import materialize

# Executors still hold memory from the previous four stages during packing, so cap the word cache at 16 MB per worker.
_WORD_CACHE_BITS = 18


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with a low confidence score.

    Unlabelled documents are scored like all others. If there are no labels, only texts without letters are dropped.
    """
    with small_batches(spark):
        return materialize(filter_by_language_score(docs, train_language_model(docs)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per connected component of near-duplicates (five-word shingle Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size.

    Null counts as a separate source. A document may be repeated with the same id, or dropped.
    """
    return mix_sources(docs, source_rates(docs), annotate=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including each repeat, into 2,048-token sequences. Null text is treated as empty."""
    return packing_manifest(docs, cache_bits=_WORD_CACHE_BITS)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
