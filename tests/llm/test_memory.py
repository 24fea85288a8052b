"""Tests for the operators' off-heap memory usage during and after a job. All texts are synthetic."""

import gc
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bucketlens.llm.language import CharacterNgrams, train_language_model
from bucketlens.llm.queries import packing_manifest
from bucketlens.llm.tasks import small_batches
from tests.llm.corpora import random_text


@pytest.mark.parametrize("stage", ["language_id", "jaccard_join", "best_fit_packing"])
def test_arrow_batch_size_is_bounded(spark, stage):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    text = F.repeat(F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit(" ")), 500)
    docs = spark.range(0, 200, 1, 1).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang")
    )
    original_conf = spark.conf.getAll
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, docs.mapInArrow(check_batch_sizes, docs.schema), "unused"
    )
    assert spark.conf.getAll == original_conf
    with small_batches(spark):
        assert {row.doc_id for row in result.select("doc_id").collect()} == set(
            range(200)
        )


def test_reused_workers_release_tokenizer(spark):
    def count_encoders(batches):
        for _ in batches:
            gc.collect()
            yield pa.record_batch(
                {
                    "encoders": [
                        sum(type(obj).__name__ == "Encoder" for obj in gc.get_objects())
                    ]
                }
            )

    df = spark.range(0, 32, 1, 32)
    assert (
        packing_manifest(df.selectExpr("id AS doc_id", "'some words' AS text")).count()
        == 32
    )
    assert {
        row.encoders for row in df.mapInArrow(count_encoders, "encoders long").collect()
    } == {0}


def test_training_preserves_counts_with_many_languages_per_partition(spark, configure):
    rng = random.Random(1)
    ngrams = CharacterNgrams(bits=10)
    docs = spark.createDataFrame(
        [(random_text(rng, 20), f"l{i % 40}") for i in range(200)],
        "text string, lang string",
    )
    partitioned_model = train_language_model(
        docs.repartition(16, "lang"), ngrams=ngrams
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    single_partition_model = train_language_model(docs.coalesce(1), ngrams=ngrams)
    assert (
        single_partition_model.log_probabilities == partitioned_model.log_probabilities
    ).all()
