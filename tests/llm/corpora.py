"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

#: Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "shard",
    "digest",
    "count",
    "score",
    "copy",
    "length",
    "_metadata",
    "a.b",
    "two words",
)


def frame(spark: SparkSession, documents: list[Document]) -> DataFrame:
    ids, texts = zip(*documents) if documents else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def make_edge_case_corpus(seed: int = 1) -> list[Document]:
    """Build a corpus of clean texts, duplicates, shared passages, repetitive and very long texts, nulls and duplicate ids."""
    rng = random.Random(seed)
    passage = random_text(rng, 70)
    original = random_text(rng, 300)
    texts = [random_text(rng, rng.randrange(1, 200)) for _ in range(40)]
    texts += [
        f"{random_text(rng, rng.randrange(60))} {passage}\n{random_text(rng, rng.randrange(60))}"
        for _ in range(25)
    ]
    texts += [
        original,
        original,
        original.replace(" ", " \t"),
        *(apply_random_edits(rng, original, n) for n in (1, 2, 5, 9, 40)),
    ]
    texts += ["la " * 400, "a" * 3_000, "ab\x00" * 90, "größer als 日本語 😀 " * 30]
    texts += ["x" * 199, "y" * 200, "z" * 201]
    texts += [
        None,
        None,
        "",
        " \n\t\v\f\r ",
        random_text(rng, 60_000) + " " + passage,
        "one",
        "one",
        "one two",
    ]
    duplicate_text = random_text(rng, 80)
    id_edge_cases = [
        (900, duplicate_text),
        (900, duplicate_text),
        (901, random_text(rng, 50)),
        (901, random_text(rng, 50)),
        (None, original),
    ]
    return [*enumerate(texts), *id_edge_cases]
