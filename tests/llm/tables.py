"""Small tables for the tests.  All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _row string, copies string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with two more columns whose names operators use for their own."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), None, "x", "y") for r in rows], DOCUMENTS)


def tokenizer(name: str = "word_bpe_49k.json") -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)
