"""From raw documents to packed training sequences.

Four stages, each applied to everything its predecessor kept: documents in no
known language go, one document of each group of near duplicates stays, sources
are mixed to their target weights, and what the mix takes is tokenised and packed.

``run`` writes every stage as Parquet below ``spark.checkpoint.dir`` and reads it
again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.llm import langid, minhash, mixing, packing
from assayframe.session import work_dir
from assayframe.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in a language of the corpus; foreign texts and those without letters go."""
    prototypes = langid.learn_prototypes(docs)
    repeats = langid.learn_repeats(docs, prototypes)
    found = docs.select(F.struct("*").alias("doc"), langid.language_of(docs["text"], prototypes).alias("language"))
    return found.filter(langid.in_known_language(F.col("doc.text"), F.col("language"), repeats)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles, and one row per id."""
    return minhash.drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in windows of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    target = work_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
