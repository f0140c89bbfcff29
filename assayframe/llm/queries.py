"""The text, vector and web operators applied to whole tables with production settings.

Each function takes a session and the folder of tables and returns its result
with one row per document, piece, vector or page.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.llm import (embedding_dedup, langid, lexical_search, licenses, minhash, mixing, ngram_lm, packing,
                            secret_scan, topk, warc)
from assayframe.session import work_dir
from assayframe.sources.tables import read_table

DOCUMENTS = "documents"


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into windows of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (packing.pack_documents(read_table(spark, folder, DOCUMENTS), tokenizer)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, DOCUMENTS)
    held_out = langid.in_fold(F.col("doc_id"), 5, 0)
    prototypes = langid.learn_prototypes(docs.filter(~held_out))
    return (langid.predict_language(docs.select("doc_id", "text"), prototypes)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return (mixing.mix_sources(read_table(spark, folder, DOCUMENTS))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.scan_licenses(read_table(spark, folder, DOCUMENTS).select("doc_id", "text")).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs."""
    return minhash.near_duplicates(read_table(spark, folder, DOCUMENTS))


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.98."""
    return embedding_dedup.near_duplicate_vectors(_embeddings(spark, folder)).withColumnRenamed("id", "vec_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector among all vectors."""
    return topk.search(_embeddings(spark, folder), F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; one seventh of them is held out from learning."""
    held_out = langid.in_fold(F.col("doc_id"), 7, 2)
    scores = ngram_lm.score_documents(read_table(spark, folder, DOCUMENTS), ~held_out, langid.in_fold(F.col("doc_id"), 7, 3))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC bundles and read back."""
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url",
                                                      F.encode("html", "UTF-8").alias("payload"))
    index = warc.write_bundles(pages, work_dir(spark, "warc", uuid.uuid4().hex))
    return warc.read_bundles(index).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest",
                                           "record_type", "refers_to")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def _written(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the secrets in every document, with counts and a digest of those of the common kinds."""
    common = [rule.kind for rule in secret_scan.COMMON]
    return (secret_scan.scan_secrets(read_table(spark, folder, DOCUMENTS).select("doc_id", "text"))
            .select("doc_id", *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in common],
                    F.sha2(_written(_of_kinds(*common)).cast("binary"), 256).alias("base_sha256"),
                    _written(F.col("secrets")).alias("spans")))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match every benchmark item best."""
    return lexical_search.search(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "benchmark"))
