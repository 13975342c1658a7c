"""The corpus jobs over a folder of tables, one function of ``(spark, folder)`` each.

``folder`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet`` (page_id,
url, html), ``benchmark.parquet`` (item_id, text) and ``embeddings.parquet`` (vec_id, embedding, label).
Tokenizer files are looked for in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import load
from . import (decontamination, filter_audit, hamming, language, near_duplicates, packing, page_text, pii, repeated_text,
               secrets, token_counts, warc)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: str):
    return F.sha2(F.col(text).cast("binary"), 256)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern spans, and all spans."""
    docs = load(spark, folder, "documents")
    found = pii.find_personal_data(docs, pii.learn_tagger(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        _sha256("base_spans").alias("base_sha256"), "spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document placed into training sequences of 2048 tokens."""
    return packing.pack(load(spark, folder, "documents"), tokenizer_path())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the spans found by form, and all spans."""
    found = secrets.find_secrets(load(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", _sha256("base_spans").alias("base_sha256"),
                        "spans", "n_checked")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents, chosen by id, is never learnt from."""
    docs = load(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.token_counts(load(spark, folder, "documents"), tokenizer_path())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives, as read back: repeated payloads are revisits of their first page."""
    records = warc.archive_pages(load(spark, folder, "pages"), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with its numbers, names or units changed."""
    return decontamination.find_leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of every embedding whose id is divisible by 50, among all embeddings."""
    rows = load(spark, folder, "embeddings")
    return hamming.nearest_codes(rows, rows.where("vec_id % 50 = 0"), k=10)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_duplicates.near_duplicates(load(spark, folder, "documents"), size=4, percent=80)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings that stand in an earlier one, as a digest."""
    left = repeated_text.remove_repeated_text(load(spark, folder, "documents"), length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per language, in every order in which they can be applied."""
    return filter_audit.audit_filters(load(spark, folder, "documents"), load(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without what surrounds the article."""
    pages = load(spark, folder, "pages")
    found = page_text.extract_text(pages, page_text.learn_pages(pages))
    return found.select("page_id", "url", "main.text", "main.n_chars")
