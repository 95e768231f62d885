"""The corpus operators applied to whole tables.

Each function takes a session and the folder that holds the tables (``documents.parquet``
and others) and returns one row per document, page or search hit.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.llm import (
    bpe,
    collocations,
    jaccard,
    languages,
    licences,
    maxscore,
    mixing,
    passages,
    quality_model,
    quality_rules,
    token_files,
    warc,
)
from flowlane.llm.filters import where_maybe_in
from flowlane.llm.samples import fold_of
from flowlane.session import job_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_EVERY = 100


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def tokenizer_text(name: str, tokenizer_dir: str | None) -> str:
    """The content of a file in ``tokenizer_dir`` (default: the folder ``TOKENIZER_DIR`` names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again, and give digests of both."""
    ranks = tokenizer_text(RANK_FILE, tokenizer_dir)
    encoded = bpe.encode_texts(table(spark, folder, "documents", "doc_id", "text"), ranks)
    decoded = bpe.decode_ids(encoded.select("doc_id", "ids"), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return licences.scan_licences(docs, licences.document_frequencies(docs)).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and list the records of the archives."""
    path = job_folder(spark, "page-archives")
    warc.write_archives(table(spark, folder, "pages", "page_id", "url", "html"), path,
                        datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to flat files and list where each stands in them."""
    path = job_folder(spark, "token-files")
    dtype = token_files.write_token_files(table(spark, folder, "documents", "doc_id", "text"),
                                          tokenizer_text(TOKENIZER_FILE, tokenizer_dir), path)
    return token_files.read_token_files(spark, path, dtype).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents outside the held-out fold."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang")
    profiles = languages.learn_profiles(docs.where(fold_of("doc_id") != 0))
    return languages.identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", (fold_of("doc_id") == 0).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = maxscore.integer_vectors(table(spark, folder, "embeddings", "vec_id", "embedding"))
    found = maxscore.top_k(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
    return found.withColumnRenamed("id", "vec_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates."""
    return jaccard.near_duplicates(table(spark, folder, "documents", "doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix_sources(table(spark, folder, "documents", "doc_id", "text", "source")).drop("draw")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a verdict for every document, by its likeness to documents labelled good."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    good = table(spark, folder, "labels", "doc_id", "quality").where("quality = 1")
    # Most other texts are left out by the filter, so they are not shuffled for the exact join.
    trusted = where_maybe_in(docs, "doc_id", good, "doc_id").join(good, "doc_id", "left_semi")
    ratios = quality_rules.log_ratios(quality_rules.gram_counts(trusted), quality_rules.gram_counts(docs))
    return quality_rules.judge_texts(docs, ratios).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from labels outside the held-out fold."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    labels = table(spark, folder, "labels", "doc_id", "quality")
    known = fold_of("doc_id") != 0
    model = quality_model.learn_quality(docs.where(known), labels.where(known))
    return quality_model.score_quality(docs, model).select(
        "doc_id", (fold_of("doc_id") == 0).alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that it shares with benchmark items, and those items."""
    found = passages.find_passages(table(spark, folder, "documents", "doc_id", "text"),
                                   table(spark, folder, "benchmark", "item_id", "text"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents", "text", "lang"))
