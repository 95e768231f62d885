"""Turn raw documents into token ids for training.

Each stage works on the documents that the one before it kept, written as Parquet and read
again: broken documents go, then those without a letter, then all but one of each group of
near-duplicates; the sources are mixed to their weights, and what is left is tokenized.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.llm import bpe, jaccard, languages, mixing, quality_model
from flowlane.llm.storage import stored

RANK_FILE = "byte_bpe_50k.tiktoken"


def keep_where(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame],
               condition: str) -> DataFrame:
    """The rows of ``docs`` for which the columns that ``judge`` adds meet ``condition``.

    Columns are numbered meanwhile, so none of theirs can clash with the judge's.
    """
    numbered = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
    judged = judge(numbered, f"column_{docs.columns.index('text')}").where(condition)
    return judged.select(numbered.columns).toDF(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality_model.learn_quality(docs, labels)
    return keep_where(docs, lambda df, text: quality_model.score_quality(df, model, text),
                      "predicted = 1")


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents without a letter, which are in no language.

    Texts in a language that no document is labelled with stay, as do all texts with letters
    where no document names its language.
    """
    profiles = languages.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return keep_where(docs, lambda df, text: languages.identify_languages(df, profiles, text),
                      f"lang_pred <> '{languages.UNKNOWN}'")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard.without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its weight asks for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (``doc_id``, ``source``, ``ids``)."""
    ranks = bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), ranks).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
