"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written
and read back as the next one's documents. All but the last return the columns of
``documents``. ``folder`` holds the corpus's other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from receiptwise.llm import bpe, mixing, pii, quality, simhash
from receiptwise.llm.shared import documents_of, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules and the verdict on their host accept."""
    return quality.accepted_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash group: three-word shingles, three differing bits."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    return pii.redacted(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Small sources repeated up to one and a half times; every document at least once."""
    return mixing.repeated_documents(docs, max_passes=1.5)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encode_documents(docs, bpe.vocabulary())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_by_source),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents."""
    docs = documents_of(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus/{name.replace(' ', '_')}")
    return docs
