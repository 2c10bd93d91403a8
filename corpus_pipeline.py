"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that the
next one works on, with the same columns; the last returns token ids.  Run
all of them with ``run(spark, folder)``, where the folder holds
``documents.parquet`` (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.frames import saved
from centroidal.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from centroidal.llm.piece_codec import encode_texts
from centroidal.llm.queries import documents, is_held_out
from centroidal.llm.secret_scan import redact_secrets
from centroidal.llm.simhash import drop_near_duplicates
from centroidal.llm.source_mixing import mix_sources

#: A document whose best language is less likely than this has no clear one.
CLEAR_LANGUAGE = 0.5


def keep_clear_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or without a clear language."""
    languages = learn_languages(docs.where(~is_held_out()))
    found = identify_languages(docs, languages)
    if languages[0]:
        found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= CLEAR_LANGUAGE))
    return found.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near-duplicates: fingerprints of three-word shingles within two bits."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def order_by_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Store the documents in an order that mixes the sources by weight; every document stays."""
    mixed = mix_sources(docs).repartitionByRange("mix_slot", "mix_place").sortWithinPartitions("mix_slot", "mix_place")
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text again."""
    encoded = encode_texts(docs, keep=["doc_id", "text"])
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language ID", keep_clear_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", order_by_mixture),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read again."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
    return docs
