"""Ready-to-run jobs over a folder of corpus tables; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.chat_format import formatted_text, read_turns, trained_text
from centroidal.llm.conversation_trie import conversation_trie
from centroidal.llm.hard_negatives import mine_hard_negatives
from centroidal.llm.language_id import identify_languages, learn_languages
from centroidal.llm.license_scan import find_licenses
from centroidal.llm.piece_codec import encode_texts
from centroidal.llm.quality_rules import judge_quality
from centroidal.llm.repeated_spans import remove_repeated_passages
from centroidal.llm.reply_trees import format_reply_trees, thread_messages
from centroidal.llm.secret_scan import with_secrets
from centroidal.llm.simhash import near_duplicate_groups
from centroidal.llm.source_mixing import mix_sources
from centroidal.llm.text_search import search_documents
from centroidal.llm.token_counts import count_tokens

#: Documents longer than this many tokens need splitting before training.
CONTEXT_TOKENS = 4096
BASE_SECRETS = ("assign", "access", "hex")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    cut = remove_repeated_passages(documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["begin"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document (three-word shingles, two bits)."""
    groups = near_duplicate_groups(documents(spark, folder), shingle=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts, places and a digest of the places found by wording."""
    found = with_secrets(documents(spark, folder).select("doc_id", "text"))

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    return found.select("doc_id", *map(count, BASE_SECRETS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is fit for training."""
    judged = judge_quality(documents(spark, folder).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the training context."""
    counted = count_tokens(documents(spark, folder), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of each document."""
    found = find_licenses(documents(spark, folder), keep=["doc_id"])
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = encode_texts(documents(spark, folder), keep=["doc_id"])
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in a training order that mixes the sources."""
    return mix_sources(documents(spark, folder).select("doc_id", "source"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from learning."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, from a model learnt on three quarters of them."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    languages = learn_languages(docs.where(~is_held_out()))
    found = identify_languages(docs, languages, keep=["doc_id"])
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark passage, to find leaked test items."""
    passages = spark.read.parquet(f"{folder}/benchmark.parquet")
    return search_documents(documents(spark, folder), passages, k=10, query_id="item_id", query="text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every twentieth one, itself included; whole texts are the queries."""
    docs = documents(spark, folder)
    return search_documents(docs, docs.where("doc_id % 20 = 0"), k=10, query_id="doc_id", query="text")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of what each formatted transcript says, read back from its formatted text."""
    chats = format_reply_trees(thread_messages(turns)).withColumn("formatted", formatted_text(F.col("segments")))
    said = F.transform(read_turns(F.col("formatted")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    read = chats.select("tree_id", F.length("formatted").alias("size"), said.alias("said"), trained_text(F.col("segments")).alias("trained"))
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"),
    )


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, with what a cache of it would save."""
    return conversation_trie(turns, conversations)


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Five hard negatives for each of the five best positives of every hundredth vector."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
