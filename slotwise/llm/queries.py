"""The corpus operators over the stored tables.

Each function takes ``(spark, data_dir)`` and reads whole tables and whole
texts. Digests stand for results that would be as large as the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.bpe_codec import encode_and_decode
from slotwise.llm.bpe_vocabulary import tokenizer_path
from slotwise.llm.decontaminate import find_leaks
from slotwise.llm.fill_in_middle import fill_in_middle, restored, seekable_store
from slotwise.llm.filter_audit import audit_filters
from slotwise.llm.licenses import find_licenses
from slotwise.llm.line_templates import without_recurring_lines
from slotwise.llm.near_vectors import near_vector_groups
from slotwise.llm.personal_data import KINDS, find_personal_data
from slotwise.llm.quality import score_quality
from slotwise.llm.secret_scan import KINDS as SECRET_KINDS
from slotwise.llm.secret_scan import find_secrets
from slotwise.llm.shards import shard_documents
from slotwise.llm.simhash import near_duplicate_groups
from slotwise.llm.tables import documents
from slotwise.llm.token_count import count_tokens
from slotwise.sources.tables import read_table

# Texts with more tokens do not fit into one training sequence.
SEQUENCE_TOKENS = 1024

# From this probability on a text passes as good.
GOOD = 0.7

SHARDS = 24


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are at most two bits apart."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    mark = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", mark.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the place and the
    number of edits."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents on which quality scores are judged; their
    labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and whether it was held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return score_quality(documents(spark, data_dir), labels).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which are too long to train on whole."""
    counts = count_tokens(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state."""
    return find_licenses(documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = encode_and_decode(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, the shards being of nearly equal size, and its
    place in the shard."""
    return shard_documents(documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that an earlier document has."""
    return without_recurring_lines(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data: counts and a digest of the strict
    formats, and all spans."""
    found = find_personal_data(documents(spark, data_dir))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    counts = [
        F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{name}")
        for kind, name in enumerate(KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
        listed(F.concat("strict", "added")).alias("spans"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    groups = near_vector_groups(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each of their orders, by language."""
    return audit_filters(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def middle_filling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of one fill-in-the-middle example for each document, and of the
    text that it gives back."""
    examples = fill_in_middle(seekable_store(documents(spark, data_dir)))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold secrets: counts and a digest of the strict formats,
    all spans, and how many of them look live.

    A source is an owner, and its texts in one language are a repository.
    """
    owned = documents(spark, data_dir).select(
        "doc_id", "text", F.col("source").alias("owner"), F.concat_ws("/", "source", "lang").alias("repository")
    )
    names = F.array(*map(F.lit, SECRET_KINDS))
    strict = SECRET_KINDS[:3]

    def listed(spans: Column) -> Column:
        one = lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])
        return F.array_join(F.transform(spans, one), ",")

    def count(condition) -> Column:
        return F.size(F.filter("spans", condition)).cast("bigint")

    return find_secrets(owned).select(
        "doc_id",
        *(count(lambda span: span["kind"] == kind).alias(f"n_{name}") for kind, name in enumerate(strict)),
        F.sha2(listed(F.filter("spans", lambda span: span["kind"] < len(strict))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda span: span["live"]).alias("n_live"),
    )
