"""Prepare the documents for training a language model, stage by stage.

Each stage reads what the one before it has written, so a run that breaks off
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import queries
from slotwise.llm.bpe_codec import encode_and_decode
from slotwise.llm.bpe_vocabulary import tokenizer_path
from slotwise.llm.decontaminate import without_leaks
from slotwise.llm.line_templates import without_recurring_lines
from slotwise.llm.quality import score_quality
from slotwise.llm.simhash import near_duplicate_groups
from slotwise.llm.tables import documents, settle
from slotwise.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scores = score_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.join(scores.where(F.col("score") < queries.GOOD).select("doc_id"), "doc_id", "left_anti").select(
        *docs.columns
    )


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one has."""
    return without_recurring_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    others = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, and the text they decode to."""
    return encode_and_decode(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_recurring_lines),
    ("near dedup", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents, each written before the next begins."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
