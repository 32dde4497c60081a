"""Reading inputs and settling intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import fresh_dir
from slotwise.sources.tables import read_table

# A key is frequent if it holds one row in so many.
FREQUENT = 1000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def settle(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then start from files that survive a lost executor, and the
    work behind ``df`` is done once however often the result is used.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_frequent(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``facts`` on ``key``, also where few keys hold most rows.

    ``facts`` has one row for each key, with the number ``n`` of its rows, which
    is left out of the result. Keys that hold one row in ``FREQUENT`` or more
    are ``FREQUENT`` at most, so their facts are broadcast and their rows stay
    where they are. The others are shuffled.
    """
    total = facts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT >= total
    hot = F.broadcast(facts.where(frequent).drop("n"))
    cold = facts.where(~frequent).drop("n")
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(cold, key))
