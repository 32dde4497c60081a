"""Groups whose members repeatedly do something at the same moment.

Of all groups with the same moments only the largest counts, so that a gateway
with thirty sensors gives one group and not the billion smaller ones in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def largest_groups(moments: list[list[str]], firsts: list[str], least: int) -> Iterator[tuple[list[str], int]]:
    """Each group that meets at ``least`` moments or more, no further member
    meets at all of them, and its first member in text order is in ``firsts``.

    ``moments`` lists who met; a group comes with its moments as the bits of a
    number. All moments of the members in ``firsts`` have to be there."""
    met: dict[str, int] = {}
    for bit, members in enumerate(moments):
        for member in members:
            met[member] = met.get(member, 0) | 1 << bit
    for first in firsts:
        company = {m: met[m] for bit, members in enumerate(moments) if met[first] >> bit & 1 for m in members}
        ahead = [(met[first], first, company, set())]
        while ahead:
            times, newest, company, known = ahead.pop()
            shared = {m: own & times for m, own in company.items() if (own & times).bit_count() >= least}
            group = {m for m, own in shared.items() if own == times}
            if any(m < newest and m not in known for m in group):
                continue  # that earlier member leads to the same group
            if group:
                yield sorted(group), times
            ahead += [(own, m, shared, group) for m, own in shared.items() if m > newest and m not in group]


def common_groups(events: DataFrame, least: int) -> DataFrame:
    """``(members, size, times, first_at, last_at)`` for each group of two or
    more members with ``least`` common moments or more.

    ``events`` has one row ``(member, at)`` for each member and moment. Members
    are dealt over the tasks, and each task gets the moments of its own members
    once; it finds the groups that one of them comes first in. So a moment is
    copied once to a task at most, however many members it has."""
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    often = events.groupBy("member").count().where(F.col("count") >= least)
    moments = (
        events.join(often, "member", "left_semi")
        .groupBy("at")
        .agg(F.collect_set("member").alias("members"))
        .where(F.size("members") > 1)
    )

    def deal(member):
        return F.pmod(F.xxhash64(member), F.lit(tasks)).cast("int")

    dealt = moments.withColumn("task", F.explode(F.array_distinct(F.transform("members", deal)))).withColumn(
        "own", F.filter("members", lambda m: deal(m) == F.col("task"))
    )

    def groups(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at", ignore_index=True)
        own = sorted({m for members in part["own"] for m in members})
        found = [g for g in largest_groups([list(m) for m in part["members"]], own, least) if len(g[0]) > 1]
        return pd.DataFrame(
            {
                "members": pd.Series([members for members, _ in found], dtype=object),
                "size": [len(members) for members, _ in found],
                "times": [times.bit_count() for _, times in found],
                "first_at": part["at"].iloc[[(times & -times).bit_length() - 1 for _, times in found]].to_numpy(),
                "last_at": part["at"].iloc[[times.bit_length() - 1 for _, times in found]].to_numpy(),
            }
        )

    schema = "members array<string>, size bigint, times bigint, first_at timestamp, last_at timestamp"
    return dealt.groupBy("task").applyInPandas(groups, schema)
