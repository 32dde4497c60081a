"""Numbering, the streaming fold and the shape of the report plan."""

import math
import random

from pyspark.sql import functions as F

from slotwise.operators.fold import stepwise_mean_by_group
from slotwise.plans import reports


def test_fold_matches_a_loop(spark):
    rnd = random.Random(5)
    rows = []
    for g in range(40):
        for j in range(rnd.randint(1, 30)):
            rows.append((g % 7, f"L{g // 7}", j, rnd.randint(-500, 3000) / 100.0, rnd.randint(1, 9)))
    df = spark.createDataFrame(rows, "_bucket_us long, Location string, ord int, TempAvg double, TempCnt long").repartition(5)
    got = {(r._bucket_us, r.Location): r.TempAvg for r in stepwise_mean_by_group(df, ["ord"]).collect()}
    want = {}
    for key in sorted({(r[0], r[1]) for r in rows}):
        a = m = None
        for _, _, _, b, n in sorted((r for r in rows if (r[0], r[1]) == key), key=lambda r: r[2]):
            if a is None:
                a, m = b, n
            else:
                a, m = math.floor((a * m + b * n) / (m + n) * 100 + 0.5) / 100, m + n
        want[key] = a
    assert got == want


def test_slot_report_plan_stays_in_the_jvm(spark, sf0001):
    plan = reports.slot_report_query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_readings_shuffle_once_before_catalogue_join(spark, sf0001):
    df = reports.slot_report_query(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    import re

    readings_exchanges = re.findall(r"hashpartitioning\(sensor_id#\d+, channel_id#\d+, slot#\d+", plan)
    assert len(readings_exchanges) == 1
    assert df.count() == 6912
