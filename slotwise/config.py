"""Defaults shared by the jobs, and where jobs keep intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Channel types the reports accept, compared as exact text.
ACCEPTED_TYPES = ("temperature", "battery", "presence")

# Channel types that carry a measure in the reports.
TEMPERATURE = "temperature"
PRESENCE = "presence"
BATTERY = "battery"

# Rooms the classic report covers when no room list is given.
DEFAULT_LOCATIONS = ("Room 0", "Room 1", "Room 2")

# Reporting range of the standard reports: UTC midnights, end excluded.
REPORT_FROM = "2024-03-04"
REPORT_TO = "2024-03-28"

# Span the gateways' data is expected in; times outside it are clock errors.
SPAN_FROM = "2024-03-01"
SPAN_TO = "2024-04-01"

# Four weeks of readings sent at a fixed rate, for finding patterns.
STEADY_FROM = "2024-04-01"
STEADY_TO = "2024-04-29"

SLOT_SECONDS = 15 * 60

# A reading is late when it lands more than this long after it was taken.
LATE_SECONDS = 3600


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes between its steps.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    that setting gets a fresh folder of its own, registered as the checkpoint
    folder so that ``DataFrame.checkpoint`` works too. A cluster session
    without the setting is refused, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="slotwise-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has the shared folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A path under the work root that no other run uses. Spark makes the
    folder when it first writes there."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
