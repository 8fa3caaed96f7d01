"""Session settings and the shared work folder.

Intermediate tables (checkpoints, warehouse snapshots, exported reports) live under the
folder that the session names in ``spark.checkpoint.dir``. On a cluster that folder must
be shared storage, so it is read from the session and never invented there. Only a
local session with no setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs rely on (AQE, skew joins, UTC dates)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint folder. A local session
    without either gets a new temporary folder; any other master must set one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(root)
    return root


_RUN_TOKEN = uuid.uuid4().hex[:12]


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root that belongs to this process run only."""
    base = f"{checkpoint_root(spark)}/ledgerline-runs/{_RUN_TOKEN}"
    return "/".join([base, *parts]) if parts else base


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one write, unique within the run."""
    return run_folder(spark, f"{name}-{uuid.uuid4().hex[:8]}")


def run_concurrently(actions: dict):
    """Run independent Spark actions from a few driver threads and return their results
    by name. Spark schedules the jobs side by side, so small jobs share the executors
    instead of queueing one after another. The first error is raised."""
    from concurrent.futures import ThreadPoolExecutor

    if not actions:
        return {}
    with ThreadPoolExecutor(max_workers=min(8, len(actions))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        return {name: f.result() for name, f in futures.items()}
