"""Session settings and the shared folder that jobs write to.

Jobs that write (staging, landing, snapshots, lineage cuts) put their files
under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``).  Library code never picks a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: SQL settings the jobs are planned for: adaptive execution (runtime
#: coalescing, skew-join splitting, runtime broadcast only when measured
#: small) and NTZ-friendly UTC rendering.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _context(spark: SparkSession):
    """The session's SparkContext, or None on a Spark Connect session (which has none)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the session.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set;
    otherwise a folder under the session's warehouse location, which a
    cluster configures as shared storage.
    """
    sc = _context(spark)
    path = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "no shared folder configured: set spark.checkpoint.dir (or "
                "SparkContext.setCheckpointDir) to a folder every executor can reach")
        path = f"{warehouse.rstrip('/')}/_loadlens_checkpoints"
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/loadlens/{label}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    For inputs that a plan reads more than once: each read then scans the
    written rows instead of recomputing the plan (its scans and shuffles).  It
    also cuts lineage, so a lost executor never forces upstream shuffles to be
    recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
