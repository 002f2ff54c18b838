"""Session-level helpers: shared work folders, lineage cuts, guarded broadcasts.

Jobs that write tables (quarantines, traces, models, stream state) put them
under the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors, so a lost executor never takes written state with it.
Nothing here deletes files: every run writes into a fresh sub-folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_FOLDER = "fraudframe"
# Version of the layout of resumable state (training traces, stream outputs).
# Part of every state folder's key, so state written by another layout is
# never resumed.
STATE_VERSION = 3


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    Raises if neither is set: a machine-local fallback would lose state when
    an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext handle
        sc = None
    if not root:
        current = sc.getCheckpointDir() if sc is not None else None
        if current:
            return current.rstrip("/")
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fingerprint(*parts: object) -> str:
    """Short stable digest of the parts (and the state layout version), used to
    name resumable state folders."""
    text = "\x1f".join(str(p) for p in (STATE_VERSION, *parts))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def job_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job's output under the shared checkpoint folder.

    With ``key`` the folder is stable (resumable state); without it each call
    gets a fresh, never-reused run folder.
    """
    leaf = key if key is not None else f"run-{uuid.uuid4().hex}"
    return f"{checkpoint_root(spark)}/{PACKAGE_FOLDER}/{job}/{leaf}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint into the shared folder.

    Used before a frame is scanned several times (iterative fits, two-pass
    exact splits); a lost executor then costs a re-read, not a recompute of
    the shuffles that built the frame.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it provably has at most ``max_rows`` rows.

    The count runs on a ``limit(max_rows + 1)`` so it stops early on large
    inputs; beyond the bound the frame is joined normally (shuffle join, with
    adaptive skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)
