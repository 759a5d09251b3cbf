"""Shared-folder helpers: the session's checkpoint folder and lineage cuts.

Intermediate results that must be read twice, or whose partitioning must stay
fixed, are written to the cluster's shared checkpoint folder named in
``spark.checkpoint.dir``, never to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingSharedFolder(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise MissingSharedFolder(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return str(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points the context's checkpoint folder at the shared folder when not yet set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and reads it back (lineage cut)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` written once to the shared folder, hinted for broadcast only when counted small.

    A small side produced by an aggregation is estimated from its input's
    size, so the planner would shuffle the big side of the join; the count
    proves the bound before the hint is given.  Above the bound the plain
    (shuffled) join remains.
    """
    from pyspark.sql import functions as F

    side = materialize(df)
    return F.broadcast(side) if side.count() <= max_rows else side


def rewrite(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new scratch folder and read back as a plain table.

    For results that feed the next round of a loop: a checkpoint keeps what the
    planner knows about its columns, and that multiplies from round to round.
    """
    path = scratch_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def state_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for a job's state, keyed by the job name and its inputs.

    The same job over the same inputs always gets the same folder, so a
    restarted run resumes where the stopped one left off.
    """
    digest = hashlib.sha1("\x1f".join(identity).encode()).hexdigest()[:16]
    return os.path.join(shared_folder(spark), "batchlens", job, digest)


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder in the shared folder for one run's intermediate data."""
    return os.path.join(shared_folder(spark), "batchlens", "scratch", f"{job}-{uuid.uuid4().hex}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a scratch folder this run created with :func:`scratch_folder`."""
    if "/batchlens/scratch/" not in path:
        raise ValueError("only scratch folders made by this library are removed")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
