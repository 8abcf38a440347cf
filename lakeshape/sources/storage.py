"""Shared storage locations taken from the session.

Jobs that keep state (stream checkpoints, incremental load logs, written
tables) need a folder every executor can reach. When a caller gives none, the
folder is created under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    """Raised when a job needs shared storage and the session names none."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises when it is not set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise NoSharedFolderError("set spark.checkpoint.dir (or pass an explicit location) to run this job")
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/lakeshape/{job}-{uuid.uuid4().hex[:12]}"
