"""Shared working folders for jobs that write tables, marks or checkpoints.

Jobs that land files, keep streaming checkpoints or cut lineage write under
the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage visible to every executor. On a local master with no such
setting a fresh temporary folder is taken instead, so tests and local runs
work out of the box; on a cluster an unset setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at shared storage for this cluster")
        root = tempfile.mkdtemp(prefix="settlekit-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_workdir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/settlekit/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
