"""Working folders come from the session's shared checkpoint setting."""

from __future__ import annotations

import os

from settlekit.workspace import checkpoint_root, new_workdir


def test_workdirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    a, b = new_workdir(spark, "probe"), new_workdir(spark, "probe")
    assert a != b
    for path in (a, b):
        assert path.startswith(root.rstrip("/") + "/settlekit/probe/")
        assert os.path.isdir(path.removeprefix("file:"))
    assert spark.sparkContext.getCheckpointDir()
