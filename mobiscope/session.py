"""The shared work folder of a session.

Jobs write their tables under a root folder given by the caller.  When a query
is run without one, its tables go to a fresh folder under the cluster's shared
``spark.checkpoint.dir``; that setting is read from the session and never
overridden.  Only a local-mode session without it gets a folder of its own; on
a cluster the setting is required.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster before running jobs")
    local = tempfile.mkdtemp(prefix="mobiscope-checkpoint-")
    log.warning("spark.checkpoint.dir is not set; a local-mode session uses %s", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/mobiscope/{name}-{uuid.uuid4().hex[:12]}"

