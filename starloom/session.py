"""Session-level helpers: shared checkpoint and warehouse folders.

On a cluster the shared folder comes from ``spark.checkpoint.dir``; this module
only invents a folder of its own in local mode when that setting is absent
(as in unit tests).
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.starloom.warehouse.dir"


def build_session(app_name: str = "starloom", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """A session tuned for the warehouse jobs: adaptive execution with skew-join splitting."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if partitions:
        b = b.config("spark.sql.shuffle.partitions", str(partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set on the context).  When
    neither is set and Spark runs in local mode, a private folder is created and
    registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    ctx_dir = sc.getCheckpointDir()
    if conf_dir:
        if not ctx_dir:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="starloom-checkpoint-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def warehouse_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root folder of the bronze, silver and gold layers.

    ``spark.starloom.warehouse.dir`` wins when set; otherwise a folder under the
    shared checkpoint folder, one per source folder so that loads of different
    extracts never overwrite each other.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = checkpoint_dir(spark) + "/starloom-warehouse"
    if source_dir is None:
        return base.rstrip("/")
    tag = os.path.basename(os.path.normpath(source_dir)) or "source"
    # A URI names the same folder from everywhere; a path depends on the working directory.
    name = source_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:", source_dir) else os.path.abspath(source_dir)
    digest = hashlib.sha1(name.encode()).hexdigest()[:10]
    return f"{base.rstrip('/')}/{tag}-{digest}"
