"""Session helpers: building a local session and locating shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "fundscope", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off, pages parsed on all cores).

    ``checkpoint_dir`` is only applied when the session has none yet; on a
    cluster the shared folder comes from ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.fundscope.parseTasks", str(cores))
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, if set."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def require_shared_dir(spark: SparkSession) -> str:
    """The shared folder; jobs that store tables or cut lineage need one.

    On a cluster it must be set (``spark.checkpoint.dir``), since every
    executor has to reach it. A single-machine ``local[...]`` session
    without one gets a fresh folder of its own, which is set on the session
    so later calls reuse it.
    """
    value = shared_dir(spark)
    if not value:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: jobs that store tables or checkpoint "
                "need a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="fundscope-")
        spark.conf.set(CHECKPOINT_CONF, value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{require_shared_dir(spark)}/fundscope/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Operators that run Python inside tasks (``mapInArrow``) need it on every
    executor. The package is zipped on the driver and added with
    ``addPyFile``, which copies it to each executor; a cluster that already
    has it installed is unaffected.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="fundscope-pkg-"), "fundscope.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(key)
