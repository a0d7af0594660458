"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that cut lineage (``checkpoint()``) or stage intermediate tables need a
folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  Only
a local session without one gets a fresh private folder, so tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "ledger-audit", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffles at run time and
    splits skewed join partitions; the session time zone is UTC so timestamps
    without zone read back with the same clock time everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpointed intermediate results are removed once nothing references them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (repeat groups, invoice sums) lives in RocksDB on local
        # disk, checkpointed with the query, instead of on the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Where none is
    set, a local session gets a new private folder; a cluster session without
    one is an error, because a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ledger-audit-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared work folder for one staged table."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Steps that run Python on executors (``mapInPandas``, pandas UDFs) pickle
    functions by reference to this package.  The package is zipped once per
    session and added with ``addPyFile``, as a job submitted with
    ``--py-files`` would do.
    """
    sc = spark.sparkContext
    if getattr(sc, "_ledger_audit_shipped", False):
        return
    import zipfile
    from pathlib import Path

    import ledger_audit

    root = Path(ledger_audit.__file__).parent
    target = Path(tempfile.mkdtemp(prefix="ledger-audit-pkg-")) / "ledger_audit.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(root.rglob("*")):
            if path.suffix in (".py", ".sql") and "__pycache__" not in path.parts:
                zf.write(path, path.relative_to(root.parent).as_posix())
    sc.addPyFile(str(target))
    sc._ledger_audit_shipped = True
