"""Session settings and shared folders.

`get_session` builds a session with the settings the operators rely on: a UTC
session time zone (all stored times are UTC), adaptive execution with skew-join
splitting, and Arrow for the few pandas-backed steps.

`work_dir` names the shared folder for checkpoints, streaming state and staged
tables.  On a cluster it is the folder the cluster sets in
``spark.checkpoint.dir``; a fresh local folder is made only when that setting is
absent, as in unit tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "pdulens", **conf) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings every operator assumes (UTC, dynamic overwrite) and make sure
    the executors can import this package (its pandas steps are unpickled there)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ensure_executor_imports(spark)


_CHECKED_CONTEXTS: set = set()


def ensure_executor_imports(spark: SparkSession) -> None:
    """Ships the package to the executors with `addPyFile` when they cannot import it.

    Where the package is installed on the executors (the usual deployment) this
    costs one one-task check per Spark context and ships nothing.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _CHECKED_CONTEXTS:
        return
    _CHECKED_CONTEXTS.add(key)
    # A lambda is shipped by value, so the check itself needs nothing from this package.
    probe = sc.parallelize([0], 1).map(lambda _: __import__("importlib.util").util.find_spec("pdulens") is not None)
    try:
        if probe.first():
            return
    except Exception:
        pass
    import os
    import zipfile
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = _shared_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root:
        local_root = tempfile.gettempdir()
    out_dir = os.path.join(local_root, "pdulens", "pyfiles", uuid.uuid4().hex)
    os.makedirs(out_dir, exist_ok=True)
    archive = os.path.join(out_dir, "pdulens.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the context for `DataFrame.checkpoint`."""
    root = _shared_root(spark)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root


def _shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
        # One machine, as in unit tests: take a fresh private folder and register it.
        root = tempfile.mkdtemp(prefix="pdulens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = _shared_root(spark).rstrip("/")
    return f"{root}/pdulens/{purpose}/{uuid.uuid4().hex}"
