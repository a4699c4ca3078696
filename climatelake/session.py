"""Session defaults and the shared output folder of a run.

Jobs write bronze, silver and gold datasets, stream checkpoints and lineage cuts under
one shared root. The root comes from the session: ``spark.climatelake.root`` when set,
otherwise a ``climatelake`` folder under ``spark.checkpoint.dir`` (the shared folder the
cluster names for checkpoints). Only a local-mode session with neither setting gets a
fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROOT_CONF = "spark.climatelake.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job relies on: UTC clock for timestamps and dates, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, broadcast conversion).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "climatelake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def lake_root(spark: SparkSession) -> str:
    """The shared folder that holds this application's datasets and checkpoints."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/climatelake"
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {ROOT_CONF} or {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="climatelake-")
    spark.conf.set(ROOT_CONF, root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so runs never overwrite each other's inputs."""
    return f"{lake_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python on executors (Pandas UDFs, ``mapInPandas``) pickle references
    to functions of this package. A local session zips the package once and adds it
    with ``addPyFile``; on a cluster the package is expected to be installed on the
    executors (a wheel, or ``--py-files`` at submit time), as for any library.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not _is_local(spark):
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="climatelake-py-"), "climatelake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
