"""Session helpers: the shared work folder and shipping this package to executors."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared scratch folder: the session's checkpoint directory.

    On a cluster it must name shared storage (``spark.checkpoint.dir``); only a
    single-machine session without one gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark resolves it to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()


def package_zip() -> bytes:
    """This package's Python sources as a zip archive."""
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("storepulse", os.path.relpath(full, root)))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make ``storepulse`` importable by the Python workers of this session.

    The jobs that decode or encode workbooks run Python in the tasks.  The
    package is zipped once per Spark context into the shared work folder and
    added with ``addPyFile``; a deployment that already ships it with
    ``--py-files`` simply gets it twice.
    """
    sc = spark.sparkContext
    if getattr(sc, "_storepulse_shipped", False):
        return
    from storepulse.sinks.files import write_file

    base = work_dir(spark)
    name = f"storepulse-{uuid.uuid4().hex}.zip"
    write_file(base, name, package_zip())
    sc.addPyFile(f"{base}/{name}")
    sc._storepulse_shipped = True
