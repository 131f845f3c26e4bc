"""Where jobs keep their durable intermediate state.

Streaming checkpoints, published tables, saved models and lineage cuts go
under the folder the cluster names in ``spark.checkpoint.dir``, which must
be shared storage that survives the loss of any executor.  Only a local
session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a scratch folder of its
    own, which is also registered as the RDD checkpoint folder; a cluster
    session without it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(root, "rdd"))
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="flightdeck-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "rdd"))
    return _LOCAL_ROOTS[key]


def job_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one run of job ``name`` under the shared root (a new one when ``fresh``)."""
    suffix = uuid.uuid4().hex[:12] if fresh else "current"
    return os.path.join(shared_root(spark), "flightdeck", name, suffix)


def stable_dir(spark: SparkSession, kind: str, data_dir: str) -> str:
    """The folder that every run of a job over ``data_dir``, a local path or a URI, shares."""
    source = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return os.path.join(shared_root(spark), "flightdeck", kind, hashlib.sha1(source.encode()).hexdigest()[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever file system ``path`` names."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.text(path)
        return True
    except AnalysisException:
        return False


@contextmanager
def short_scans(spark: SparkSession, megabytes: int) -> Iterator[None]:
    """Jobs and streams that run in this block read at most so many ``megabytes`` of files in a task.

    Flight records repeat much, so Spark's usual 128 MB hold millions of them.  A
    task decodes or sorts these for many minutes, while other cores have nothing
    left to do.  Opening a file counts as 4 MB, so with 4 each file has its own task.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, f"{megabytes}m")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
