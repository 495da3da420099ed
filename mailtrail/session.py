"""Session helpers: where intermediate tables and checkpoints go.

Jobs that cut lineage or keep intermediate tables write them below the shared folder the
cluster names in ``spark.checkpoint.dir``. The folder is read from the session; it is set
here from the configuration only when the SparkContext has none yet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of this SparkContext, setting it from the conf if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh private folder serves.
        import tempfile

        configured = tempfile.mkdtemp(prefix="mailtrail-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, ...) that all executors can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root for one intermediate table or stream run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/mailtrail/{name}-{uuid.uuid4().hex}"


class Scratch:
    """The intermediate folders of one job, named below the checkpoint root and removed at its end.

    Use it as a context manager around a job whose results do not read its intermediates. Only
    folders this object named are ever removed, and only after the job wrote them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def path(self, name: str) -> str:
        p = scratch_path(self.spark, name)
        self.paths.append(p)
        return p

    def close(self) -> None:
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        while self.paths:
            p = jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            p.getFileSystem(conf).delete(p, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def ship_package_to_workers() -> None:
    """Serialise this package's functions by value into Python tasks.

    Python workers then need no installed copy of the package (a cluster may still ship it as a
    wheel or zip; both work).
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass
