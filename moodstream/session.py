"""Session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), in a fresh sub-folder per run, so reruns
never overwrite each other and executors on any host can read what was written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Folders that this process made under the shared folder and has not removed, oldest first.
_made: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    Without one, job outputs go under the SQL warehouse folder.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # The SQL warehouse is shared storage on a cluster, like the checkpoint folder.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = f"{warehouse.rstrip('/')}/_moodstream_work"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/moodstream/{job}-{uuid.uuid4().hex[:12]}"
    claim_folder(path)
    return path


def claim_folder(path: str) -> None:
    """Notes that this process wrote all that lies in a folder, so that it may remove it."""
    if path not in _made:
        _made.append(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that this process wrote; any other path is refused."""
    _made.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_folders(spark: SparkSession) -> Iterator[None]:
    """Removes, at the end, every folder made inside.  Results that read them must have been written elsewhere by then."""
    before = set(_made)
    try:
        yield
    finally:
        for path in [x for x in _made if x not in before]:
            remove_folder(spark, path)


def small_arrow_batches(spark: SparkSession, rows: int = 1_000, size: int = 4 << 20) -> None:
    """Lowers the session's Arrow batches to ``rows`` rows and about ``size`` bytes.

    With whole documents in each row, Spark's default of 10,000 takes hundreds of megabytes of every executor.
    Its default of 64 MB holds all packed hashes of a bucket at once, outside the heap and again in the Python worker.
    """
    number = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes  # reads 1000 as well as 64m
    for name, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", size)):
        setting = f"spark.sql.execution.arrow.{name}"
        if not 0 < number(spark.conf.get(setting)) <= most:
            spark.conf.set(setting, most)


def cut_lineage(df, spark: SparkSession, job: str, name: str):
    """Write ``df`` as Parquet under the run folder and read it back (a reliable checkpoint)."""
    path = f"{run_folder(spark, job)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
