"""Where jobs keep intermediate and written tables.

Everything goes below the shared folder that the cluster names in
``spark.checkpoint.dir``. A machine-local folder would vanish with the
executor that wrote it, so one is only created when the setting is absent
and Spark runs in local mode.
"""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext as well."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for the written output of one run of one job."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}ledgerlens/{name}/{uuid.uuid4().hex}"


class Workspace:
    """Tables that one run of a job writes and reads again, in a shared folder of its own.

    A written table cuts the lineage, survives lost executors, is read with
    column pruning, and its size is known to Spark before the next join is
    planned. Every folder is removed when the Spark application ends, or
    sooner by :meth:`drop`.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._path(self.folder)
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._files.mkdirs(root)
        self._files.deleteOnExit(root)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as table ``name`` and return the stored table."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this workspace wrote and that nothing reads any more."""
        for name in names:
            self._files.delete(self._path(f"{self.folder}/{name}"), True)


#: Rows that a task of a whole-table scan or shuffle gets at most, roughly.
ROWS_PER_TASK = 1_000_000


@contextmanager
def bounded_tasks(table: DataFrame) -> Iterator[None]:
    """While this is open, tasks over the rows of ``table`` do not grow with their number.

    Spark's number of shuffle partitions is fixed, and a scan packs as many rows
    into a task as their compressed bytes allow, so the memory of a task would
    grow with the table until it spills. Both numbers are only raised, and put
    back at the end; adaptive execution merges partitions that turn out small.
    Only steps that are carried out inside are bounded.
    """
    conf, tasks = table.sparkSession.conf, -(-table.count() // ROWS_PER_TASK)
    names = ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
    before = {name: conf.get(name, None) for name in names}
    for name, value in before.items():
        if tasks > max(int(value or 0), table.sparkSession.sparkContext.defaultParallelism if value is None else 0):
            conf.set(name, str(tasks))
    try:
        yield
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint folder.

    Used between rounds of iterative algorithms and before a result is read
    twice: a lost executor costs at most that step, and the plan does not
    grow with the number of rounds. The Dataset is cached while the
    checkpoint is written, since writing an uncached one computes it twice.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python code can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
