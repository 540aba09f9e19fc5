"""Session helpers: where jobs keep intermediate and default output tables.

Jobs that must write (leaderboards, ingested tables, streaming state) default to a
folder under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. That
setting is read from the session; a folder is only invented for local-mode sessions
that have none, so a cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed.

    On a cluster ``spark.checkpoint.dir`` must name a shared filesystem folder. A
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store or HDFS path)"
            )
        configured = tempfile.mkdtemp(prefix="sigsift-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for the named job under the shared checkpoint folder.

    The same name gives the same folder within a session, so a rerun replaces its
    earlier output there.
    """
    return f"{shared_dir(spark)}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one call's output under the shared checkpoint folder."""
    return job_dir(spark, f"{name}-{uuid.uuid4().hex}")


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def materialize(df: DataFrame, name: str = "table", folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder, or ``folder``, and read it back.

    Cuts the lineage: later stages (and retries after a lost executor) read the
    written files instead of recomputing model scoring or preparation, and the
    optimiser starts again from a plain scan. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{folder or shared_dir(spark) + '/materialized'}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A :func:`materialize` for large tables between steps, which are deleted on leaving.

    What outlives the block must be written by then, as nothing can read these tables later.
    """
    folder = fresh_dir(spark, "scratch")
    try:
        yield lambda df, name: materialize(df, name, folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(fn, items, max_workers: int = 4) -> list:
    """``[fn(x) for x in items]`` with the calls submitted as concurrent Spark jobs.

    Independent model fits issue many small jobs each; running them side by side
    keeps executors busy between one fit's stages. At most ``max_workers`` run at a time,
    which bounds the training rows they cache. Results keep the input order.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        return list(pool.map(fn, items))
