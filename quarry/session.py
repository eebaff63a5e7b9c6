"""Where jobs keep the tables, models and stream checkpoints they write.

On a cluster that must be shared storage, so the library never picks a
machine-local folder: it uses the folder the session names in
``spark.checkpoint.dir`` (or the context's checkpoint directory) and makes a
fresh sub-folder per call.  Callers may always pass an explicit folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage every executor can reach, or pass an output folder explicitly."
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new Parquet table and read back, so that later readers do not compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system Spark can reach; none for a file or a missing path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place) or not files.getFileStatus(place).isDirectory():
        return []
    return [entry.getPath().getName() for entry in files.listStatus(place)]
