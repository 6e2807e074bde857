"""Session helpers: where jobs keep their working files, and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and lineage cuts: the session's ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system folder, so it is read and never
    invented. Only a local session without one gets a fresh temporary folder, which then also
    becomes its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
            )
        root = tempfile.mkdtemp(prefix="refinery-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under :func:`work_root`, one per call."""
    return f"{work_root(spark)}/refinery/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under :func:`work_root` and read it back.

    Later steps start from the files, so a lost executor costs a re-read and not a recomputation.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names of what a folder holds, on whichever file system it lies; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return {entry.getPath().getName() for entry in files.listStatus(folder)} if files.exists(folder) else set()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`fresh_dir` named in this run, on whichever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def unique_name(label: str) -> str:
    """A catalog identifier that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """Session for local runs and tests: UTC, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("refinery")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
