"""Session settings and the shared folder for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the build relies on: adaptive execution re-plans joins at run
# time, merges small shuffle partitions and splits skewed ones (dense postal areas,
# very large billing organizations).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "provmaster") -> SparkSession:
    """A local session for development and tests, with the recommended settings.

    The web UI is off, and a checkpoint folder is created under the system temporary
    folder only because a local run has no shared storage; clusters name their own
    shared folder in spark.checkpoint.dir.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir, for checkpoints and written tables.

    On a local master with the setting unset, a fresh folder under the temporary folder
    is named and set. On a cluster the setting is required: a machine-local folder would
    not survive the loss of an executor.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) for "
            "checkpoints and written tables")
    folder = tempfile.mkdtemp(prefix="provmaster-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared folder, for what passes over it repeatedly."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def remove_output_dir(spark: SparkSession, folder: str) -> None:
    """Remove a folder that `new_output_dir` named in this run, once nothing reads it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
