"""Where jobs keep their tables and checkpoints.

Pipelines write tables, change rows and streaming checkpoints under one root
folder.  On a cluster that folder must be shared storage, so it is taken from
the session's ``spark.checkpoint.dir`` setting (the folder the cluster names
for checkpoints); a job never invents a machine-local folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running pipelines"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored_table(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read back.

    The files shuffled for them leave the disk as soon as they are written.
    Spark would keep them until the driver's memory happens to be cleaned, so
    those of a job's many steps would add up.
    """
    conf = rows.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES)
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(RELEASE_SHUFFLES, before)
    return rows.sparkSession.read.parquet(path)


def drop_stored(spark: SparkSession, path: str) -> None:
    """Remove a table that the running job made with ``stored_table`` and reads no more."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def table_path(sf_dir: str, name: str) -> str:
    """Path of one input table in a folder of Parquet tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"
