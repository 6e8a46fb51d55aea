"""Session settings and the shared folders that jobs write to.

Jobs cut lineage and publish tables under the folder that the cluster names
in ``spark.checkpoint.dir``. Only a local session with no such setting gets a
private temporary folder, which is what tests use.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

WORKSPACE_CONF = "spark.zonescore.workspace"
INPUT_PARTITIONS_CONF = "spark.zonescore.inputPartitions"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this application, set from the session if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="zonescore-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage for checkpoints"
        )
    return sc.getCheckpointDir()


def workspace_root(spark: SparkSession) -> str:
    """Root folder for tables the packaged jobs publish when no location is given."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/zonescore"


def workspace(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A folder for one job's outputs over one set of input tables."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{workspace_root(spark)}/{key}/{job}"


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back; cuts its lineage.

    For tables that are read more than once. Later reads take only the columns
    they need, and Spark knows the table's size when it plans joins.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_once(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` range-sorted and checkpointed, so that its rows stay in order without another sort."""
    checkpoint_dir(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def configure(spark: SparkSession) -> SparkSession:
    """Settings the jobs rely on: adaptive execution with skew splitting."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark
