"""Session settings the jobs rely on, and where they put their files."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that keep results and plans the same on every cluster: UTC instants,
# adaptive re-planning of joins and skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "runorder", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Instants are compared and printed in UTC; text with an offset is read against it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it. When the
    session names none, a folder below the output root is used and set as the
    session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = output_root(spark) + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df):
    """Write ``df`` once as Parquet below the checkpoint folder and continue from the written copy.

    Used where several branches of a job read the same expensive
    intermediate: each branch then scans the copy instead of recomputing it,
    the lineage is cut there, and a lost executor costs a re-read, not a
    recomputation. The copy is a columnar table, which writes and scans faster
    than an RDD checkpoint.
    """
    import uuid

    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder for the tables jobs store: ``runorder.output.dir`` or the warehouse.

    On a cluster it has to be one that all machines share, whatever its name.
    """
    root = spark.conf.get("runorder.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")
