"""Session helpers: building a session and finding the shared scratch folder.

Jobs that cut lineage or write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``.  The folder is read from the
session; nothing here invents a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that a task sorts and aggregates at once, see ``tasks_for``.
ROWS_PER_TASK = 250_000

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "flowcut", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a single-machine (``local``) session names none, a fresh local folder
    is made and set as the session's checkpoint folder, so later calls agree.
    A cluster session without one is an error: a machine-local folder is not
    visible to the other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        import tempfile

        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowcut-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one intermediate table."""
    return f"{shared_dir(spark)}/flowcut-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as Parquet (with the writer's ``options``) under the shared folder and read it back.

    Used where a costly input (parsed JSON, decoded captures) feeds several
    stages: the stages then share one written copy instead of recomputing it,
    and they still get column pruning and filter pushdown from the Parquet scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.parquet(path)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` to: about ``ROWS_PER_TASK`` for each, and at least one task per core.

    Left alone, Spark joins shuffled parts by their compressed size.  Narrow rows of
    repeated addresses take some fifty times that in memory when they are sorted.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed.

    Zips the package on the driver and adds it with ``addPyFile``, which serves
    it to every executor, also to those that start later.
    """
    import os
    import tempfile
    import zipfile

    import flowcut

    if getattr(spark, "_flowcut_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(flowcut.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="flowcut-package-"), f"flowcut-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    spark._flowcut_shipped = True


def prepare(spark: SparkSession) -> SparkSession:
    """Ready a session for the jobs: shared folder known, package on the executors."""
    shared_dir(spark)
    ship_package(spark)
    return spark
