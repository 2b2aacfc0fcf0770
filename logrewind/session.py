"""Session settings and the shared working folder for job outputs.

Jobs write sink tables, checkpoint logs and stream progress under the folder
named by ``spark.checkpoint.dir``, which on a cluster must be shared storage.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Many small archive objects share a task; one object is never split.
    "spark.sql.files.openCostInBytes": str(1 << 20),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "logrewind", **conf) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``.

    A local session without it gets a new folder, which is then also set as the
    checkpoint folder. A cluster session without it is an error, since a
    machine-local folder would not be visible to executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    local = tempfile.mkdtemp(prefix="logrewind-")
    sc.setCheckpointDir(local)
    try:
        spark.conf.set("spark.checkpoint.dir", local)
    except Exception:
        pass
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, plain: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the work folder and read it back.

    Every later use starts from the files, and Spark knows their size when it plans joins.
    Files of rows that repeat a lot are far smaller than the rows in memory, so Spark would
    broadcast tables that are too large for it; ``plain`` files are about as large as their rows.
    """
    path = run_dir(df.sparkSession, name)
    options = {"compression": "uncompressed", "parquet.enable.dictionary": "false"} if plain else {}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
