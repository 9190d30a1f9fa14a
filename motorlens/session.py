"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on. Adaptive execution re-plans joins from measured sizes and
# splits skewed partitions; UTC keeps timestamps stable across machines.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "motorlens", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory). When
    neither is set, a ``_checkpoints`` folder under the session's warehouse directory is
    used (and set as the context's checkpoint directory), so a cluster's shared warehouse
    storage holds it.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{purpose}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root and read
    it back.

    This cuts the lineage between dependent stages (a trim whose bounds depend on the
    previous trim), so plans stay small and a lost executor recomputes from the written
    table, not from the start.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stream_source(path: str) -> str:
    """A path the streaming file source accepts for a table stored either as one file or
    as a folder of files: a glob matching exactly that name, so the stream lists the file
    itself or every file inside the folder. A path that is already a pattern is kept."""
    path = path.rstrip("/")
    folder, _, name = path.rpartition("/")
    if any(ch in name for ch in "*?[{"):
        return path  # already a pattern
    return f"{folder}/{name[:-1]}[{name[-1]}]"


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on executor disk, flushed to the checkpoint)
    unless the session names a state store itself. The default store holds every key in
    executor memory, which line-level deduplication outgrows. A restarted query keeps the
    store its checkpoint was written with."""
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
