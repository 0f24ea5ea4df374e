"""Session helpers: a tuned session for local runs and a shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "signalworks") -> SparkSession:
    """A session for local runs and tests: adaptive execution on, UI off, UTC clock.

    On a cluster the submitter's settings win; this is only a convenience.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        try:
            value = spark.conf.get(CHECKPOINT_KEY, None)
        except Exception:
            value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh folder of its own; a cluster without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = _configured_checkpoint_dir(spark) or _LOCAL_ROOTS.get(sc.applicationId)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="signalworks-ckpt-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


# Folders made for local sessions that were started without a checkpoint setting.
_LOCAL_ROOTS: dict[str, str] = {}

# Scratch folders named in this run and not yet removed.
_SCRATCH: set[str] = set()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's outputs."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/signalworks/{purpose}-{uuid.uuid4().hex}"
    _SCRATCH.add(path)
    return path


def write_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps start from the stored rows, so they neither repeat the work nor depend on
    the executors that did it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_keyed(df: DataFrame, purpose: str, column: str) -> DataFrame:
    """Write ``df`` once, dealt by ``column``, and read it back as a table that Spark joins by it without moving it.

    For rows that many rounds join with others; the table is external, and its folder is a scratch folder.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex}"
    dealt = df.repartition(parts, column).write.bucketBy(parts, column).sortBy(column)
    dealt.option("path", scratch_path(spark, purpose)).saveAsTable(name)
    return spark.table(name)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with ``scratch_path`` and no longer reads."""
    if path not in _SCRATCH:
        raise ValueError("not a scratch folder of this run")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _SCRATCH.discard(path)
