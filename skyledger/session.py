"""Session settings the library relies on, and access to the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: naive timestamps stay local calendar days, ANSI arithmetic fails loudly on
# overflow, and adaptive execution re-plans joins and partition counts at runtime.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


#: Most bytes of its input files that a task reads. A weather row takes about five bytes in Parquet and some 200 in an
#: aggregation or sort, so Spark's default of 128 MB would fill gigabytes of a task's memory.
SCAN_BYTES = 16 << 20


def limit_scans(spark: SparkSession, most: int = SCAN_BYTES) -> None:
    """Let no task of the session read more than `most` bytes of files; a lower setting of its own stays."""
    name = "spark.sql.files.maxPartitionBytes"
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name)) > most:
        spark.conf.set(name, str(most))


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "skyledger") -> SparkSession:
    """A local session for development and tests; clusters build their own session and call configure()."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A cluster names a shared folder in spark.checkpoint.dir and that setting is always used. Only a
    local-mode session without one gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running skyledger jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-ckpt-"))
    return sc.getCheckpointDir()


#: Working tables that this process has written and not dropped, and how often it has dropped them.
_working_tables: list[str] = []
_drops = 0


#: Lets Spark delete a query's shuffle files when the query ends, not when its plan is garbage collected.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, survives the loss of an executor, and lets later reports prune columns, push
    filters down and plan joins by the table's real size. The shuffle files behind it are deleted once it is
    written. `drop_working_tables` frees the table's own space.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    _working_tables.append(path)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def drop_working_tables(spark: SparkSession) -> int:
    """Delete all working tables that this process has written so far; returns their number.

    Call it when the results of a run are stored or shown: DataFrames that were not computed until then may read
    these tables and fail afterwards. Results written by the library's jobs are no working tables and stay.
    """
    global _drops
    dropped = len(_working_tables)
    while _working_tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(_working_tables.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _drops += 1
    return dropped


def drops() -> int:
    """How often the working tables were dropped, so that what rests on them isn't reused."""
    return _drops
