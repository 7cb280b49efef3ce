"""Session helpers: UTC time, the shared work area and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(app_name: str = "meteolake", master: str | None = None,
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Times are interpreted in UTC and adaptive execution is on so that
    shuffle partitions are coalesced and skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone; dates, hours and date parts are all UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def list_in_few_tasks(spark: SparkSession) -> None:
    """List many files or folders by a few tasks per core, unless the session names a number.

    Spark's default is a task per path, up to 10,000.  Each of them reads Hadoop's
    settings first, which takes longer than listing many paths.
    """
    key, default = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that need somewhere to write intermediate tables (staging copies,
    stream checkpoints of ad-hoc runs) use this folder.  On a cluster it must
    be set to a shared file system.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no shared folder; a fresh scratch
        # folder of this run serves instead.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/meteolake/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether a pattern of Hadoop's fits any file or folder."""
    fs, hpath = file_system(spark, pattern)
    return bool(fs.globStatus(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, on any Hadoop file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def local_path(spark: SparkSession, path: str) -> str | None:
    """A path as plain file functions take it, or None if it isn't on a mounted file system."""
    fs, hpath = file_system(spark, path)
    qualified = fs.makeQualified(hpath).toUri()
    return str(qualified.getPath()) if qualified.getScheme() == "file" else None


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath
