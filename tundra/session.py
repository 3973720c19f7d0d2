"""Session helpers: building a session and finding the shared working folder.

Jobs that write results, checkpoints or streaming progress need a folder every executor
can reach.  On a cluster that folder is the one named by ``spark.checkpoint.dir``; the
helpers here read it from the session.  Only when the setting is absent and Spark runs in
local mode (tests, a laptop) do they create a private folder of their own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "tundra.work.dir"


def build_session(app_name: str = "tundra", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution stays on so shuffle partitions are coalesced and skewed joins are
    split at run time; the session time zone is UTC so wall-clock values never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Scan splits and shuffle partitions target ``partition_bytes`` each.  The shuffle
    partition count is an upper bound for the largest shuffle (the keyed dedupe moves
    about as many bytes as it reads); adaptive execution coalesces the many smaller
    shuffles of the aggregating jobs and splits skewed join partitions.  Streaming state
    goes to RocksDB so that one row per station-day need not fit in executor memory.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }


def fit_to_input(spark: SparkSession, path: str) -> None:
    """Apply ``scale_settings`` for the files below ``path``, but for those that the session
    was started with."""
    p, fs = _hadoop_path(spark, path)
    started_with = spark.sparkContext.getConf()
    for key, value in scale_settings(fs.getContentSummary(p).getLength()).items():
        if not started_with.contains(key):
            spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  When unset, a private temporary folder is made,
    but only for local sessions: a cluster must name a folder all executors share.
    """
    known = spark.conf.get(WORK_DIR_KEY, None)
    if known:
        return known
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        base = configured.rstrip("/")
    else:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
                "checkpoints and job output"
            )
        base = tempfile.mkdtemp(prefix="tundra-work-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base + "/checkpoints")
    spark.conf.set(WORK_DIR_KEY, base)
    return base


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and go on from a copy in the shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their results (``<work dir>/output``)."""
    return work_dir(spark) + "/output"


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` that does not exist yet."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A hash of the files below ``paths``: their full paths, sizes and modification times."""
    digest = hashlib.sha256()
    for path in sorted(paths):
        p, fs = _hadoop_path(spark, path)
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}\t{f.getLen()}\t{f.getModificationTime()}\n")
        digest.update("".join(sorted(found)).encode())
    return digest.hexdigest()


def stable_output_dir(spark: SparkSession, job: str, signature: str) -> str:
    """A folder for ``job`` that stays the same for the same input files and library version,
    so a rerun after a stop finds what the stopped run completed."""
    from tundra import __version__

    return f"{output_root(spark)}/{job}/v{__version__}/{signature}"


RESULT_DATABASE = "tundra_results"


def result_table(spark: SparkSession, name: str) -> str:
    """Qualified name of a new result table, kept out of the default database.  Each call
    gives another name, so no run replaces the table that an earlier one returned.

    The result database is created once per catalog, in a new folder under the work
    folder, so result tables never collide with files left by an earlier session.
    """
    if not spark.catalog.databaseExists(RESULT_DATABASE):
        location = f"{output_root(spark)}/warehouse-{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {RESULT_DATABASE} LOCATION '{location}'")
    return f"{RESULT_DATABASE}.{name}_{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def output_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create one small UTF-8 file through the cluster file system; an existing file is
    an error and is left as it is."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of one small UTF-8 file."""
    return "\n".join(row[0] for row in spark.read.text(path, wholetext=True).collect())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` on the cluster file system (parent folders made)."""
    src, fs = _hadoop_path(spark, source)
    dst, _ = _hadoop_path(spark, target)
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))
