"""Small file-system helpers over the Hadoop FileSystem API.

Going through the JVM's Hadoop client keeps the stores portable: the same code
lists and marks folders on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) of ``path`` through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists. Permission and I/O errors propagate."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``path``; empty when
    the folder does not exist."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, replacing one of the same name."""
    fs, hpath = hadoop_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small marker file written by :func:`touch`."""
    fs, hpath = hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Durable intermediate results go there so that they survive the loss of an
    executor. A session that names none gets a folder in its warehouse, which
    the driver and all executors share too.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_work_dir`."""
    return f"{shared_work_dir(spark)}/requeue/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote earlier in the same call."""
    fs, hpath = hadoop_path(spark, path)
    fs.delete(hpath, True)


def _attempts(spark: SparkSession, base: str) -> list[tuple[int, str, bool]]:
    found = []
    for name, is_dir in list_children(spark, base):
        if is_dir and name.startswith("attempt=") and name[len("attempt="):].isdigit():
            path = f"{base}/{name}"
            found.append((int(name[len("attempt="):]), path, exists(spark, f"{path}/_SUCCESS")))
    return sorted(found)


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The first complete ``attempt=<n>`` folder under ``base``, if any."""
    for _, path, done in _attempts(spark, base):
        if done:
            return path
    return None


def write_once(spark: SparkSession, df, base: str) -> tuple[str, bool]:
    """Write ``df`` as Parquet under ``base`` exactly once.

    Each try goes to a new ``attempt=<n>`` folder; the first one Spark marks
    complete is the result, and later calls return it without writing. A try
    cut short leaves a folder without ``_SUCCESS`` that readers ignore, so
    nothing is ever overwritten or deleted. Returns (path, written_now).
    """
    done = committed_attempt(spark, base)
    if done is not None:
        return done, False
    tries = _attempts(spark, base)
    n = tries[-1][0] + 1 if tries else 1
    path = f"{base}/attempt={n}"
    df.write.mode("errorifexists").parquet(path)
    return path, True
