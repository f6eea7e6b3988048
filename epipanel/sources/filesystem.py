"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def sibling_path(path: str, label: str) -> str:
    """Return a sibling path for a side output: ``raw.parquet`` becomes ``raw_<label>.parquet``."""
    return f"{path.rstrip('/').removesuffix('.parquet')}_{label}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_committed(spark: SparkSession, table: str) -> bool:
    """Return whether ``table`` has the ``_SUCCESS`` marker Spark writes after the last data file."""
    return exists(spark, join_path(table, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of entries directly in ``folder``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a normalised, fully qualified URI so equivalent paths compare equal."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string, such as a run's progress, to a single file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def remove(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
