"""File system helpers that resolve paths through the Hadoop FileSystem API, as Spark does."""

from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from meterlake.session import default_setting


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob pattern."""
    return bool(glob_paths(spark, pattern))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit file listing to one task per core, instead of Spark's default of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


def lower_file_open_cost(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower the file open cost from Spark's default of 4 MB, so one task reads hundreds of small files."""
    return default_setting(spark, "spark.sql.files.openCostInBytes", "64k")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``file_path, file_size, file_modification_time`` of non-empty files without opening them."""
    with limit_listing_parallelism(spark):
        files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def list_empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of zero-byte files, which Spark lists but never scans, in the same format as ``list_files``."""
    files = list_files(spark, folder)
    # Join in the JVM, as PySpark's inputFiles() makes one Py4J call per path. URIs cannot contain newlines.
    joined_paths = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils").join(
        "\n", files._jdf.inputFiles()
    )
    all_paths = {
        path.replace(":///", ":/", 1) for path in joined_paths.split("\n") if path
    }
    return sorted(
        all_paths - set(files.select("file_path").toArrow()["file_path"].to_pylist())
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file and return its fully qualified path. Fails if the file already exists."""
    fs, target = _resolve_path(spark, path)
    stream = fs.create(target, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(target).toString()


def publish(spark: SparkSession, finished: str, path: str) -> None:
    """Rename a completed staging directory to ``path``, which must not exist, so all its files appear at once."""
    fs, target = _resolve_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_resolve_path(spark, finished)[1], target):
        raise OSError(f"could not move {finished} to {path}")


def delete_file(spark: SparkSession, file_path: str) -> None:
    """Delete a file by its ``list_files`` path. Callers must only pass files that they wrote in the current run."""
    fs, hadoop_path = _resolve_path(spark, unquote(file_path))
    fs.delete(hadoop_path, False)


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
