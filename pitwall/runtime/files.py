"""File and directory operations for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, or a file's own name. A missing path gives an empty list."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    paths = file_util.stat2Paths(fs.listStatus(hadoop_path))
    # Join the paths in the JVM to avoid one Py4J round trip per entry.
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return [line.rpartition("/")[2] for line in listing.splitlines()]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether any file exists at or under `path`, ignoring marker and hidden files."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    file_iter = fs.listFiles(hadoop_path, True)
    while file_iter.hasNext():
        if not file_iter.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme and authority."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)
