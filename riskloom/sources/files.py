"""Path helpers built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from pyspark.sql import SparkSession

# Spark creates the success marker as the last step of a write. The writer option enables it even
# on clusters where markers are disabled.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains the success marker of a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_versions(spark: SparkSession, folder: str, having: str = "") -> list[int]:
    """List the version numbers of the ``version=N`` subdirectories in ``folder``.

    If ``having`` is set, only include versions that contain a file with that name.
    """
    fs, glob_path = resolve_hadoop_path(spark, f"{folder}/version=*/{having}")
    paths = [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]
    return [int(path.rpartition("/version=")[2].partition("/")[0]) for path in paths]


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next unused version path. Versions from incomplete writes are not reused."""
    return f"{folder}/version={max(list_versions(spark, folder), default=0) + 1}"


def get_latest_version_path(
    spark: SparkSession, folder: str, having: str = SUCCESS_MARKER
) -> str | None:
    """Return the latest version path that contains the completion marker ``having``, or None."""
    complete_versions = list_versions(spark, folder, having)
    return f"{folder}/version={max(complete_versions)}" if complete_versions else None
