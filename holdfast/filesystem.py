"""Path and listing helpers that use the Hadoop API to support any file system Spark can read."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a directory name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def find_files(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under `base_dir` that match a glob pattern."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", base_dir)
    file_system, glob = hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )
