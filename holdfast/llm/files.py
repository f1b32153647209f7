"""Direct file I/O from tasks, on storage shared by all executors.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits those
rows as the folder's manifest, so files from failed or duplicate attempts are never read.
"""

import posixpath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from holdfast.filesystem import hadoop_path

MANIFEST = "manifest"


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder, which must not already exist."""
    file_system, path = hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so it resolves the same way on every node."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def commit_manifest(entries: DataFrame, folder: str) -> DataFrame:
    """Write and return the manifest, which marks the folder as complete."""
    entries.write.parquet(f"{folder}/{MANIFEST}")
    return entries.sparkSession.read.schema(entries.schema).parquet(
        f"{folder}/{MANIFEST}"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest of a committed folder."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def repartition_file_list(entries: DataFrame) -> DataFrame:
    """Repartition to as many partitions as files, since each tiny row is a task's worth of work."""
    return entries.repartition(max(1, entries.count()))


def create_file(location: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = _locate(location)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map if local and ranged reads otherwise."""
    file_system, path = _locate(location)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)


def _locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to an Arrow file system and path.

    Hadoop leaves paths unescaped, while Arrow expects a percent-encoded URI.
    """
    return fs.FileSystem.from_uri(
        location if location.startswith("/") else quote(location, "/:@")
    )
