"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark supports."""

import hashlib

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is an existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, to avoid overwriting earlier output."""
    if exists(spark, path):
        raise FileExistsError(f"Refusing to overwrite {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file directly inside ``folder``."""
    fs, hadoop_path = resolve_path(spark, folder)
    return {
        entry.getPath().getName(): entry.getLen()
        for entry in fs.listStatus(hadoop_path)
    }


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file. Fails if the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems. Fails if the target exists."""
    delete_source = overwrite = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *resolve_path(spark, source),
        *resolve_path(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def pin_job_setting(spark: SparkSession, folder: str, setting: str, value: str) -> None:
    """Persist a setting on a job's first run, and raise ``ValueError`` if it differs on resume.

    The check uses the hash in the marker file's name, so a partially written marker is still valid.
    """
    marker = f"{setting}-{hashlib.sha256(value.encode()).hexdigest()[:16]}.txt"
    existing_markers = [
        name for name in list_names(spark, folder) if name.startswith(f"{setting}-")
    ]
    if not existing_markers:
        write_text(spark, f"{folder}/{marker}", value)
    elif existing_markers != [marker]:
        raise ValueError(
            f"Cannot resume with another {setting} than that in {folder}/{existing_markers[0]}"
        )
