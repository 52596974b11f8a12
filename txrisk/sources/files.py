"""Helpers for small JSON files and directories on any Hadoop file system that Spark is configured for."""

import json
import math
import time
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob ``pattern``, relative to ``folder``."""
    fs, hadoop_path = _locate(spark, f"{folder}/{pattern}")
    matches = (
        status.getPath().toString().split("/")
        for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(parts[-len(pattern.split("/")) :]) for parts in matches)


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set the modification times of a directory's files in name order, one second apart and ending now."""
    names = sorted(list_names(spark, folder), key=len)
    for mtime_seconds, name in enumerate(names, int(time.time()) - len(names)):
        fs, hadoop_path = _locate(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, 1000 * mtime_seconds, -1)
        if fs.getFileStatus(hadoop_path).getModificationTime() != 1000 * mtime_seconds:
            raise OSError(
                f"the file system of {folder} does not let modification times be set"
            )


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the completed staging directory ``draft`` to ``path``."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(_locate(spark, draft)[1], hadoop_path):
        raise FileExistsError(f"cannot publish {draft} as {path}")


def _to_json_safe(value: Any) -> Any:
    """Replace non-finite floats, which JSON does not support, with strings that Spark and ``float`` can parse."""
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_safe(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write or replace a JSON document, so readers never see a partial write."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        hadoop_path.getParent(), f"_{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(
            json.dumps(_to_json_safe(document), indent=2, default=str).encode()
        )
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        # Some file systems require an explicit overwrite option to replace an existing file.
        rename_enum = _get_jvm_class(spark, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = _get_jvm_class(
            spark, "org.apache.hadoop.fs.FileContext"
        ).getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, hadoop_path, options)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the JSON document at ``path``, or return ``None`` if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class ManagedPath:
    """A unique generated path under ``parent``. The library owns it, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str, suffix: str = ""):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def discard(self) -> None:
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.delete(hadoop_path, True)


class ManagedCheckpoint:
    """A new reliable checkpoint of ``rows``. The library owns its files, so they are safe to delete."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.checkpoint()
        self._path = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )

    def discard(self) -> None:
        fs, hadoop_path = _locate(self.rows.sparkSession, self._path)
        fs.delete(hadoop_path, True)
