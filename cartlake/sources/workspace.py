"""Per-run scratch directories on storage shared by all executors."""

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

from cartlake.session import is_local
from cartlake.sources.filesystem import resolve_hadoop_path


class Workspace:
    """A new folder under `spark.checkpoint.dir`; a local session without one uses a temporary one.

    Results are read from it lazily, so it lives until the application ends and is removed then.
    It is the only place where the library deletes anything.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = f"{_get_shared_dir(spark).rstrip('/')}/cartlake-{uuid.uuid4().hex}"
        filesystem, hadoop_path = resolve_hadoop_path(spark, self._root)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)

    def path(self, name: str) -> str:
        """Return the path of a file or directory in the workspace."""
        return f"{self._root}/{name}"

    def remove(self, path: str) -> None:
        """Recursively delete `path`. Raise `ValueError` if it is outside the workspace."""
        relative_path = path.removeprefix(f"{self._root}/")
        if relative_path == path or ".." in relative_path.split("/"):
            raise ValueError(f"{path} is not inside the workspace {self._root}")
        filesystem, hadoop_path = resolve_hadoop_path(self._spark, path)
        filesystem.delete(hadoop_path, True)


def resolve_output_path(spark: SparkSession, path: str | None) -> str:
    """Return `path` if given, otherwise a temporary output path in a new workspace."""
    return path or Workspace(spark).path("output")


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
