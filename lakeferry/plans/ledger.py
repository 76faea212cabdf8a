"""A durable record of completed work."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from lakeferry.sources import files

_PREFIX = "done-"


class CompletionLedger:
    """A set of names, each stored as an empty marker file so that recording a name is atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def __contains__(self, name: str) -> bool:
        return files.exists(self._spark, self._marker(name))

    def names(self) -> set[str]:
        """Return all recorded names."""
        markers = files.names(self._spark, self._path)
        return {
            unquote(name.removeprefix(_PREFIX))
            for name in markers
            if name.startswith(_PREFIX)
        }

    def record(self, *names: str) -> None:
        """Mark the names as completed. This operation is idempotent."""
        for name in names:
            files.touch(self._spark, self._marker(name))

    def _marker(self, name: str) -> str:
        return f"{self._path}/{_PREFIX}{quote(name, safe='')}"
