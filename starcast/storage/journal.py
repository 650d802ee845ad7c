"""A commit log of numbered JSON entries. Appending an entry commits a change atomically."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starcast.storage import files


@dataclass(frozen=True)
class Journal:
    """An append-only log. The latest entry is the current state; earlier entries are history."""

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, dict]:
        """Return the latest `(version, entry)`, or `(0, {})` if the journal is empty."""
        # Versions are contiguous, so exponential search avoids listing an ever-growing directory.
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        if version == 0:
            return 0, {}
        return version, files.read_json(
            self.spark, files.join(self.folder, _entry_file_name(version))
        )

    def add(self, entry: dict, after: int) -> None:
        """Commit `entry` as version `after + 1`. Fails if another writer committed it first."""
        files.publish_json(self.spark, self.folder, _entry_file_name(after + 1), entry)

    def _is_free(self, version: int) -> bool:
        return not files.exists(
            self.spark, files.join(self.folder, _entry_file_name(version))
        )


def _entry_file_name(version: int) -> str:
    return f"{version:012d}.json"
