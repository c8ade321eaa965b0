"""Version manifests that track a table's live files, so that writes can be published atomically.

A table has one partition per date, or a single partition for all rows. Writes to a partition rotate through
a fixed set of slots, never touching the active one, and a small numbered manifest then records the active slots.
Readers see no change until that manifest exists, so a write can safely fail at any point.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from daybook.sources import files

# The files of an in-flight read remain available until their partition has been overwritten this many times.
VERSION_SLOTS = 3


class PartitionState(NamedTuple):
    """A partition's write count (`replaced`) and whether its last write populated it (`filled`) or truncated it."""

    replaced: int = 0
    filled: bool = False

    @property
    def slot(self) -> int:
        return (self.replaced - 1) % VERSION_SLOTS

    @property
    def next_slot(self) -> int:
        return self.replaced % VERSION_SLOTS


@dataclass(frozen=True)
class Version:
    """The state of a table's partitions after `number` writes."""

    number: int
    parts: Mapping[str, PartitionState]

    @classmethod
    def of(
        cls, spark: SparkSession, table_path: str, version_no: int | None = None
    ) -> Self:
        """Load the given version of the table at `table_path`, or the latest by default."""
        if version_no is None:
            file_names = files.list_dir(spark, f"{table_path}/_versions")
            version_no = max(
                (int(name) for name in file_names if name.isdigit()), default=0
            )
        manifest = (
            json.loads(
                files.read_text(spark, _version_file_path(table_path, version_no))
            )
            if version_no
            else {}
        )
        return cls(
            version_no,
            {name: PartitionState(*state) for name, state in manifest.items()},
        )

    def part(self, name: str) -> PartitionState:
        return self.parts.get(name, PartitionState())

    def publish_next(
        self,
        spark: SparkSession,
        table_path: str,
        filled: Iterable[str],
        emptied: Iterable[str],
    ) -> None:
        """Advance the given partitions to their next slots. Fails if another writer has published a newer version."""
        changes = dict.fromkeys(emptied, False) | dict.fromkeys(filled, True)
        states = {
            name: PartitionState(self.part(name).replaced + 1, has_rows)
            for name, has_rows in changes.items()
        }
        files.create_text_file(
            spark,
            _version_file_path(table_path, self.number + 1),
            json.dumps({**self.parts, **states}),
        )


def _version_file_path(table_path: str, version_no: int) -> str:
    return f"{table_path}/_versions/{version_no:012}"
