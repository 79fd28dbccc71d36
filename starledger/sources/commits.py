"""Atomic commits for data that Spark writes as multiple files.

A job writes to an uncommitted folder and then adds a small, numbered JSON commit file that lists the
folders to read. A job that fails before committing has no visible effect. Committed data is never moved
or deleted, so concurrent readers are unaffected. Each root supports one writer at a time.
"""

import json
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from starledger.sources.files import Folder


class BatchId(NamedTuple):
    """Identifies a micro-batch of a streaming query."""

    stream: str
    number: int


@dataclass(frozen=True)
class Commit:
    """A committed version: its folders, relative to the root, and writer metadata in `notes`. Commit 0 is empty."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch is not None and batch.number <= self.notes.get("streams", {}).get(
            batch.stream, -1
        )

    def next_label(self) -> str:
        """Generate a name for new data that sorts after all committed names and is unique across retries."""
        return f"{self.number + 1:08d}_{uuid4().hex[:8]}"


class CommitLog:
    """A log of sequentially numbered commits under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)
        self._log = Folder(spark, self.root / "_commits")

    def head(self) -> Commit:
        """Return the latest commit. Numbers are contiguous, so binary search avoids a directory listing."""
        low, high = 0, 1
        while self._log.exists(_commit_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._log.exists(_commit_file_name(mid)) else (low, mid)
            )
        return self.at(low)

    def at(self, number: int) -> Commit:
        """Return the commit with the given number."""
        return (
            Commit(**json.loads(self._log.read_text(_commit_file_name(number))))
            if number
            else Commit()
        )

    def commit(
        self,
        parent: Commit,
        folders: list[str],
        batch: BatchId | None = None,
        **notes: Any,
    ) -> Commit:
        """Commit `folders` as the new version. Raises FileExistsError if `parent` is no longer the latest commit."""
        if batch:
            notes["streams"] = parent.notes.get("streams", {}) | {
                batch.stream: batch.number
            }
        commit = Commit(parent.number + 1, folders, parent.notes | notes)
        self._log.create_text(
            _commit_file_name(commit.number), json.dumps(asdict(commit))
        )
        return commit

    def retired_folders(self) -> list[str]:
        """Return the paths referenced only by earlier commits, which a retention job can delete."""
        head = self.head()
        previous_folders = {
            folder
            for number in range(1, head.number)
            for folder in self.at(number).folders
        }
        return [
            self.root / folder
            for folder in sorted(previous_folders.difference(head.folders))
        ]


def _commit_file_name(number: int) -> str:
    return f"{number:08d}.json"
