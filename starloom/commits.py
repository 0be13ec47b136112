"""Atomic commits to a directory of Parquet files.

Spark writes each commit to a hidden staging directory. Its files are then moved into the table, prefixed with the
commit id. A single marker file, which is only ever renamed, tracks the commit phase:

- ``prepared``: the commit is fully written but not visible. Readers skip its files.
- ``visible``: readers see its files and skip the older files in the partitions it overwrites.
- ``finished``: the older files are gone, and the directory is a plain Parquet table again.

A prepared commit is never rolled back: the next writer rolls it forward. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.storage import TempPath, StoragePath

Result = TypeVar("Result")

# Partition name that stands for an entire unpartitioned table.
WHOLE_TABLE = ""
_PREPARED = "1-prepared"
_VISIBLE = "2-visible"
_FINISHED = "3-finished"


class _CommitMarker(NamedTuple):
    number: int
    phase: str
    change: str


class CommitLog:
    """Manage atomic commits to a single table.

    ``on_commit`` is called at least once, as soon as a commit is visible, with the partitions it wrote and those it
    emptied. Replaced files are moved to ``_retired`` for the table's owner to clean up. They are deleted only if
    the table is in a temporary directory created by this run.
    """

    def __init__(
        self,
        table: StoragePath,
        on_commit: Callable[[list[str], list[str]], None] = lambda *partitions: None,
    ):
        self.table = table
        self._announce = on_commit
        self._folder = table / "_commits"

    def _path(self, marker: _CommitMarker) -> StoragePath:
        return self._folder / "marker" / ".".join(map(str, marker))

    def _marker(self) -> _CommitMarker | None:
        """Return the current marker, if any. An object store may still list its old name too, which sorts first."""
        name_parts = (
            path.name.split(".")
            for path in (self._folder / "marker").children("[0-9]*")
        )
        return max(
            (
                _CommitMarker(int(number), phase, commit_id)
                for number, phase, commit_id in name_parts
            ),
            default=None,
        )

    def _advance(self, old: _CommitMarker | None, new: _CommitMarker) -> _CommitMarker:
        if old:
            self._path(old).move_to(self._path(new))
        else:
            self._path(new).touch()
        return new

    def _partitions(self, marker: _CommitMarker) -> dict[str, list[str]]:
        return json.loads(
            (self._folder / marker.change / "partitions.json").read_text()
        )

    def read(self, read_files: Callable[[], DataFrame]) -> DataFrame:
        """Return a consistent snapshot of the table, retrying ``read_files`` if the marker changes during the read."""
        while True:
            marker = self._marker()
            try:
                df = self._without_hidden(read_files(), marker)
            except Exception:
                if self._marker() == marker:
                    raise
            else:
                if self._marker() == marker:
                    return df

    def _without_hidden(self, df: DataFrame, marker: _CommitMarker | None) -> DataFrame:
        if not marker or marker.phase == _FINISHED:
            return df
        is_new = F.col("_metadata.file_name").startswith(marker.change)
        if marker.phase == _PREPARED:
            return df.filter(~is_new)
        replaced = self._partitions(marker)["replaced"]
        partition = F.element_at(F.split("_metadata.file_path", "/"), -2)
        return df.filter(
            is_new if WHOLE_TABLE in replaced else is_new | ~partition.isin(replaced)
        )

    def commit(
        self, write: Callable[[str], Result], replaced: Collection[str] = ()
    ) -> Result:
        """Call ``write`` with a staging path and commit its output, overwriting the ``replaced`` partitions."""
        self.finish()
        staging_dir = self._folder.new_child("change")
        try:
            result = write((staging_dir / "rows").uri)
        except Exception:
            staging_dir.remove()
            raise
        written = [path.name for path in (staging_dir / "rows").children("*=*")]
        (staging_dir / "partitions.json").write_text(
            json.dumps({"filled": written, "replaced": list(replaced)})
        )
        last_marker = self._marker()
        self._advance(
            last_marker,
            _CommitMarker(
                last_marker.number + 1 if last_marker else 1,
                _PREPARED,
                staging_dir.name,
            ),
        )
        self.finish()
        staging_dir.remove()
        return result

    def finish(self) -> None:
        """Complete any pending commit, resuming from its current phase."""
        marker = self._marker()
        if not marker or marker.phase == _FINISHED:
            return
        partitions = self._partitions(marker)
        written = partitions["filled"]
        replaced = partitions["replaced"]
        if marker.phase == _PREPARED:
            for partition in written or [WHOLE_TABLE]:
                self._move_in(marker.change, partition)
            marker = self._advance(marker, marker._replace(phase=_VISIBLE))
        emptied = [
            partition
            for partition in replaced
            if partition not in (*written, WHOLE_TABLE)
        ]
        for partition in replaced:
            self._retire(marker.change, partition, whole=partition in emptied)
        self._announce(written, emptied)
        self._advance(marker, marker._replace(phase=_FINISHED))

    def _move_in(self, commit_id: str, partition: str) -> None:
        (self.table / partition).make_folder()
        for file in (self._folder / commit_id / "rows" / partition).children(
            "*.parquet"
        ):
            file.move_to(self.table / partition / f"{commit_id}-{file.name}")

    def _retire(self, commit_id: str, partition: str, whole: bool) -> None:
        retired_dir = self.table / "_retired" / commit_id
        if whole:
            stale_paths = self.table.children(partition)
        else:
            retired_dir /= partition
            stale_paths = [
                file
                for file in (self.table / partition).children("[!_.]*")
                if not file.name.startswith(commit_id)
            ]
        for path in stale_paths:
            if isinstance(path, TempPath):
                path.remove()
            else:
                retired_dir.make_folder()
                path.move_to(retired_dir / path.name)
