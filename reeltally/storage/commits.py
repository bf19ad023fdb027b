"""A commit log that makes output visible only after it is fully written."""

import hashlib
import json

from pyspark.sql import SparkSession

from reeltally.storage.files import FileSystemClient, join


class CommitLog:
    """A single-writer log of sequentially numbered output folders under one root.

    The writer writes to `folder(next_number())`, then commits it by calling `seal`, which publishes
    a small JSON metadata file. Readers rely on this metadata, so they never see partial output.
    A retry after a failed write reuses the commit ID and overwrites the uncommitted folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._files = FileSystemClient(spark)
        self.root = self._files.qualified(root)
        self._last = 0
        self._notes: dict[int, dict] = {}

    def numbers(self) -> range:
        """Return the IDs of completed commits, using exponential search to avoid a listing."""
        stride = 1
        while stride:
            if self._files.exists(self.note_path(self._last + stride)):
                self._last, stride = self._last + stride, stride * 2
            else:
                stride //= 2
        return range(1, self._last + 1)

    def next_number(self) -> int:
        return self.numbers().stop

    def folder(self, commit_id: int) -> str:
        return join(self.root, f"commit={commit_id}")

    def note_path(self, commit_id: int) -> str:
        return join(self.root, "_commits", f"{commit_id:010}.json")

    def note(self, commit_id: int) -> dict:
        if commit_id not in self._notes:
            self._notes[commit_id] = json.loads(
                self._files.read_text(self.note_path(commit_id))
            )
        return self._notes[commit_id]

    def last_note(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        commit_ids = self.numbers()
        return self.note(commit_ids[-1]) if commit_ids else {}

    def labelled(self, label: str) -> int:
        """Return the ID of the latest commit with this `label`, or 0 if there is none."""
        index_path = self._index_path(label)
        candidate_ids = (
            int(entry.name) for entry in reversed(self._files.children(index_path))
        )
        committed_ids = self.numbers()
        return next(
            (
                n
                for n in candidate_ids
                if n in committed_ids and self.note(n)["label"] == label
            ),
            0,
        )

    def seal(self, commit_id: int, **metadata) -> None:
        if metadata.get("label"):
            self._files.make_folder(
                join(self._index_path(metadata["label"]), f"{commit_id:010}")
            )
        self._files.publish_text(self.note_path(commit_id), json.dumps(metadata))

    def _index_path(self, label: str) -> str:
        return join(self.root, "_labels", hashlib.sha256(label.encode()).hexdigest())
