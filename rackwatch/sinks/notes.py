"""Job metadata, stored in small files next to the job's tables and readable without a Spark job."""

import json
from dataclasses import dataclass, field
from typing import Any

from rackwatch.storage import Folder, OwnFolder

# Number of its own log entries that a writer retains.
_RETAINED_BATCHES = 10


@dataclass
class BatchMetadataLog:
    """A log with one JSON object per batch. As with tables, writes are atomic and idempotent."""

    folder: Folder
    _own: list[OwnFolder] = field(default_factory=list, init=False, repr=False)

    def batch_ids(self) -> list[int]:
        return sorted(map(int, self.folder.values("batch")))

    def read(self, batch_id: int) -> dict[str, Any]:
        """Return the metadata for a batch, or an empty dict if there is none."""
        metadata_file = self.folder / f"batch={batch_id}" / "note.json"
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def write(self, batch_id: int, metadata: dict[str, Any]) -> None:
        target = self.folder / f"batch={batch_id}"
        if not target.exists():
            with self.folder.draft() as staging:
                (staging / "new" / "note.json").write_text(json.dumps(metadata))
                self._own.append((staging / "new").move_to(target))
        while len(self._own) > _RETAINED_BATCHES:
            self._own.pop(0).remove()


def get_or_init_layout_setting(
    folder: Folder, name: str, requested: int | None, default: int
) -> int:
    """Return a table layout setting. It is persisted on the job's first run and cannot change afterwards."""
    if requested is not None and requested < 1:
        raise ValueError(f"the number of {name} must be positive")
    metadata_log = BatchMetadataLog(folder / f"_{name}")
    metadata_log.write(0, {name: requested or default})
    persisted = metadata_log.read(0)[name]
    if requested not in (None, persisted):
        raise ValueError(
            f"{folder.path} was started with {persisted} {name}; use a new folder for {requested}"
        )
    return persisted
