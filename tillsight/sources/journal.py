"""A commit log of small, versioned JSON files. The latest version holds the current state."""

import json

from tillsight.sources.folders import Folder


class Journal:
    """An append-only log in which each change is committed atomically as one new file."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._known_length = 0

    def __len__(self) -> int:
        """Return the latest version number. Versions start at 1."""
        length, stride = self._known_length, 1
        # Versions are contiguous, so exponential search finds the latest without listing files.
        while stride:
            if self._folder.holds(_file_name(length + stride)):
                length, stride = length + stride, stride * 2
            else:
                stride //= 2
        self._known_length = length
        return length

    def read(self, version: int):
        """Return the entry for the given version."""
        return json.loads(self._folder.read_text(_file_name(version)))

    def publish(self, version: int, entry) -> None:
        """Commit an entry, failing if a concurrent writer has already committed that version."""
        self._folder.publish_text(_file_name(version), json.dumps(entry))


class Registry:
    """Named settings persisted across sessions, such as monitors and access policies."""

    def __init__(self, folder: Folder):
        self._journal = Journal(folder)

    def entries(self) -> dict[str, dict]:
        """Return all entries keyed by name, in insertion order."""
        return self._current()[1]

    def add(self, entries: dict[str, dict]) -> list[str]:
        """Insert the entries whose names are not yet registered, and return those names."""
        version, stored = self._current()
        new_entries = {
            name: entry for name, entry in entries.items() if name not in stored
        }
        if new_entries:
            self._journal.publish(version + 1, stored | new_entries)
        return list(new_entries)

    def set_all(self, entries: dict[str, dict]) -> None:
        """Overwrite the registry with ``entries``, skipping the write if nothing has changed."""
        version, stored = self._current()
        if json.loads(json.dumps(entries)) != stored:
            self._journal.publish(version + 1, entries)

    def discard(self, name: str) -> bool:
        """Remove an entry and return whether it existed."""
        version, stored = self._current()
        if stored.pop(name, None) is None:
            return False
        self._journal.publish(version + 1, stored)
        return True

    def _current(self) -> tuple[int, dict[str, dict]]:
        version = len(self._journal)
        return version, self._journal.read(version) if version else {}


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
