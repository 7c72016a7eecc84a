"""A table's commit log, with lookup and append costs independent of the history length.

::

    <path>/versions/<number>              one metadata file per version, numbered consecutively
    <path>/changes/<change id>/<number>   pointer to a change's version; written before the version
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from urllib.parse import quote

from adyield.sources.files import Files

_NUMBER_BITS = 32


@dataclass(frozen=True)
class Folder:
    """Metadata for one write: directory name, size in bytes and bucket count (0 if unbucketed)."""

    name: str
    size: int
    buckets: int = 0


@dataclass(frozen=True)
class Version:
    """A table snapshot listing its directories, oldest first. Compactions have no ``change_id``."""

    number: int
    change_id: str | None
    schema: dict
    folders: list[Folder]


class VersionLog:
    """Finds the latest version by binary search and looks up versions by change id."""

    def __init__(self, files: Files, path: str):
        self._files = files
        self._path = path
        self._newest = 0

    def newest_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        if self._exists(self._newest + 1):
            for bit in reversed(range(_NUMBER_BITS)):
                self._newest += 2**bit * self._exists(self._newest + 2**bit)
        return self._newest

    def read(self, number: int) -> Version:
        fields = json.loads(self._files.read_text(f"{self._path}/versions/{number}"))
        return Version(
            **{**fields, "folders": [Folder(**folder) for folder in fields["folders"]]}
        )

    def find(self, change_id: str) -> Version | None:
        """Return the version committed by ``change_id``, or None.

        Pointers are verified because a failed attempt may have left one that refers to a
        different commit.
        """
        numbers = map(int, self._files.names(self._pointers(change_id)))
        versions = (self.read(number) for number in numbers if self._exists(number))
        return next(
            (version for version in versions if version.change_id == change_id), None
        )

    def newest_first(self) -> Iterator[Version]:
        return map(self.read, range(self.newest_number(), 0, -1))

    def append(self, version: Version) -> None:
        """Commit ``version``, failing if another writer has already committed that number."""
        name = str(version.number)
        if version.number == 1 and self._files.names(f"{self._path}/versions"):
            raise FileExistsError(
                f"{self._path} already holds versions in another layout"
            )
        if version.change_id is not None:
            pointer_dir = self._pointers(version.change_id)
            if not self._files.exists(f"{pointer_dir}/{name}"):
                self._files.publish_text(pointer_dir, name, "")
        self._files.publish_text(
            f"{self._path}/versions", name, json.dumps(asdict(version))
        )
        self._newest = version.number

    def _exists(self, number: int) -> bool:
        return self._files.exists(f"{self._path}/versions/{number}")

    def _pointers(self, change_id: str) -> str:
        return f"{self._path}/changes/id={quote(change_id, safe='')}"
