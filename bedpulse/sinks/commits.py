"""An atomic commit protocol for plain folders.

Each write goes to a new subfolder and becomes visible only once it contains a marker file. Example
layout, with leading zeros omitted and `...` standing for the label and attempt id:

    commit=1.0.1.../_COMMITTED    the first append
    commit=2.0.2.../_COMMITTED    the second append
    commit=2.1.0.../_COMMITTED    a rewrite of all preceding commits
    commit=3.0.3.../_COMMITTED    the third append

A rewrite sorts immediately after the last commit in its job's snapshot, so concurrent appends stay
current. A location therefore supports one appending job and one rewriting job at a time. Files are
never overwritten or deleted, so active readers are unaffected.

Spark's streaming file source ignores commit markers. Locations that it reads use *staged* commits,
which are written under a name that Spark's file listing skips and renamed once complete.
"""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from bedpulse.folders import Folder

COMMIT_COLUMN = "commit"

_COMMIT_MARKER = "_COMMITTED"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]*")


@dataclass(frozen=True)
class Commit:
    """A numbered append or, if `rewrite` is nonzero, a rewrite of appends `since` to `number`."""

    number: int = 0
    rewrite: int = 0
    since: int = 0
    label: str = ""
    attempt: str = ""
    path: str = ""

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class CommitFolder:
    """A snapshot of the commits started at a location, plus those made through this instance.

    The location is listed once on construction. Markers are checked lazily, newest first, so a
    long history adds no further cost for writers.
    """

    def __init__(self, spark: SparkSession, location: str, staged: bool = False):
        self._folder = Folder(spark, location)
        self._staged = staged
        self.location = self._folder.location
        self._begun: list[Commit] = []
        self._by_label: dict[str, list[Commit]] = defaultdict(list)
        self._finished: dict[Commit, bool] = {}
        for name in self._folder.glob(f"{COMMIT_COLUMN}=*"):
            self._note(name)

    def _note(self, name: str) -> None:
        *version_parts, label, attempt_id = name.removeprefix(
            f"{COMMIT_COLUMN}="
        ).split(".")
        commit = Commit(
            *map(int, version_parts), label, attempt_id, self._folder.path(name)
        )
        self._begun.append(commit)
        self._by_label[label].append(commit)

    def _is_finished(self, commit: Commit) -> bool:
        if commit not in self._finished:
            self._finished[commit] = self._folder.has(f"{commit.name}/{_COMMIT_MARKER}")
        return self._finished[commit]

    def in_use(self) -> bool:
        """Return whether any commit has been started at this location, complete or not."""
        return bool(self._begun or self._folder.glob(f"{COMMIT_COLUMN}=*"))

    def newest_first(self) -> Iterator[Commit]:
        """Yield the completed commits not superseded by a rewrite, newest first."""
        covered_from = math.inf
        for commit in reversed(self._begun):
            if commit.number < covered_from and self._is_finished(commit):
                yield commit
                if not (covered_from := commit.since):
                    return

    def last(self) -> Commit:
        return next(self.newest_first(), Commit())

    def current(self) -> list[Commit]:
        """Return the completed commits not superseded by a rewrite, oldest first."""
        return list(self.newest_first())[::-1]

    def appended(self) -> list[Commit]:
        """Return the appends since the last rewrite, oldest first."""
        return [commit for commit in self.current() if not commit.rewrite]

    def superseded(self) -> list[Commit]:
        """Return the completed commits that new readers skip and a retention policy may expire."""
        current = set(self.current())
        return [
            commit
            for commit in self._begun
            if commit not in current and self._is_finished(commit)
        ]

    def labelled(self, label: str) -> Commit | None:
        """Return the completed commit with this label, if any. An empty label never matches."""
        attempts = self._by_label.get(label, []) if label else []
        return next(filter(self._is_finished, attempts), None)

    def holds(self, label: str) -> bool:
        return self.labelled(label) is not None

    def appending(self, label: str = "") -> AbstractContextManager[str]:
        """Yield a new folder to write to, and commit it if the block exits without an error."""
        number = self.last().number + 1
        return self._committing((number, 0, number), label)

    def rewriting(self, label: str = "", since: int = 0) -> AbstractContextManager[str]:
        """Like `appending`, but supersede all commits, or only the appends from `since` onward."""
        return self._committing(
            (self.last().number, self.last().rewrite + 1, since), label
        )

    @contextmanager
    def _committing(
        self, version_parts: tuple[int, int, int], label: str
    ) -> Iterator[str]:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label takes only letters, digits, '-' and '_': {label!r}"
            )
        if not self.in_use() and self._folder.glob("[^_.]*"):
            raise FileExistsError(
                f"A commit would hide the plain files in {self.location}"
            )
        version = ".".join(f"{part:09d}" for part in version_parts)
        attempt_id = uuid.uuid4().hex[:8]
        commit_name = f"{COMMIT_COLUMN}={version}.{label}.{attempt_id}"
        output_name = f"_staged-{attempt_id}" if self._staged else commit_name
        yield self._folder.path(output_name)
        self.finish(output_name, commit_name)
        self._note(commit_name)

    def finish(self, output_name: str, commit_name: str) -> None:
        """Atomically commit a folder: write its marker and, if staged, rename it `commit_name`."""
        self._folder.touch(f"{output_name}/{_COMMIT_MARKER}")
        if output_name != commit_name:
            self._folder.rename(output_name, commit_name)
