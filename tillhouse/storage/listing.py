"""Lists a table version's directory and classifies its entries by name.

    load-000000007/                 a single append
    merged-000000001-000000017/     a compacted load that supersedes all appends in that range
    anything else                   base data, written by a table replacement or an SQL insert

A load's name may end in the tag it was written with, or the tag of the last tagged append it contains.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

from tillhouse.storage.location import Location

_LOAD_DIR_PATTERN = re.compile(
    r"(?:load|merged-(?P<first>\d+))-(?P<last>\d+)(?:-(?P<tag>.+))?"
)


class LoadDirectory(NamedTuple):
    """A directory holding appends ``first`` through ``last``. A compaction gets its own sequence number."""

    first: int
    last: int
    tag: str | None = None

    @property
    def is_merged(self) -> bool:
        return self.first < self.last

    @property
    def name(self) -> str:
        prefix = (
            f"merged-{self.first:09d}-{self.last:09d}"
            if self.is_merged
            else f"load-{self.last:09d}"
        )
        return f"{prefix}-{self.tag}" if self.tag else prefix


class TableListing:
    """A version's entries. ``base`` and ``loads`` hold each row once; compaction has superseded ``covered`` loads."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.base: list[str] = []
        self.loads: list[LoadDirectory] = []
        self.covered: list[LoadDirectory] = []
        all_loads = []
        for name in folder.names():
            if match := _LOAD_DIR_PATTERN.fullmatch(name):
                all_loads.append(
                    LoadDirectory(
                        int(match["first"] or match["last"]),
                        int(match["last"]),
                        match["tag"],
                    )
                )
            else:
                self.base.append(name)
        for load in sorted(all_loads, key=lambda load: load.last):
            self.add(load)

    @property
    def last(self) -> int:
        return self.loads[-1].last if self.loads else 0

    @property
    def last_tagged(self) -> LoadDirectory | None:
        return next((load for load in reversed(self.loads) if load.tag), None)

    @property
    def live_names(self) -> list[str]:
        """Names or globs for the base data and live loads. One glob matches the potentially many base part files."""
        base = dict.fromkeys(
            "part-*" if name.startswith("part-") else name for name in self.base
        )
        return [*base, *(load.name for load in self.loads)]

    def add(self, new_load: LoadDirectory) -> None:
        while self.loads and self.loads[-1].first >= new_load.first:
            self.covered.append(self.loads.pop())
        self.loads.append(new_load)

    def live_folders(self) -> list[Location]:
        """Return paths that hold each row once: the whole directory if it has no loads for compaction to duplicate."""
        return (
            [self.folder / name for name in self.live_names]
            if self.loads
            else [self.folder]
        )

    def folders(self, loads: Iterable[LoadDirectory]) -> list[Location]:
        return [self.folder / load.name for load in loads]

    def worth_merging(self, small_bytes: int, max_bytes: float) -> list[LoadDirectory]:
        """Select the most recent loads for compaction, up to ``max_bytes`` in total.

        Selection stops at a compacted load larger than both ``small_bytes`` and twice all newer loads combined.
        Directory sizes thus grow geometrically with age, and each row is rewritten a logarithmic number of times.
        Compacted loads with partition subdirectories are left unchanged.
        """
        selected, total_bytes = [], 0
        for load in reversed(self.loads):
            folder = self.folder / load.name
            size = folder.size()
            excluded = load.is_merged and (
                size > max(small_bytes, 2 * total_bytes)
                or "=" in "".join(folder.names())
            )
            if excluded or total_bytes + size > max_bytes:
                break
            selected.append(load)
            total_bytes += size
        return selected[::-1] if len(selected) > 1 else []
