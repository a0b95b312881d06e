"""Bookmarks track how far a derived table has read its source, so the next run can read incrementally.

A bookmark is an optimization, not the source of truth. It is stored in the derived table's current version
and references a source version. Replacing either invalidates it, and the caller falls back to a full read.
Compacting a table's loads does not invalidate its bookmarks.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.schema import Table
from tillhouse.storage.location import Location
from tillhouse.storage.warehouse import Warehouse


def read_since_bookmark(
    warehouse: Warehouse, source: Table, derived: Table
) -> DataFrame | None:
    """Return the rows appended to ``source`` since the bookmark of ``derived``, or ``None`` if it has no valid one."""
    last_read = _get_last_read_load(warehouse, source, derived)
    return None if last_read is None else warehouse.appended_after(source, last_read)


def is_caught_up(warehouse: Warehouse, source: Table, derived: Table) -> bool:
    return (
        _get_last_read_load(warehouse, source, derived)
        == warehouse.listing(source).last
    )


def update_bookmark(
    warehouse: Warehouse, source: Table, derived: Table, offset: str | None = None
) -> None:
    """Record that ``derived`` has read ``source`` up to ``offset`` (from ``get_end_offset``), by default to the end.

    Call this while holding the same lease as the table update.
    """
    folder = _folder(warehouse, source, derived)
    offset = offset or get_end_offset(warehouse, source)
    if not (existing_offsets := folder.names()):
        (folder / offset).touch()
    elif offset not in existing_offsets:
        (folder / existing_offsets[-1]).rename(offset)


def get_end_offset(warehouse: Warehouse, source: Table) -> str:
    """Return the source's end offset: its version, base entry count (which SQL inserts increase) and last load."""
    listing = warehouse.listing(source)
    return f"{listing.folder.name}-{len(listing.base)}-{listing.last}"


@contextmanager
def kept_through(
    warehouse: Warehouse, source: Table, derived_tables: Iterable[Table]
) -> Iterator[None]:
    """Preserve up-to-date bookmarks across a block that replaces source or derived tables but adds no unread rows."""
    with warehouse.writing():
        up_to_date = [
            derived
            for derived in derived_tables
            if _has_no_unread_rows(warehouse, source, derived)
        ]
        yield
        for derived in up_to_date:
            update_bookmark(warehouse, source, derived)


def _has_no_unread_rows(warehouse: Warehouse, source: Table, derived: Table) -> bool:
    unread = read_since_bookmark(warehouse, source, derived)
    return unread is not None and unread.isEmpty()


def _get_last_read_load(
    warehouse: Warehouse, source: Table, derived: Table
) -> int | None:
    current_base = get_end_offset(warehouse, source).rpartition("-")[0]
    offsets = (
        name.rpartition("-") for name in _folder(warehouse, source, derived).names()
    )
    return next(
        (int(last_load) for base, _, last_load in offsets if base == current_base), None
    )


def _folder(warehouse: Warehouse, source: Table, derived: Table) -> Location:
    return warehouse.listing(derived).folder / f"_read_up_to/{source}"
