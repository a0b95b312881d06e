"""File-based lease that allows one writer at a time across processes and machines."""

import random
import threading
import time
from uuid import uuid4

from tillhouse.storage.location import Location

LEASE_SECONDS = 120.0


class WarehouseBusyError(RuntimeError):
    """Raised when another job holds, or may have acquired, the writer lease."""


class WriterLease:
    """Context manager for exclusive write access. Waits up to ``patience`` seconds to acquire the lease.

    A writer creates a lease file and proceeds only if it then finds no other unexpired one.
    It renews the file while it runs, so a crashed writer's lease expires after
    ``duration`` seconds and needs no manual cleanup.
    """

    def __init__(
        self, folder: Location, patience: float, duration: float = LEASE_SECONDS
    ) -> None:
        self._folder = folder
        self._patience = patience
        self._duration = duration
        self._name = uuid4().hex
        self._expires_at = 0.0
        self._finished = threading.Event()
        self._renewal = threading.Thread(
            target=self._keep_renewing, name="tillhouse-lease", daemon=True
        )

    def __enter__(self) -> "WriterLease":
        deadline = time.monotonic() + self._patience
        while not self._try_claim():
            if time.monotonic() >= deadline:
                raise WarehouseBusyError(
                    f"another job holds the lease in {self._folder}"
                )
            time.sleep(random.uniform(0.2, 1.0))
        self._renewal.start()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._finished.set()
        self._renewal.join()
        (self._folder / self._name).remove()

    def confirm(self) -> None:
        """Raise if the lease has expired, which happens when this job stalls or cannot reach the file system."""
        if time.monotonic() >= self._expires_at:
            raise WarehouseBusyError(f"the lease in {self._folder} ran out")

    def _try_claim(self) -> bool:
        self._announce()
        renewed_at = self._folder.modification_times()
        now = renewed_at.pop(self._name)
        if any(now - mtime < self._duration for mtime in renewed_at.values()):
            (self._folder / self._name).remove()
            return False
        return True

    def _keep_renewing(self) -> None:
        while (
            not self._finished.wait(self._duration / 4)
            and time.monotonic() < self._expires_at
        ):
            self._announce()

    def _announce(self) -> None:
        started_at = time.monotonic()
        (self._folder / self._name).touch()
        self._expires_at = started_at + self._duration
