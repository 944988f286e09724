"""A file-based lease that prevents jobs from writing to the same store concurrently."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from viewtally.storage.location import Location

LEASE_SECONDS = 300


class StoreBusyError(RuntimeError):
    """Raised when another job is, or may be, writing to the store. Retry the job later."""


class Lease:
    """An exclusive write lease. Requires consistent directory listings but no file system locks.

    A job creates a uniquely named claim file, then lists the other claims and deletes its own if
    any is active. When two jobs race, at least the later one sees the other's claim, so at most one
    proceeds. The holder renews its claim periodically; a dead job's expires after ``seconds``.
    """

    def __init__(self, folder: Location, seconds: float = LEASE_SECONDS):
        self.folder, self.seconds = folder, seconds
        self._holder: int | None = None
        self._valid_until = 0.0

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold the lease for a ``with`` block, or raise :class:`StoreBusyError`. Reentrant."""
        if self._holder == threading.get_ident():
            self.confirm()
            yield
            return
        claimed_at = time.time()
        with self.folder.temporary_file("claim") as claim_file:
            self._require_no_rival(claim_file)
            self._holder, self._valid_until = (
                threading.get_ident(),
                claimed_at + self.seconds,
            )
            released = threading.Event()
            renewal_thread = threading.Thread(
                target=self._renew, args=(claim_file, released), daemon=True
            )
            renewal_thread.start()
            try:
                yield
            finally:
                self._holder = None
                released.set()
                renewal_thread.join()

    def confirm(self) -> None:
        """Raise if the lease expired while held, since another job may have acquired it."""
        if self._holder is not None and time.time() >= self._valid_until:
            raise StoreBusyError(
                f"The lease in {self.folder} lapsed before the job was done."
            )

    def _require_no_rival(self, claim_file: Location) -> None:
        # Compute ages from storage modification times only, to tolerate clock skew between jobs.
        mtimes = {entry.base_name: entry.mtime_ns for entry in self.folder.entries()}
        now = mtimes.pop(claim_file.name)
        if any(
            now - mtime < self.seconds * 1e9
            for name, mtime in mtimes.items()
            if name[0] != "."
        ):
            raise StoreBusyError(f"Another job holds the lease in {self.folder}.")

    def _renew(self, claim_file: Location, released: threading.Event) -> None:
        while (
            not released.wait(self.seconds / 5)
            and (now := time.time()) < self._valid_until
        ):
            with suppress(OSError):
                claim_file.touch()
                self._valid_until = now + self.seconds
