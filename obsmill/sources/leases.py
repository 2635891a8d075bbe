"""Lease-based locking for applications that share only a file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Event, Thread

from obsmill.sources.folders import Folder

RENEWALS_PER_TERM = 4
MIN_SLEEP_S = 0.1


class LeaseHeldError(RuntimeError):
    """Raised when the lease is already held."""


@contextmanager
def hold_lease(folder: Folder, term: timedelta) -> Iterator[None]:
    """Hold an exclusive lease on `folder` while the block runs, or raise `LeaseHeldError`.

    Each contender creates its own entry before checking for others, so if two race, at least one
    backs off. The holder renews its entry in the background. If the process is killed, the entry
    expires after `term`.
    """
    with folder.temporary_child("lease") as entry:
        expiry_cutoff_ms = entry.create().modified_ms() - term / timedelta(
            milliseconds=1
        )
        for other in folder.children("lease"):
            if other.name != entry.name and other.modified_ms() > expiry_cutoff_ms:
                raise LeaseHeldError(folder.uri)
        released = Event()
        renewal_thread = Thread(
            target=_renew, args=(entry, term, released), daemon=True
        )
        renewal_thread.start()
        try:
            yield
        finally:
            released.set()
            renewal_thread.join()


def _renew(entry: Folder, term: timedelta, released: Event) -> None:
    """Periodically create a child to update the entry's mtime with the shared file system clock."""
    while not released.wait(max(term.total_seconds() / RENEWALS_PER_TERM, MIN_SLEEP_S)):
        entry.new_child("renewal").create()
