"""A lease-based lock that allows one load at a time per warehouse.

A load finds the missing rows and then appends them, and Parquet has no transactions. Concurrent
loads could append the same event twice or read each other's staging data.
"""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from starloom.storage import TempPath, StoragePath

log = logging.getLogger(__name__)

LEASE_SECONDS = 120.0
_MAX_BACKOFF_SECONDS = 0.5


class LockTimeoutError(TimeoutError):
    """Timed out waiting for another load to release the warehouse lock."""


class LockLostError(RuntimeError):
    """A load could not renew its lock in time, so another may hold it now."""


class _Lease:
    """A renewable lease on a lock file. The holder treats it as permanently expired shortly before others can."""

    def __init__(self, lock_file: TempPath, seconds: float, acquired_at: float):
        self.ticket = lock_file
        self._trusted = 0.75 * seconds
        self._stamped = acquired_at

    def lapsed(self) -> bool:
        return time.monotonic() - self._stamped > self._trusted

    def renew_until(self, stop_event: threading.Event) -> None:
        while not (stop_event.wait(self._trusted / 8) or self.lapsed()):
            attempted_at = time.monotonic()
            try:
                self.ticket.touch()
            except Exception as exc:
                log.warning("could not renew %s: %s", self.ticket.uri, exc)
            else:
                if not self.lapsed():
                    self._stamped = attempted_at


_held_leases: ContextVar[tuple[_Lease, ...]] = ContextVar("held", default=())


def check_locks_held() -> None:
    """Raise ``LockLostError`` if any lease held in the current context has expired."""
    for lease in _held_leases.get():
        if lease.lapsed():
            raise LockLostError(f"{lease.ticket.uri} was not renewed in time")


def _try_acquire(folder: StoragePath, lock_file: TempPath, lease: float) -> bool:
    """Create a lock file and keep it if all others have expired. If two attempts race, at least one sees the other."""
    lock_file.touch()
    mtimes = folder.matching("ticket-*")
    now = mtimes.pop(lock_file.qualified())
    if all(now - mtime > lease for mtime in mtimes.values()):
        return True
    lock_file.remove()
    return False


@contextmanager
def exclusive(
    folder: StoragePath, patience: float = float("inf"), lease: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the exclusive lock in ``folder``, waiting up to ``patience`` seconds to acquire it.

    A heartbeat thread renews the lock file, so a crashed process's lock expires after ``lease`` seconds.
    Failed renewals are retried; if none succeeds in time, ``check_locks_held`` raises in the holder.
    Lock files are compared using only the storage system's clock, and no atomic rename is needed.
    """
    lock_file = folder.new_child("ticket")
    attempted_at = time.monotonic()
    deadline = attempted_at + patience
    while not _try_acquire(folder, lock_file, lease):
        if time.monotonic() >= deadline:
            raise LockTimeoutError(f"another load holds {folder.uri}")
        time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))
        attempted_at = time.monotonic()

    held_lease = _Lease(lock_file, lease, attempted_at)
    stop_event = threading.Event()
    heartbeat_thread = threading.Thread(
        target=held_lease.renew_until, args=(stop_event,), daemon=True
    )
    heartbeat_thread.start()
    context_token = _held_leases.set((*_held_leases.get(), held_lease))
    try:
        yield
    finally:
        _held_leases.reset(context_token)
        stop_event.set()
        heartbeat_thread.join()
        lock_file.remove()
