"""A lease-based cross-process lock, backed by lock files in a shared directory."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from datetime import timedelta

from py4j.protocol import Py4JError

from snapstrata.errors import ConcurrentRunError
from snapstrata.sources.files import Folder

logger = logging.getLogger(__name__)

_RENEWALS_PER_LEASE = 4


class Lock:
    """A context manager that raises ``ConcurrentRunError`` on entry if another run holds the lock.

    Each run writes its lock file before checking for others, so if two runs start concurrently, at least
    one fails to acquire the lock. An active run renews its lease in the background. A killed run's lock
    file is ignored once its ``lease`` expires.
    """

    def __init__(self, folder: Folder, lease: timedelta) -> None:
        self._folder = folder
        self._lease = lease.total_seconds()
        self._owner = uuid.uuid4().hex
        self._claims = []
        self._expiry = float("inf")
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> Lock:
        self._renew()
        self._renewer.start()
        try:
            for lock_file in self._folder.names():
                expiry, _, owner = lock_file.partition("-")
                if owner != self._owner and float(expiry) > time.time():
                    raise ConcurrentRunError(
                        f"another run holds {self._folder.path}/{lock_file}"
                    )
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        self._released.set()
        self._renewer.join()
        for lock_file in self._claims:
            self._folder.remove(lock_file)

    def require_held(self) -> None:
        """Raise ``ConcurrentRunError`` if the lease is expired or about to be, as another run may acquire the lock."""
        if time.time() > self._expiry - self._lease / _RENEWALS_PER_LEASE:
            raise ConcurrentRunError(
                f"the lease on {self._folder.path} could not be renewed"
            )

    def _renew(self) -> None:
        """Extend the lease, unless it expired before the new lock file was written."""
        expiry = time.time() + self._lease
        lock_file = f"{expiry:.3f}-{self._owner}"
        self._folder.touch(lock_file)
        self._claims.append(lock_file)
        if time.time() < self._expiry:
            self._expiry = expiry
        while len(self._claims) > 1:
            self._folder.remove(self._claims.pop(0))

    def _keep_renewing(self) -> None:
        while (
            not self._released.wait(self._lease / _RENEWALS_PER_LEASE)
            and time.time() < self._expiry
        ):
            try:
                self._renew()
            except (OSError, Py4JError) as error:
                logger.warning(
                    "could not renew the lease on %s: %s", self._folder.path, error
                )
