"""Lease files in a table's folder that tell other processes which streams are using the table."""

import atexit
import threading
import time
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom import folders

_LEASES_FOLDER = "_leases"
_RENEWAL_SECONDS = 20
# A lease left behind by a killed process expires after this time.
_LEASE_SECONDS = 120

_local_queries: dict[str, StreamingQuery] = {}


def hold_lease(spark: SparkSession, home: str, query: StreamingQuery) -> None:
    """Acquire a lease and renew it in the background until the query terminates."""
    run_id = query.runId
    lease_path = folders.join(home, _LEASES_FOLDER, run_id)

    def renew_until_terminated() -> None:
        # Query failures are reported to the caller that started the query.
        with suppress(StreamingQueryException):
            while not query.awaitTermination(_RENEWAL_SECONDS):
                folders.write_text(spark, lease_path, query.name)
        release()

    def release() -> None:
        folders.remove(spark, lease_path)
        _local_queries.pop(lease_path, None)
        atexit.unregister(release)

    _local_queries[lease_path] = query
    folders.write_text(spark, lease_path, query.name)
    atexit.register(release)
    threading.Thread(
        target=renew_until_terminated, name=f"lease-{run_id}", daemon=True
    ).start()


def holders(spark: SparkSession, home: str) -> list[str]:
    """Return the names of the queries, in any process, that hold an active lease on a table."""

    def is_active(path: str) -> bool:
        if query := _local_queries.get(path):
            return query.isActive
        expiry_cutoff = time.time() - _LEASE_SECONDS
        return (
            folders.exists(spark, path)
            and folders.get_modification_time(spark, path) > expiry_cutoff
        )

    folder = folders.join(home, _LEASES_FOLDER)
    lease_paths = (
        folders.join(folder, run_id) for run_id in folders.names(spark, folder)
    )
    return [folders.read_text(spark, path) for path in lease_paths if is_active(path)]
