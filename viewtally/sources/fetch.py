"""Fetch dumps from their source into a landing folder, running on the executors."""

import math
import re
import shutil
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from http.client import HTTPException, IncompleteRead
from itertools import batched
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize

Opener = Callable[[str, float], AbstractContextManager[BinaryIO]]

_HTTP_URL_REGEX = r"\Ahttps?://"
_STATUS_SCHEMA = "file_name STRING, status STRING, attempts INT, error STRING"
_CHUNK_BYTES = 1 << 20
_FILES_PER_RETRY_BATCH = 500_000


def resolve_source_url(spark: SparkSession, source: Location | str) -> str:
    """Resolve a source to an absolute base URL that is consistent across executors."""
    source = str(source)
    return (
        source
        if re.match(_HTTP_URL_REGEX, source)
        else Location.resolve(spark, source).uri
    )


@contextmanager
def open_url(url: str, timeout_seconds: float) -> Iterator[BinaryIO]:
    """Open an HTTP(S) URL or a file on shared storage as a binary stream."""
    if not re.match(_HTTP_URL_REGEX, url):
        with Location(url).open() as stream:
            yield stream
        return
    with urlopen(url, timeout=timeout_seconds) as response:
        yield response
        # Reading in chunks does not raise if the connection closes short of Content-Length.
        if response.length:
            raise IncompleteRead(b"", response.length)


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout and concurrency settings. ``connections`` only limits HTTP(S) sources."""

    attempts: int = 4
    wait_seconds: float = 15
    timeout_seconds: float = 60
    connections: int = 4
    opener: Opener = open_url

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.connections < 1:
            raise ValueError("Fetching needs at least one attempt and one connection.")


def fetch_dumps(
    manifest: DataFrame,
    landing: Location | str,
    policy: FetchPolicy = FetchPolicy(),
    capacity: int | None = None,
) -> DataFrame:
    """Copy each ``url`` in a manifest to ``landing/file_name`` and return one status per file.

    ``status`` is ``fetched``, ``missing`` (not found at the source) or ``failed`` (see ``error``).
    A failed file does not stop the others, and a partial copy never appears under its final name.
    Fetching is eager, so actions on the result do not repeat it.

    ``capacity`` is an approximate limit on the number of files copied. Available files beyond the
    limit are marked ``waiting``, while missing files still get all their retries.
    """
    spark = manifest.sparkSession
    landing = Location.resolve(spark, landing).make_folder()
    num_partitions = max(spark.sparkContext.defaultParallelism, policy.connections)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        remaining_capacity = (
            math.inf if capacity is None else math.ceil(capacity / num_partitions)
        )
        files = (file for batch in batches for file in zip(batch.file_name, batch.url))
        for retry_batch in batched(files, _FILES_PER_RETRY_BATCH):
            statuses = copy_with_retries(
                dict(retry_batch), landing, policy, remaining_capacity
            )
            remaining_capacity -= (statuses.status == "fetched").sum()
            yield statuses

    parallelism = when(col("url").rlike(_HTTP_URL_REGEX), policy.connections).otherwise(
        num_partitions
    )
    partitioned = manifest.repartitionById(
        num_partitions, pmod(F.hash("file_name"), parallelism)
    )
    return materialize(
        partitioned.select("file_name", "url").mapInPandas(
            fetch_partition, _STATUS_SCHEMA
        )
    )


def copy_with_retries(
    urls: dict[str, str],
    landing: Location,
    policy: FetchPolicy,
    capacity: float = math.inf,
) -> pd.DataFrame:
    """Copy a task's files, retrying failures in rounds so they share each retry delay."""
    outcomes = {}
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1 and urls:
            time.sleep(policy.wait_seconds)
        for name, url in list(urls.items()):
            status, error = _copy(url, landing / name if capacity > 0 else None, policy)
            outcomes[name] = (name, status, attempt, error)
            if error is None:
                capacity -= 1
                del urls[name]
    return pd.DataFrame(
        outcomes.values(), columns=["file_name", "status", "attempts", "error"]
    )


class _CapacityExceededError(Exception):
    """Raised to close an open source without reading it once the file limit is reached."""


def _copy(
    url: str, target: Location | None, policy: FetchPolicy
) -> tuple[str, str | None]:
    try:
        with ExitStack() as stack, policy.opener(url, policy.timeout_seconds) as source:
            if target is None:
                raise _CapacityExceededError
            # Commit the copy to its final name only after the source closes without error.
            shutil.copyfileobj(
                source, stack.enter_context(target.create()), _CHUNK_BYTES
            )
    except _CapacityExceededError:
        return "waiting", None
    except (OSError, HTTPException) as error:
        is_missing = isinstance(error, FileNotFoundError) or (
            isinstance(error, HTTPError) and error.code in (404, 410)
        )
        return "missing" if is_missing else "failed", repr(error)
    return "fetched", None
