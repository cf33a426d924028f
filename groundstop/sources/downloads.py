"""Download yearly station files to the landing folder, trying candidate stations in order.

The source is a web server, a mirror folder, or a table of recorded responses. Only complete
responses (HTTP 200) are accepted. Writes are idempotent, so tasks and runs are safe to retry.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from groundstop.errors import GroundstopError, MissingInputError
from groundstop.sources import storage
from groundstop.sources.folders import Folder
from groundstop.sources.landing import prepare_landing_folder

TIMEOUT_SECONDS = 60
RETRY_PAUSES_SECONDS = (1, 5)

_WEB_SCHEMES = ("http", "https")
_FILESYSTEM_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")
_DOWNLOAD_LOG_SCHEMA = pa.schema(
    {
        "target_file": pa.string(),
        "outcome": pa.string(),
        "n_attempts": pa.int32(),
        "remote_path": pa.string(),
        "size_bytes": pa.int64(),
        "last_error": pa.string(),
    }
)

Fetcher = Callable[[dict], bytes]


def download_from_url(
    pending: DataFrame, url: str, folder: str, n_connections: int
) -> DataFrame:
    """Lazily download from a server or mirror in `n_connections` tasks, returning the log."""
    spark = pending.sparkSession
    scheme = urlsplit(url).scheme
    if scheme in _WEB_SCHEMES:
        source = partial(_fetch_from_server, url.rstrip("/"))
    elif scheme and scheme not in _FILESYSTEM_SCHEMES:
        supported_schemes = ", ".join(_WEB_SCHEMES + _FILESYSTEM_SCHEMES)
        raise GroundstopError(
            f"Cannot download from {url}: the scheme must be one of {supported_schemes}."
        )
    elif storage.exists(spark, url):
        source = partial(_fetch_from_mirror, storage.qualify_path(spark, url))
    else:
        raise MissingInputError(f"There is no folder {url} to download from.")
    return _download(
        _deduplicate_requests(pending).repartition(n_connections, "target_file"),
        source,
        folder,
    )


def download_from_recorded_responses(
    pending: DataFrame, responses: DataFrame, folder: str
) -> DataFrame:
    """Like `download_from_url`, but read `http_status` and `file_bytes` from `responses`."""
    return _download(
        _deduplicate_requests(pending).join(responses, "remote_path", "left"),
        _fetch_recorded_response,
        folder,
    )


def fetch(url: str) -> bytes:
    """Return the response body, retrying HTTP 429, 5xx and connection errors with backoff."""
    retry_delays = list(RETRY_PAUSES_SECONDS)
    while True:
        try:
            with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
                _require_http_ok(response.status)
                return response.read()
        except (OSError, HTTPException) as error:
            if not retry_delays or not _is_transient(error):
                raise
            time.sleep(retry_delays.pop(0))


def _is_transient(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code == 429 or error.code >= 500
    cause = getattr(error, "reason", error)
    return isinstance(cause, (ConnectionError, TimeoutError, HTTPException))


def _require_http_ok(status: int | None) -> None:
    if status != HTTPStatus.OK:
        raise OSError("no answer" if status is None else f"HTTP {status}")


def _fetch_from_server(base_url: str, request: dict) -> bytes:
    return fetch(f"{base_url}/{quote(request['remote_path'])}")


def _fetch_from_mirror(uri: str, request: dict) -> bytes:
    parent, _, name = request["remote_path"].rpartition("/")
    return Folder(f"{uri}/{parent}").read(name)


def _fetch_recorded_response(request: dict) -> bytes:
    _require_http_ok(request["http_status"])
    return request["file_bytes"]


def _deduplicate_requests(pending: DataFrame) -> DataFrame:
    return pending.groupBy("target_file", "remote_path").agg(
        F.min("attempt_no").alias("attempt_no")
    )


def _download(requests: DataFrame, source: Fetcher, folder: str) -> DataFrame:
    request = F.struct(
        "attempt_no", *requests.drop("target_file", "attempt_no").columns
    )
    targets = requests.groupBy("target_file").agg(
        F.sort_array(F.collect_list(request)).alias("tries")
    )
    uri = prepare_landing_folder(requests.sparkSession, folder)

    def download_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landing_folder = Folder(uri)
        for batch in batches:
            rows = zip(*batch.columns)
            log_entries = [
                _download_target(
                    landing_folder, source, name.as_py(), candidates.as_py()
                )
                for name, candidates in rows
            ]
            yield pa.RecordBatch.from_pylist(log_entries, _DOWNLOAD_LOG_SCHEMA)

    return targets.mapInArrow(
        download_partition, from_arrow_schema(_DOWNLOAD_LOG_SCHEMA)
    )


def _download_target(
    folder: Folder, source: Fetcher, target_file: str, requests: list[dict]
) -> dict:
    log_entry = {"target_file": target_file, "n_attempts": 0}
    if folder.has(target_file):
        return {**log_entry, "outcome": "skipped"}
    for request in requests:
        log_entry["n_attempts"] += 1
        try:
            content = source(request)
        except (OSError, HTTPException) as error:
            log_entry["last_error"] = f"{request['remote_path']}: {error}"
            continue
        folder.add(target_file, content)
        metadata = {"remote_path": request["remote_path"], "size_bytes": len(content)}
        return {**log_entry, **metadata, "outcome": "downloaded"}
    return {**log_entry, "outcome": "failed"}
