"""Fetching one detail document per asset of a market batch, paced to a rate limit.

The ids are spread over ``concurrency`` tasks with ``mapInPandas``; each task
calls ``fetch`` for its ids one after another and waits ``concurrency /
requests_per_second`` seconds between calls, so all tasks together stay at or
below the provider's rate. ``fetch`` is any picklable callable taking an id
and returning ``(http_status, body_text_or_None)``; ``http_fetcher`` builds one
for a JSON endpoint. A request that fails (throttled, server error, timeout or
lost connection, which have the status null) is made again up to ``attempts``
times, always at the same pace; one asset that no attempt gets never ends the
job. Spark may rerun a task, so the caller should land the returned documents
as they are (copies are tolerated downstream) before validating them.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

FETCHED_SCHEMA = ("requested_id string, fetched_at timestamp, http_status int, body string, "
                  "attempts int")
#: Statuses that another attempt cannot change.
FINAL = (200, 400, 401, 403, 404, 410)

Fetch = Callable[[str], tuple["int | None", "str | None"]]


def http_fetcher(url_template: str, headers: dict[str, str] | None = None,
                 timeout: float = 30.0) -> Fetch:
    """A fetch function for ``url_template`` with ``{id}`` replaced by the quoted id."""
    def fetch(asset_id: str) -> tuple[int | None, str | None]:
        url = url_template.format(id=urllib.parse.quote(asset_id, safe=""))
        request = urllib.request.Request(url, headers=headers or {})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException, UnicodeDecodeError):
            return None, None  # timed out, refused, cut off or not text
    return fetch


def fetch_detail_documents(batch_ids: DataFrame, fetch: Fetch, requests_per_second: float,
                           concurrency: int = 1, id_column: str = "id", attempts: int = 5) -> DataFrame:
    """One row per distinct id of ``batch_ids``: its document or the status of the last attempt."""
    interval = concurrency / requests_per_second

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        due = time.monotonic()
        for frame in frames:
            rows = []
            for asset_id in frame[id_column]:
                for attempt in range(1, attempts + 1):
                    time.sleep(max(0.0, due - time.monotonic()))
                    due = time.monotonic() + interval
                    status, body = fetch(asset_id)
                    if status in FINAL:
                        break
                rows.append((asset_id, dt.datetime.now(dt.timezone.utc), status, body, attempt))
            found = pd.DataFrame(rows, columns=["requested_id", "fetched_at", "http_status", "body", "attempts"])
            yield found.astype({"http_status": "Int32"})

    ids = batch_ids.select(id_column).where(batch_ids[id_column].isNotNull()).distinct()
    return ids.repartition(concurrency, id_column).mapInPandas(run, FETCHED_SCHEMA)
