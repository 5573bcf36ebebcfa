"""Parallel HTTP fetching of weather-history requests on the executors.

Requests are a DataFrame; ``repartition(concurrency)`` bounds how many tasks
call the API at once, and each task sends its requests one after another
with a timeout.  The transport is a plain callable so it can be swapped (a
stub in tests, a session with retries in production).  The API key is
passed in only when sending and is removed from every stored error and body.
"""

from __future__ import annotations

import re
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from hourwise.session import ship_callable_by_value, ship_code_by_value

# Transport: (url, params, timeout_seconds) -> (http_status or None, body or None, error or None).
Transport = Callable[[str, dict, float], tuple]

REPLY_DDL = (
    "location_id bigint, slice_start bigint, slice_end bigint, attempt int, "
    "fetched_at timestamp, http_status int, error string, body string"
)

_APPID = re.compile(r"(appid=)[^&\s)'\"]*")


def redact(text: str | None, key: str | None = None) -> str | None:
    """Remove the API key from a text: every appid value and any literal copy of the key."""
    if text is None:
        return None
    out = _APPID.sub(r"\1***", text)
    if key:
        out = out.replace(key, "***")
    return out


def urllib_transport(url: str, params: dict, timeout: float) -> tuple:
    """Default transport: one GET with the standard library, JSON text returned as is."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", "replace") if exc.fp else None
        return exc.code, body, f"HTTPError: {exc.code} {exc.reason} for url: {full}"
    except Exception as exc:  # transport failures become error rows, never task failures
        return None, None, f"{type(exc).__name__}: {exc} (url: {full})"


def fetch_replies(
    requests: DataFrame,
    url: str,
    api_key: str,
    *,
    transport: Transport = urllib_transport,
    concurrency: int = 8,
    timeout: float = 30.0,
    attempt: int = 1,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Send every request and return one reply row per request.

    ``requests`` has location_id, lat, lon, type, start, end.  The reply
    rows carry the slice bounds, the attempt number, the fetch time, the
    HTTP status (null for a transport failure), the error text and the body,
    both without the API key.  ``extra`` names further columns of ``requests``
    that the transport is given with the parameters.  Stage the result (write it) before using it more
    than once: every action on it would call the API again.
    """
    if concurrency < 1:
        raise ValueError("concurrency must be at least 1")
    ship_code_by_value()
    ship_callable_by_value(transport)

    def send(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                params = {"lat": r.lat, "lon": r.lon, "type": r.type, "start": int(r.start), "end": int(r.end), "appid": api_key}
                params.update((c, getattr(r, c)) for c in extra)
                status, body, error = transport(url, params, timeout)
                rows.append(
                    (int(r.location_id), int(r.start), int(r.end), attempt, pd.Timestamp.now(tz="UTC"),
                     None if status is None else int(status), redact(error, api_key), redact(body, api_key))
                )
            yield pd.DataFrame(
                rows,
                columns=["location_id", "slice_start", "slice_end", "attempt", "fetched_at", "http_status", "error", "body"],
            ).astype({"http_status": "Int32"})

    return requests.repartition(concurrency).mapInPandas(send, REPLY_DDL)
