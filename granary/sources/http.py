"""Make HTTP requests from Spark tasks, with retries."""

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSES_PER_BATCH = 100

# Status codes that trigger a retry. Requests that get no response are also retried.
RETRIED_STATUSES = (HTTPStatus.TOO_MANY_REQUESTS.value, *range(500, 600))

# Takes a row describing a page and returns the HTTP status and body. Raises OSError if there is no response.
PageFetcher = Callable[[Mapping[str, Any]], tuple[int, str | None]]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per page and the initial backoff delay, which doubles with each retry.

    After a rate-limited response (HTTP 429), the delay is multiplied by ``throttled_factor``.
    """

    attempts: int = 3
    pause_seconds: float = 1.0
    throttled_factor: float = 5.0

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A page needs at least one attempt")

    def pause_after(self, attempt: int, status_code: int | None) -> float:
        """Return the backoff delay in seconds after a failed attempt. ``attempt`` is 1-based."""
        factor = (
            self.throttled_factor if status_code == HTTPStatus.TOO_MANY_REQUESTS else 1
        )
        return self.pause_seconds * factor * 2 ** (attempt - 1)


@dataclass(frozen=True)
class HttpPageFetcher:
    """Fetch pages from a URL template such as ``https://api.example/users?shop={request_id}&page={page_no}``.

    For offset-based pagination, the template can use ``{offset}`` and ``{limit}`` instead.
    """

    url_template: str
    page_size: int
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, page: Mapping[str, Any]) -> tuple[int, str | None]:
        params = {
            "offset": (page["page_no"] - 1) * self.page_size,
            "limit": self.page_size,
            **page,
        }
        encoded_params = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in params.items()
        }
        request = urllib.request.Request(
            self.url_template.format(**encoded_params), headers=dict(self.headers)
        )
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
            return response.status or HTTPStatus.OK.value, body


def fetch_with_retries(
    page: Mapping[str, Any], fetch: PageFetcher, retries: RetryPolicy
) -> dict[str, Any]:
    """Fetch a page, returning the number of ``attempts`` and the last ``status_code`` and ``body``, or ``error``."""
    for attempt in range(1, retries.attempts + 1):
        try:
            (status_code, body), error = fetch(page), None
        except (OSError, HTTPException) as exc:
            status_code, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if attempt == retries.attempts or status_code not in (None, *RETRIED_STATUSES):
            break
        time.sleep(retries.pause_after(attempt, status_code))
    return {
        "attempts": attempt,
        "status_code": status_code,
        "body": body,
        "error": error,
    }


def fetch_batches(
    batches: Iterable[pa.RecordBatch],
    fetch: PageFetcher,
    retries: RetryPolicy,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Fetch the page described by each row and yield the responses in small batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, RESPONSES_PER_BATCH):
            pages = batch.slice(start, RESPONSES_PER_BATCH).to_pylist()
            responses = [
                {**page, **fetch_with_retries(page, fetch, retries)} for page in pages
            ]
            yield pa.RecordBatch.from_pylist(responses, schema)
