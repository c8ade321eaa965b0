"""Executor-side HTTP client for API fetches: sends a request, retries it and parses the response."""

import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark import cloudpickle

from daybook.sources.json_arrays import (
    BYTES_PER_READ,
    Element,
    MalformedArray,
    iter_array_elements,
    chunk_elements,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_RESPONSE = 0

Transport = Callable[[str, Mapping[str, str], float], Iterable[bytes]]


class RequestFailed(Exception):
    """A request failed with an HTTP error `status`, or with `NO_RESPONSE` if it timed out or was interrupted."""

    def __init__(self, status: int, message: str):
        super().__init__(message)
        self.status = status


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Iterator[bytes]:
    """Stream the response body of a GET request. Headers are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            while chunk := response.read(BYTES_PER_READ):
                yield chunk
    except HTTPError as error:
        raise RequestFailed(error.code, str(error)) from error
    except (OSError, HTTPException) as error:
        raise RequestFailed(NO_RESPONSE, repr(error)) from error


def iter_response_objects(body: Iterable[bytes]) -> Iterator[Element]:
    """Yield each JSON object as it arrives. Raise `RequestFailed` if the body is not an array of objects."""
    try:
        for element in iter_array_elements(body):
            if not element.text.startswith("{"):
                raise MalformedArray("an element is no object")
            yield element
    except MalformedArray as error:
        raise RequestFailed(
            NO_RESPONSE,
            f"the response is not a complete JSON array of objects: {error}",
        ) from error


@dataclass(frozen=True)
class ApiClient:
    """API client with retries. `attempts` includes the first request; `timeout` and `pause` are in seconds."""

    base_url: str
    token: str | None = field(default=None, repr=False)
    timeout: float = 30
    attempts: int = 3
    pause: float = 2
    parallel_requests: int = 8
    transport: Transport = http_get

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("attempts must be at least 1")

    def get(self, url: str) -> Iterator[dict]:
        """Yield the response in chunks, followed by the final outcome, each tagged with its attempt number.

        Every failure is retried. A failed attempt may already have yielded chunks, so the caller
        must keep only those whose attempt number matches the outcome's.
        """
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.pause)
            metadata = {"url": url, "attempt": attempt}
            try:
                yield from (metadata | chunk for chunk in self._parts(url))
            except RequestFailed as error:
                outcome = metadata | {
                    "fetched": False,
                    "last_error": error.status,
                    "message": str(error),
                }
            else:
                outcome = metadata | {"fetched": True}
                break
        yield outcome

    def _parts(self, url: str) -> Iterator[dict]:
        auth_headers = {"Authorization": f"Bearer {self.token}"} if self.token else {}
        records = iter_response_objects(
            self.transport(
                url, {"Accept": "application/json"} | auth_headers, self.timeout
            )
        )
        offset = 0
        for chunk in chunk_elements(records):
            yield {"offset": offset, "records": chunk}
            offset += len(chunk)
