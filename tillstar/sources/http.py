"""An HTTP client with retries, for use on executors."""

import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any

from pyspark import cloudpickle

# Status code and body; both are None if the service didn't respond.
HttpResponse = tuple[int | None, bytes | None]

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def send_request(url: str, headers: Mapping[str, str], timeout: float) -> HttpResponse:
    """Send one GET request. Failures are returned as responses, to be counted and retried."""
    request = urllib.request.Request(url, headers=dict(headers))
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status or 200, response.read()
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def whole_body(answer: HttpResponse) -> bytes | None:
    """Return the response body if the status is 200, otherwise None."""
    status, body = answer
    return body if status == 200 else None


def json_object(answer: HttpResponse) -> dict | None:
    """Return the JSON object from a successful, well-formed response, otherwise None."""
    try:
        payload = json.loads(whole_body(answer) or b"null")
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


@dataclass(frozen=True)
class HttpClient:
    """An HTTP client with configurable headers, timeout and retries. Durations are in seconds."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 30.0
    max_attempts: int = 5
    first_pause: float = 0.5
    send: Callable[[str, Mapping[str, str], float], HttpResponse] = send_request

    def attempts(
        self, url: str, parse: Callable[[HttpResponse], Any] = json_object
    ) -> Iterator[HttpResponse]:
        """Yield each response up to the first one that parses, with exponential backoff."""
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            response = self.send(url, self.headers, self.timeout)
            yield response
            if parse(response) is not None:
                return

    def fetch(
        self, url: str, parse: Callable[[HttpResponse], Any] = json_object
    ) -> Any:
        """Return the parsed response from a URL; raise ``ConnectionError`` if all attempts fail."""
        *_, last_response = self.attempts(url, parse)
        payload = parse(last_response)
        if payload is None:
            raise ConnectionError(
                f"No usable answer from {url}; the last status was {last_response[0]}."
            )
        return payload
