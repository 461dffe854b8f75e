"""A sender for endpoints that accept JSON over HTTP."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request as HttpRequest
from urllib.request import urlopen

from tidewharf.operators.dispatch import Request, Response


@dataclass
class HttpSender:
    """Sends each request body to its URL, using the request key as the idempotency key.

    `sign_in` returns the auth headers. It is called on the executors, once per task and again
    after a 401, so secrets never pass through Spark and expired tokens are refreshed.
    """

    sign_in: Callable[[], Mapping[str, str]] = dict
    method: str = "PUT"
    timeout: float = 60
    _credentials: Mapping[str, str] | None = field(default=None, init=False, repr=False)

    def __call__(self, request: Request) -> Response:
        if self._credentials is None:
            self._credentials = self.sign_in()
        headers = {"Content-Type": "application/json", "Idempotency-Key": request.key}
        http_request = HttpRequest(
            request.url,
            request.body.encode(),
            {**headers, **self._credentials},
            method=self.method,
        )
        try:
            http_response = urlopen(http_request, timeout=self.timeout)
        except HTTPError as error:
            http_response = error
        with http_response:
            response = Response(
                http_response.status, http_response.read().decode(errors="replace")
            )
        if response.status == HTTPStatus.UNAUTHORIZED:
            self._credentials = None
        return response
