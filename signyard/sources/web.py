"""HTTP service clients. Retries and concurrency are handled by ``operators.calls``."""

import urllib.error
import urllib.request
from collections.abc import Mapping

from signyard.operators.calls import Reply, Request, Service


def create_profile_client(
    url: str, headers: Mapping[str, str] | None = None, timeout_seconds: float = 900
) -> Service:
    """Create a profile service client that POSTs each batch as JSON."""
    request_headers = {"Content-Type": "application/json", **(headers or {})}

    def post(request: Request, _attempt: int) -> Reply:
        http_request = urllib.request.Request(
            url, request["payload"].encode(), request_headers
        )
        return _fetch(http_request, timeout_seconds)

    return Service(post)


def create_geocoder_client(url_template: str, timeout_seconds: float = 10) -> Service:
    """Create a reverse geocoding client from a URL with ``{lat}`` and ``{lon}`` placeholders."""

    def get(request: Request, _attempt: int) -> Reply:
        url = url_template.format(
            lat=f"{request['lat']:.8f}", lon=f"{request['lon']:.8f}"
        )
        return _fetch(urllib.request.Request(url), timeout_seconds)

    return Service(get)


def _fetch(http_request: urllib.request.Request, timeout_seconds: float) -> Reply:
    try:
        response = urllib.request.urlopen(http_request, timeout=timeout_seconds)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return Reply(response.status, response.read().decode(errors="replace"))
