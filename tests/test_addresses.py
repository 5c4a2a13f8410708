"""The address cache geocodes each point once, and HTTP clients return the status and body."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError

from signyard.operators.calls import CallPolicy, Reply, Service
from signyard.plans.addresses.cache import AddressCache
from signyard.sources import web
from tests.support import SERIAL_POLICY, CallLog, make_crashing_service, make_df, values


def test_points_are_resolved_once_and_failures_are_cached(spark, tmp_path):
    def geocode(request, attempt):
        if request["lat"] == 4:
            raise ConnectionError("down")
        body = json.dumps(
            {"status": "OK", "results": [{"formatted_address": "1 High St"}]}
        )
        statuses = {1: [200], 2: [503, 500, 200], 3: [502] * 9, 5: [404, 200]}[
            request["lat"]
        ]
        return Reply(statuses[attempt - 1], body)

    log = CallLog(tmp_path / "calls")
    geocoder = log.watching(Service(geocode), "lat")
    points = [{"lat": lat, "lon": 7} for lat in [1, 1, 1, 2, 3, 4, 5, None]]
    sites = make_df(spark, "lat double, lon double", points)
    expected_calls = {1: 1, 2: 3, 3: 4, 4: 1, 5: 1}
    addresses = {lat: "1 High St" if lat < 3 else None for lat in expected_calls}

    for origin in ("resolved", "cached"):
        cache = AddressCache(spark, tmp_path / "cache")
        result = cache.refresh(sites, geocoder, CallPolicy(delay_seconds=0))
        assert values(result, "lat", "origin", "calls", "formatted") == {
            lat: (origin, expected_calls[lat] * (origin == "resolved"), addresses[lat])
            for lat in expected_calls
        }
        assert Counter(lat for [lat] in log.calls()) == expected_calls


def test_interrupted_refresh_retries_only_in_flight_lookup(spark, tmp_path):
    log = CallLog(tmp_path / "calls")
    cache = AddressCache(spark, tmp_path / "cache")
    sites = make_df(
        spark, "lat double, lon double", ({"lat": lat, "lon": 7} for lat in range(40))
    )
    geocoder = Service(lambda *_: Reply(404, None))
    with pytest.raises(Py4JJavaError):
        cache.refresh(
            sites,
            log.watching(make_crashing_service(geocoder, lat=17), "lat"),
            SERIAL_POLICY,
        )
    assert 1 < len({lat for [lat] in log.calls()}) < 40
    assert (
        cache.refresh(sites, log.watching(geocoder, "lat"), SERIAL_POLICY).count() == 40
    )
    assert log.repeated() == [[17]]


def test_http_clients_return_status_and_body(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (request.get_method(), request.full_url, request.data, timeout)
        )
        if request.data:
            raise urllib.error.HTTPError(
                request.full_url, 503, "busy", {}, io.BytesIO(b"later")
            )
        return urllib.response.addinfourl(
            io.BytesIO("é".encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    geocoder = web.create_geocoder_client("https://geo.example/?at={lat},{lon}")
    assert geocoder.call({"lat": 1.5, "lon": -0.00002}, 1) == (200, "é")
    assert web.create_profile_client("https://p.example/").call(
        {"payload": "{}"}, 1
    ) == (503, "later")
    assert sent_requests == [
        ("GET", "https://geo.example/?at=1.50000000,-0.00002000", None, 10),
        ("POST", "https://p.example/", b"{}", 900),
    ]
