"""Plain-Python versions of queries that have no reference SQL, for small inputs."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

PAYLOAD_STRINGS = ["client_ip", "request_uri_host", "namespace", "datacenter", "consumer_tags"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, (list, dict)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(v)


def _whole(v):
    if v is None or isinstance(v, bool) or isinstance(v, (list, dict)):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return int(d)


def _obj(v):
    """A nested object field; a value of another type counts as missing."""
    return v if isinstance(v, dict) else None


def parse_line(value):
    """(reason, row) for one message value; reason None when it lands."""
    if value is None or value.strip() == "":
        return "malformed", None
    try:
        obj, _ = json.JSONDecoder().raw_decode(value.lstrip())
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    entity, request, response = _obj(obj.get("authenticated_entity")), _obj(obj.get("request")), _obj(obj.get("response"))
    consumer, latencies = _obj(obj.get("consumer")), _obj(obj.get("latencies"))
    headers = _obj(request.get("headers")) if request else None
    started = _whole(obj.get("started_at"))
    if started is None:
        return "missing_started_at", None
    if latencies is None:
        return "missing_latencies", None
    if response is None:
        return "missing_response", None
    latency = _whole(latencies.get("request"))
    latency = 0 if latency is None else latency
    status = _whole(response.get("status"))
    row = {k: _text(obj.get(k)) for k in PAYLOAD_STRINGS}
    row.update(
        started_at=started, latency_ms=latency, http_status=0 if status is None else status,
        entity_id=_text(entity.get("id")) if entity else None,
        header_host=_text(headers.get("host")) if headers else None,
        auth_jti=_text(headers.get("x-auth-jti")) if headers else None,
        auth_sub=_text(headers.get("x-auth-sub")) if headers else None,
        consumer_username=_text(consumer.get("username")) if consumer else None,
        event_ms=started + latency)
    return None, row
