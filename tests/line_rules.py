"""A plain-Python statement of the line validation rules, used as a brute-force
cross-check of the Spark projection. It shares no code with the library."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

SERVICES = {"auth", "catalog", "checkout", "payments", "search"}
EVENT_TYPES = {"request_completed", "request_failed", "request_started"}
_ABSENT = object()


def _reject_constant(name):
    raise ValueError(name)


def decode(raw: str):
    """Return (status, document)."""
    try:
        doc = json.loads(raw, parse_constant=_reject_constant, parse_float=decimal.Decimal)
    except (ValueError, RecursionError):
        return "json:malformed", None
    if raw[:1] == "﻿":
        return "json:malformed", None
    if not isinstance(doc, dict):
        return "json:not_object", None
    return "object", doc


_SLASH = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})", re.ASCII)
_DATE = re.compile(r"(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2})", re.ASCII)
_TIME = re.compile(r"(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?|(\d{2})(\d{2})(?:(\d{2})(?:[.,](\d+))?)?", re.ASCII)
_ZONE = re.compile(r"Z|([+-])(\d{2})(?::?(\d{2}))?", re.ASCII)


def parse_time(text: str):
    s = text.strip()
    try:
        if "/" in s:
            m = _SLASH.fullmatch(s)
            if not m:
                return None
            d, mo, y, h, mi, sec = map(int, m.groups())
            return dt.datetime(y, mo, d, h, mi, sec)
        date_part, rest = s[:10], s[10:]
        m = _DATE.fullmatch(date_part) if "-" in date_part else _DATE.fullmatch(s[:8])
        if not m:
            return None
        if "-" not in date_part:
            rest = s[8:]
        g = [x for x in m.groups() if x is not None]
        y, mo, d = map(int, g)
        if not rest:
            return dt.datetime(y, mo, d)
        if rest[0] not in "T ":
            return None
        rest = rest[1:]
        for zone_at in range(len(rest) + 1):
            tm = _TIME.fullmatch(rest[:zone_at])
            zone = rest[zone_at:]
            if tm and (zone == "" or _ZONE.fullmatch(zone)):
                break
        else:
            return None
        parts = tm.groups()
        parts = parts[:4] if parts[0] is not None else parts[4:]
        h, mi = int(parts[0]), int(parts[1])
        sec = int(parts[2]) if parts[2] else 0
        us = int((parts[3] or "0")[:6].ljust(6, "0"))
        value = dt.datetime(y, mo, d, h, mi, sec, us)
        if zone and zone != "Z":
            zm = _ZONE.fullmatch(zone)
            oh, om = int(zm.group(2)), int(zm.group(3) or 0)
            if oh > 23 or om > 59:
                return None
            sign = -1 if zm.group(1) == "-" else 1
            value -= sign * dt.timedelta(hours=oh, minutes=om)
        return value
    except (ValueError, OverflowError):
        return None


def _strip(s: str) -> str:
    return s.strip()


_INT = re.compile(r"[+-]?[0-9]+", re.ASCII)
_I64 = (-(2**63), 2**63 - 1)


def latency(v):
    if v is _ABSENT or v is None:
        return None, None
    if isinstance(v, bool):
        return int(v), None
    if isinstance(v, int):
        return (v, None) if _I64[0] <= v <= _I64[1] else (None, "latency_ms:invalid")
    if isinstance(v, decimal.Decimal):
        if v == int(v) and _I64[0] <= int(v) <= _I64[1]:
            return int(v), None
        return None, "latency_ms:invalid"
    if isinstance(v, str):
        s = _strip(v)
        if not s:
            return None, None
        if s.endswith("ms"):
            s = s[:-2]
        s = _strip(s)
        if _INT.fullmatch(s) and _I64[0] <= int(s) <= _I64[1]:
            return int(s), None
    return None, "latency_ms:invalid"


def status(v):
    if v is _ABSENT or v is None:
        return None, None
    if isinstance(v, bool | int):
        n = int(v)
    elif isinstance(v, decimal.Decimal):
        n = int(v)
    elif isinstance(v, str) and _INT.fullmatch(_strip(v)):
        n = int(_strip(v))
    else:
        return None, "status_code:invalid"
    return (n, None) if 100 <= n <= 599 else (None, "status_code:out_of_range")


def check(raw: str, run_ts: dt.datetime, job: str):
    """(is_valid, errors, event tuple or None)."""
    status_, doc = decode(raw)
    if status_ != "object":
        return False, [status_], None

    def get(k):
        return doc.get(k, _ABSENT)

    errors, out = [], {}

    def required_string(k):
        v = get(k)
        if v is _ABSENT or v is None:
            errors.append(f"{k}:missing")
        elif not isinstance(v, str):
            errors.append(f"{k}:invalid")
        else:
            out[k] = v

    required_string("event_id")
    tv = get("timestamp")
    if tv is _ABSENT:
        tv = get("event_ts")
    if tv is _ABSENT or tv is None:
        errors.append("timestamp:missing")
    elif not isinstance(tv, str) or parse_time(tv) is None:
        errors.append("timestamp:invalid")
    else:
        out["event_ts"] = parse_time(tv)
    sv = get("service")
    if sv is _ABSENT or sv is None:
        out["service"] = None
    elif isinstance(sv, str) and sv in SERVICES:
        out["service"] = sv
    else:
        errors.append("service:invalid")
    ev = get("event_type")
    if ev is _ABSENT or ev is None:
        errors.append("event_type:missing")
    elif isinstance(ev, str) and ev in EVENT_TYPES:
        out["event_type"] = ev
    else:
        errors.append("event_type:invalid")
    lat, err = latency(get("latency_ms"))
    errors += [err] if err else []
    out["latency_ms"] = lat
    st, err = status(get("status_code"))
    errors += [err] if err else []
    out["status_code"] = st
    required_string("user_id")
    pa = get("processed_at")
    if pa is _ABSENT:
        out["processed_at"] = run_ts
    elif isinstance(pa, str) and parse_time(pa) is not None:
        out["processed_at"] = parse_time(pa)
    else:
        errors.append("processed_at:invalid")
    pb = get("processed_by")
    if pb is _ABSENT:
        out["processed_by"] = job
    elif isinstance(pb, str):
        out["processed_by"] = pb
    else:
        errors.append("processed_by:invalid")
    if errors:
        return False, errors, None
    cols = ("event_id", "event_ts", "service", "event_type", "latency_ms", "status_code", "user_id",
            "processed_at", "processed_by")
    return True, [], tuple(out[c] for c in cols)
