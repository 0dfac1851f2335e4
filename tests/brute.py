"""Plain-Python versions of the decoders and aggregations, row by row, used as test oracles.

They follow the stated semantics directly (json, base64 and bytes decoding of the standard
library) and share no code with the Spark implementation.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq


class Number(str):
    """A JSON number kept as its written text."""


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def lenient_text(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", "replace")


def strict_text(b: bytes | None) -> str | None:
    if b is None:
        return None
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def json_object(text: str | None) -> dict | None:
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_float=Number, parse_int=Number)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def number_text(t: str) -> str:
    if "." in t and "e" not in t.lower():
        return re.sub(r"(\.[0-9])([0-9]*?)0+$", r"\1\2", t)
    return t


def field_text(v):
    if v is None:
        return None
    if isinstance(v, Number):
        return number_text(str(v))
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def b64_text(s) -> str | None:
    if not isinstance(s, str):
        return None
    try:
        raw = base64.b64decode(s, validate=True)
    except (binascii.Error, ValueError):
        return None
    return strict_text(raw)


def entries(env: dict | None) -> list | None:
    if env is None:
        return None
    e = env.get("zSetEntries")
    return e if isinstance(e, list) else None


def first_payload(value: bytes | None) -> str | None:
    es = entries(json_object(lenient_text(value)))
    if not es or not isinstance(es[0], dict):
        return None
    return b64_text(field_text(es[0].get("element")))


def profile_fields(value: bytes | None) -> tuple:
    p = json_object(first_payload(value)) or {}
    return tuple(field_text(p.get(k)) for k in ("customerName", "email", "phone", "birthDay"))


def birth_years(changes: list[dict]) -> Counter:
    out = Counter()
    for r in changes:
        _, email, _, day = profile_fields(r["value"])
        if email is not None and day is not None:
            out[(email, day.split("-", 1)[0])] += 1
    return out


def risk_fields(value: bytes | None) -> tuple:
    e = json_object(strict_text(value)) or {}
    return tuple(field_text(e.get(k)) for k in ("customer", "score", "riskDate"))


def risk_scores(events: list[dict]) -> Counter:
    return Counter(risk_fields(r["value"])[:2] for r in events)


def enrich(events: list[dict], changes: list[dict]) -> Counter:
    years = birth_years(changes)
    by_email = defaultdict(list)
    for (email, year), n in years.items():
        by_email[email].append((year, n))
    out = Counter()
    for (customer, score), m in risk_scores(events).items():
        for year, n in by_email.get(customer, []):
            out[(customer, score, customer, year)] += m * n
    return out


def decoded_entries(changes: list[dict]) -> Counter:
    out = Counter()
    for r in changes:
        env = json_object(lenient_text(r["value"]))
        es = entries(env)
        if not es:
            continue
        set_key = b64_text(field_text(env.get("key")))
        for pos, e in enumerate(es):
            e = e if isinstance(e, dict) else {}
            score = e.get("score")
            try:
                score = float(score) if score is not None and not isinstance(score, bool) else None
            except ValueError:
                score = None
            out[(r["partition"], r["offset"], set_key, pos,
                 b64_text(field_text(e.get("element"))), score)] += 1
    return out


def distinct_taps(taps: list[dict]) -> list[dict]:
    return list({t["tap_id"]: t for t in taps}.values())


def tests_of(taps: list[dict]) -> dict[int, list[dict]]:
    by_test = defaultdict(list)
    for t in distinct_taps(taps):
        by_test[t["test_id"]].append(t)
    for ts in by_test.values():
        ts.sort(key=lambda t: (t["step_time"], t["tap_id"]))
    return by_test


def test_customer(ts: list[dict]):
    return next((t["customer"] for t in ts if t["customer"] is not None), None)


def completed(taps: list[dict], n: int = 30) -> dict[int, tuple]:
    out = {}
    for test, ts in tests_of(taps).items():
        if len(ts) >= n:
            start, finish = ts[0]["step_time"], ts[n - 1]["step_time"]
            ms = (finish - start) // __import__("datetime").timedelta(milliseconds=1)
            out[test] = (test_customer(ts), start, finish, ms)
    return out


def envelope_fields(value: bytes | None) -> tuple:
    env = json_object(lenient_text(value)) or {}
    names = ("key", "value", "expiredType", "expiredValue", "existType", "ch")
    texts = tuple(field_text(env.get(n)) for n in names)
    incr = env.get("incr") if isinstance(env.get("incr"), bool) else None
    es = env.get("zSetEntries")
    if not isinstance(es, list):
        entries_out = None
    else:
        entries_out = tuple((field_text(e.get("element")), field_text(e.get("score")))
                            if isinstance(e, dict) else None for e in es)
    return (*texts, incr, entries_out)
