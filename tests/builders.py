"""Small topic records and taps built inside tests (all values are made up for the tests)."""

from __future__ import annotations

import base64
import datetime as dt
import json

from streamenrich.schemas import STEP_TAP, TOPIC_RECORD

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def profile(name: str, email: str | None, phone: str = "8015551212",
            birth_day: str | None = "1950-01-02", score_text: str | None = None, **extra) -> str:
    fields = {"customerName": name}
    if email is not None:
        fields["email"] = email
    fields["phone"] = phone
    if birth_day is not None:
        fields["birthDay"] = birth_day
    fields.update(extra)
    if score_text is not None:
        fields["score"] = score_text
    return json.dumps(fields, separators=(",", ":"))


def envelope(members: list[str], set_key: str = "Customer", score=0.0,
             spelling: str = "zSetEntries", raw_elements: bool = False) -> str:
    entries = [{"element": m if raw_elements else b64(m), "score": score} for m in members]
    body = {"key": b64(set_key), "existType": "NONE", "ch": False, "incr": False,
            spelling: entries}
    return json.dumps(body, separators=(",", ":"))


def record(value, offset: int, minutes: float = 0.0, key: bytes | None = b"Customer",
           partition: int = 0, topic: str = "redis-server"):
    if isinstance(value, str):
        value = value.encode("utf-8")
    return (key, value, topic, partition, offset, T0 + dt.timedelta(minutes=minutes), 0)


def records_df(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORD)


def risk(customer, score, when="2026-03-02T10:00:00.123Z", raw: str | None = None) -> str:
    if raw is not None:
        return raw
    body = {"customer": customer, "score": score, "riskDate": when}
    return json.dumps(body, separators=(",", ":"))


def taps_df(spark, rows):
    """rows: (tap_id, test_id, customer, step_minutes, delay_minutes)."""
    built = [(tap, test, cust, T0 + dt.timedelta(minutes=m),
              T0 + dt.timedelta(minutes=m + d)) for tap, test, cust, m, d in rows]
    return spark.createDataFrame(built, STEP_TAP)
