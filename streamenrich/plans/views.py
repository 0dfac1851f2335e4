"""Named session views over the decoded topics, for asking questions in SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamenrich.operators import decode

PROFILES_VIEW = "CustomerRecords"
RISK_VIEW = "CustomerRisk"
ENVELOPES_VIEW = "RedisSortedSet"


def register_views(changes: DataFrame, events: DataFrame) -> None:
    """Register the parsed envelopes, decoded profiles and risk events as temp views.

    Works for batch and streaming inputs alike; identifiers in SQL over them are resolved
    case-insensitively, as Spark does by default.
    """
    decode.parse_envelopes(changes).createOrReplaceTempView(ENVELOPES_VIEW)
    decode.decode_profiles(changes).createOrReplaceTempView(PROFILES_VIEW)
    decode.parse_risk_events(events).createOrReplaceTempView(RISK_VIEW)
