"""Reference SQL (DuckDB dialect) stating what some jobs return, over the landed tables
registered as views under their names. Used by the tests as independent oracles."""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose final result is stated by the SQL of a batch job.
SAME_RESULT = {
    "customer_birth_years_stream": "customer_birth_years",
    "customer_risk_scores_stream": "customer_risk_scores",
    "sorted_set_snapshot_stream": "sorted_set_snapshot",
    "enriched_risk_feed_restart": "enriched_risk_feed",
    "risk_feed_topic_delivery": "enriched_risk_feed",
}


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    sql = {f.name.removesuffix(".sql"): f.read_text()
           for f in resources.files(__name__).iterdir() if f.name.endswith(".sql")}
    sql.update({stream: sql[batch] for stream, batch in SAME_RESULT.items()})
    return sql
