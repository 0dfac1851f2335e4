"""Topic sources and sinks over a Kafka broker or the offline file transport."""

from streamenrich.sources.ledger import read_published
from streamenrich.sources.topics import offsets_at, publish, read_table, read_topic, write_topic

__all__ = ["offsets_at", "publish", "read_published", "read_table", "read_topic", "write_topic"]
