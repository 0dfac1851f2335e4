-- Connector re-publishes collapsed: the earliest record of each (key, value).
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY partition, "offset") AS copy
  FROM change_feed WHERE value IS NOT NULL) WHERE copy = 1
