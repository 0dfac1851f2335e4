"""Jobs over landed tables: each takes (spark, data_dir) and returns the result DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet`` (change_feed, risk_events,
step_taps). The jobs only declare plans; nothing runs until the caller acts on the result.
"""
