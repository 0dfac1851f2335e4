"""DataFrame-to-DataFrame operators: decoders, encoders, joins, sorted sets, assessments."""
