"""DataFrame operators: record reshaping, report aggregates, joins, validation and
corrections, de-duplication and connected components."""
