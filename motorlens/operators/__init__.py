"""Generic DataFrame operators: filters, joins, aggregates, rankings, quantiles, statistics."""
