"""DataFrame operators: filters, statistics, rankings, joins, intervals and message decoding."""
