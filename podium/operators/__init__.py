"""DataFrame transforms: cleaning, joins, grouped statistics, ranking and graph labelling."""
