"""DataFrame operators: cleaning, joins, grouped reports, ordering, keyed changes,
data quality and machine learning."""
