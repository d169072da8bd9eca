"""Jobs. Each public job takes a SparkSession and the folder that holds the
input tables, and returns its result as a DataFrame; jobs that maintain
tables write them under the session's checkpoint folder."""
