"""silverline: bronze / silver / gold data pipelines on Spark.

Composable DataFrame operators for ingesting landed files, API replies and
message logs, cleaning and enriching them, keyed upserts with change history,
data-quality reports, grouped reports, and clustering. Jobs live in
``silverline.plans``; each takes a SparkSession and the folder that holds the
input tables.
"""

__version__ = "0.1.0"
