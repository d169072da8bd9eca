"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes (spark, docs, folder of input tables) and returns a DataFrame.
All but the last return documents with their columns unchanged, so that stages
can be left out or repeated. :func:`run` writes every stage's result to the shared
checkpoint folder and reads it back, so a stage is never computed twice and a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.arrow_text import free_name
from silverline.llm.contamination import leaked_items
from silverline.llm.line_dedup import without_repeated_lines
from silverline.llm.line_labels import fit_field, only_content
from silverline.llm.simhash import near_duplicates
from silverline.llm.word_codec import VOCABULARY, build_lexicon, encoded, vocabulary_path
from silverline.session import run_folder, table_path


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or mostly boilerplate lines."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return only_content(docs, fit_field(docs, labels))


def with_own_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents of which no two different ones share a doc_id; the given ids are in the column that is named second.

    Rows without an id, and rows that repeat one, get a digest below zero in its place.
    """
    given = free_name(docs, "given_id")
    docs = docs.withColumn(given, F.col("doc_id"))
    odd = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.col("doc_id").alias("odd_id"), F.lit(True).alias("odd"))
    if odd.isEmpty():
        return docs, given
    digest = F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-2**63))
    marked = docs.join(odd, F.col("doc_id").eqNullSafe(F.col("odd_id")), "left")
    return marked.withColumn("doc_id", F.when(F.col("odd"), digest).otherwise(F.col("doc_id"))).select(docs.columns), given


def with_given_ids(docs: DataFrame, given: str) -> DataFrame:
    return docs.withColumn("doc_id", F.col(given)).drop(given)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that an earlier line repeats, exactly or nearly; documents with nothing left go."""
    own, given = with_own_ids(docs)
    return with_given_ids(without_repeated_lines(own).filter("trim(text) <> ''"), given)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates, and one row of it."""
    own, given = with_own_ids(docs)
    later = near_duplicates(own).filter("doc_id <> component_id").select("doc_id").distinct()
    first = own.join(later, "doc_id", "left_anti").select(own.columns)
    return with_given_ids(first.dropDuplicates(["doc_id"]), given)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    own, given = with_own_ids(docs)
    leaked = leaked_items(own, benchmark).select("doc_id").distinct()
    return with_given_ids(own.join(leaked, "doc_id", "left_anti").select(own.columns), given)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, token_ids."""
    vocabulary = vocabulary_path(VOCABULARY)
    found = encoded(docs.select("doc_id", "text"), vocabulary, build_lexicon(docs, vocabulary))
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_content),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
