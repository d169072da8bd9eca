"""Stored vital signs from which a patient's earlier readings can be erased for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from silverline.operators.definition import read_parquet_if_there
from silverline.plans.vitals import READING_COLUMNS, READINGS_SQL, decode_readings, vitals_stream
from silverline.session import run_folder, scan_partitions, stream_path
from silverline.streaming.streams import stream_tables

READINGS = StructType([
    StructField("patient_id", StringType()), StructField("heart_rate", IntegerType()),
    StructField("blood_pressure", StringType()), StructField("glucose_level", FloatType()),
    StructField("measured_at", TimestampType()), StructField("epoch", LongType())])
REQUESTS = "patient_id string, before timestamp"


class ErasableReadings:
    """Readings fed by a stream, and the requests to erase some of them.

    ``{root}/rows/epoch=N`` holds what micro-batch N brought. ``{root}/requests`` keeps
    every request, so that late and re-sent copies of erased readings are left out
    when they arrive. An erasure writes the other rows of the micro-batches that it
    touches to ``{root}/kept``, names those in ``{root}/replacing``, and then puts the rows
    in place of the old files. If it stops on the way, the next run finishes it.
    One job at a time may write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _rows(self, part: str = "rows") -> DataFrame:
        return read_parquet_if_there(self.spark, f"{self.root}/{part}", READINGS)

    def requests(self) -> DataFrame:
        return read_parquet_if_there(self.spark, f"{self.root}/requests", REQUESTS)

    def readings(self) -> DataFrame:
        return self._rows().select(READING_COLUMNS)

    def _matching(self, rows: DataFrame, how: str) -> DataFrame:
        """Join ``rows`` with the requests that concern them; a reading without a time is erased, too."""
        wanted = self.requests().groupBy(F.col("patient_id").alias("who")).agg(F.max("before").alias("before"))
        return rows.join(wanted, (F.col("patient_id") == F.col("who")) &
                         (F.col("measured_at").isNull() | (F.col("measured_at") < F.col("before"))), how)

    def ingest(self, stream: DataFrame) -> None:
        """Store the stream's new messages, except for readings that a request concerns."""
        self._replace()
        stream_tables(decode_readings(stream), lambda batch: {f"{self.root}/rows": self._matching(batch, "left_anti")},
                      f"{self.root}/_checkpoints/rows")

    def erase(self, requests: DataFrame) -> None:
        """Erase each request's readings: those of ``patient_id`` from earlier than ``before``, or without a time.

        A request that was carried out already changes nothing.
        """
        self._replace()
        new = requests.select("patient_id", "before").exceptAll(self.requests()).distinct()
        new.coalesce(1).write.mode("append").parquet(f"{self.root}/requests")
        touched = [r.epoch for r in self._matching(self._rows(), "left_semi").select("epoch").distinct().collect()]
        if touched:
            rows = self._rows().filter(F.col("epoch").isin(touched))
            self._matching(rows, "left_anti").write.mode("overwrite").partitionBy("epoch").parquet(f"{self.root}/kept")
            self._name(touched)
            self._replace()

    def _name(self, epochs: list[int]) -> None:
        self.spark.createDataFrame([(e,) for e in epochs], "epoch long").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.root}/replacing")

    def _replace(self) -> None:
        """Put the kept rows in place of the micro-batches that are being replaced, if there are any."""
        epochs = [r.epoch for r in read_parquet_if_there(self.spark, f"{self.root}/replacing", "epoch long").collect()]
        if not epochs:
            return
        kept = self._rows("kept")
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{self.root}/rows")
        none = self.spark.createDataFrame([], StructType(READINGS.fields[:-1]))
        for epoch in set(epochs) - {r.epoch for r in kept.select("epoch").distinct().collect()}:  # nothing is left of these
            none.write.mode("overwrite").parquet(f"{self.root}/rows/epoch={epoch}")
        self._name([])
        none.write.mode("overwrite").parquet(f"{self.root}/kept")  # a later request may concern these rows


def vitals_patient_erasure(spark: SparkSession, sf_dir: str, patient_id: str = "1", before: str = "2026-03-01T00:00:00Z") -> DataFrame:
    """The stored readings after one patient's earlier ones were erased while the stream goes on."""
    table = ErasableReadings(spark, run_folder(spark, "vitals_erasure"))
    partitions = scan_partitions(spark)

    def messages() -> DataFrame:
        stream = vitals_stream(spark, stream_path(sf_dir, "vitals_messages"))
        return stream.repartition(partitions) if partitions else stream

    table.ingest(messages())
    table.erase(spark.createDataFrame([(patient_id, before)], "patient_id string, at string")
                .select("patient_id", F.col("at").cast("timestamp").alias("before")))
    table.ingest(messages())
    return table.readings()


# Check SQL (DuckDB, tables as views under their names).
PATIENT_ERASURE_SQL = f"""
SELECT * FROM ({READINGS_SQL}) r
WHERE NOT coalesce(patient_id = '1' AND coalesce(measured_at < TIMESTAMP '2026-03-01', true), false)
"""
