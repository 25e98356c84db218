"""Per-recording profile of valve readings that arrive as a stream.

Readings are deduplicated on ``reading_id`` across micro-batches (the state
store keeps every id seen, so a repeated delivery in a later batch counts
once), then aggregated per recording. There is no watermark: late readings
are still counted. Each micro-batch's changed rows (update mode) are written
to ``<out>/updates/batch_id=<n>`` by overwriting that folder, so a replayed
batch rewrites the same files; the current profile is the row of each
recording with the greatest batch id. Progress lives in the checkpoint
folder, so a stopped query resumes without loss or double counting.

The id state grows with the distinct readings, so it is kept by RocksDB: on
executor disk, spread over ``spark.sql.shuffle.partitions`` partitions, with a
fixed share of memory. Another state store that the session names is used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomark.functions.numbers import nan_to_null
from anomark.session import settings
from anomark.sources.tables import VALVE_DOUBLES, source_file_col

STATE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                 f"{STATE}.rocksdb.boundedMemoryUsage": "true", f"{STATE}.rocksdb.trackTotalNumberOfRows": "false"}


def recording_profile(readings: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregate: readings, time range, rows with a missing
    feature and anomalous rows per recording, each reading_id counted once."""
    distinct = readings.dropDuplicates(["reading_id"])
    missing = F.lit(False)
    for c in VALVE_DOUBLES:
        missing = missing | nan_to_null(F.col(c)).isNull()
    return distinct.groupBy(source_file_col().alias("source_file")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count_if(missing).alias("null_features"),
        F.count_if(F.col("anomaly") == 1).alias("anomaly_readings"))


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
    return write


def run_recording_profile(spark: SparkSession, source_dir: str, schema, out_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Process every file now present in ``source_dir`` and stop (availableNow)."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    with settings(spark, STATE_ON_DISK):
        q = (recording_profile(stream).writeStream.outputMode("update")
             .foreachBatch(_write_updates(out_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
        q.awaitTermination()


def current_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest state of every recording from the written updates."""
    u = spark.read.parquet(f"{out_dir}/updates")
    cols = ["readings", "first_recorded_at", "last_recorded_at", "null_features", "anomaly_readings"]
    latest = u.groupBy("source_file").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select("source_file", *[F.col(f"_r.{c}").alias(c) for c in cols])
