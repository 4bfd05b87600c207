"""Waves in which the records of each source are delivered, kept up to date while they arrive.

A wave ends when nothing has come for some days. A late record may stretch a wave, or join two, however late it
turns up, so nothing is ever final and no window of the stream could be closed. The stream
therefore only stores when which person's record came, and the waves of the sources that a batch touches are
worked out anew from that. A batch that runs again after a stop replaces what it stored before.

Within a source, days are put in order, never records: no day can hold the end of a wave and the
beginning of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eduweave.session import checkpoint_root

QUIET_DAYS = 7
ARRIVALS_DIR, WAVES_DIR = "arrivals", "waves"
ARRIVAL_SCHEMA = "person_key long, received_at timestamp, source_file string, batch_id long"
WAVE_SCHEMA = "first_at timestamp, last_at timestamp, n_rows long, n_persons long, source_file string"


def delivery_waves(arrivals: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """The waves of each source among ``arrivals`` (source_file, person_key, received_at).

    Between two records of a wave that follow each other lie at most ``quiet_days`` days, which must be one or more.
    ``n_rows`` counts records, repeats included, and ``n_persons`` different persons. Records without a time are left out.
    """
    dated = arrivals.filter("received_at IS NOT NULL").withColumn(
        "day", F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)))
    days = dated.groupBy("source_file", "day").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"), F.count("*").alias("n_rows"))
    order = Window.partitionBy("source_file").orderBy("day")
    joins = F.col("first_at") <= F.lag("last_at").over(order) + F.make_dt_interval(days=F.lit(quiet_days))
    days = days.withColumn("begins", (~F.coalesce(joins, F.lit(False))).cast("int"))
    days = days.withColumn("wave", F.sum("begins").over(order))
    waves = days.groupBy("source_file", "wave").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n_rows").alias("n_rows"))
    persons = dated.join(days.select("source_file", "day", "wave"), ["source_file", "day"]).select(
        "source_file", "wave", "person_key").distinct()
    persons = persons.groupBy("source_file", "wave").agg(F.count("person_key").alias("n_persons"))
    return waves.join(persons, ["source_file", "wave"]).select("source_file", "first_at", "last_at", "n_rows", "n_persons")


def start_wave_monitor(coded: DataFrame, text: DataFrame, out_dir: str, checkpoint_dir: str,
                       quiet_days: int = QUIET_DAYS, available_now: bool = True) -> StreamingQuery:
    """Start to watch two streams of person records and keep the waves of their sources in ``out_dir``.

    Started again with the same folders, it goes on where it stopped. With
    ``available_now`` it works through what has arrived and ends.
    """
    spark = coded.sparkSession
    checkpoint_root(spark)
    arrivals, waves = f"{out_dir}/{ARRIVALS_DIR}", f"{out_dir}/{WAVES_DIR}"
    stream = coded.select(F.col("person_uid").cast("long").alias("person_key"), "received_at", "source_file").unionByName(
        text.select(F.col("resp_id").cast("long").alias("person_key"), "received_at", "source_file"))

    def update(batch: DataFrame, batch_id: int) -> None:
        def replace(df: DataFrame, path: str, *partitions: str) -> None:
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)

        session = batch.sparkSession
        replace(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), arrivals, "source_file", "batch_id")
        stored = session.read.schema(ARRIVAL_SCHEMA).parquet(arrivals)
        touched = stored.filter(F.col("batch_id") == batch_id).select("source_file").distinct()
        # One row per source: broadcast, so that no source's records are sent to one task.
        touched = stored.join(F.broadcast(touched), "source_file", "left_semi")
        replace(delivery_waves(touched, quiet_days), waves, "source_file")

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_waves(spark: SparkSession, out_dir: str) -> DataFrame:
    """The waves as of the last batch."""
    return spark.read.schema(WAVE_SCHEMA).parquet(f"{out_dir}/{WAVES_DIR}").select(
        "source_file", "first_at", "last_at", "n_rows", "n_persons")
