"""Streaming ingest of person records into the canonical person table.

Person files of both layouts are read as they land. Each micro-batch is
harmonized inside the stream (stream-static joins to the broadcast catalog and
to the static household quintiles) and written to the canonical table,
partitioned by ``survey_id`` and batch, with dynamic partition overwrite: a
replayed batch rewrites exactly its own partitions, so restarts neither lose
nor duplicate rows. Late records simply land in a later batch of their survey.

Sex coding depends on a whole survey (0/1 throughout means 1/2), which a
stream only learns over time. The table therefore keeps the source code in
``_sex_code`` and a versioned state of each survey's coding. When new records
show that a survey is not coded 0/1 after all, that survey's earlier rows are
rewritten from ``_sex_code``; a survey can change its coding at most once, so
this stays rare.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eduweave.operators.harmonize import CANONICAL_COLUMNS, Settings, canonical_rows, survey_settings
from eduweave.session import checkpoint_root, path_exists
from eduweave.sources.tables import SurveyTables

TABLE_DIR = "persons"
STATE_DIR = "sex_coding"
STATE_SCHEMA = "survey_id string, _zero_one boolean, batch_id long"


def _remapped_sex(zero_one: F.Column) -> F.Column:
    code = F.col("_sex_code")
    return F.when(zero_one, F.when(code == 0, 1).when(code == 1, 2)).otherwise(code).cast("tinyint")


class _BatchWriter:
    """Writes one micro-batch of canonical rows (raw sex code in ``_sex``)."""

    def __init__(self, out_dir: str):
        self.table = os.path.join(out_dir, TABLE_DIR)
        self.state = os.path.join(out_dir, STATE_DIR)

    def _previous_state(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if not path_exists(spark, self.state):
            return None
        # A first batch without valid rows leaves a folder without files.
        states = spark.read.schema(STATE_SCHEMA).parquet(self.state).filter(F.col("batch_id") < batch_id)
        latest = states.agg(F.max("batch_id")).first()[0]
        if latest is None:
            return None
        return states.filter(F.col("batch_id") == latest).select("survey_id", "_zero_one")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The coding and the rows are both taken from the batch, which is harmonized only once.
        batch = batch.persist(StorageLevel.DISK_ONLY)
        try:
            self._add(batch, batch_id)
        finally:
            batch.unpersist()

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumnRenamed("_sex", "_sex_code")
        seen = (rows.groupBy("survey_id")
                .agg(F.coalesce(F.bool_and(F.when(F.col("_sex_code").isNotNull(),
                                                  F.col("_sex_code").isin(0, 1))), F.lit(True))
                     .alias("_batch_zero_one")))
        before = self._previous_state(spark, batch_id)
        if before is None:
            state = seen.select("survey_id", F.col("_batch_zero_one").alias("_zero_one"))
        else:
            state = (before.join(seen, "survey_id", "full")
                     .select("survey_id", (F.coalesce("_zero_one", F.lit(True))
                                           & F.coalesce("_batch_zero_one", F.lit(True))).alias("_zero_one")))
        # One row per survey of the catalog: bounded, kept on the checkpoint path.
        state = state.checkpoint()
        out_schema = self._schema(rows)
        if before is not None and path_exists(spark, self.table):
            flipped = (before.filter(F.col("_zero_one")).select("survey_id")
                       .join(state.filter(~F.col("_zero_one")).select("survey_id"), "survey_id"))
            if flipped.limit(1).count() > 0:
                earlier = (spark.read.schema(out_schema).parquet(self.table).filter(F.col("batch_id") < batch_id)
                           .join(F.broadcast(flipped), "survey_id", "left_semi"))
                fixed = earlier.withColumn("_sex", _remapped_sex(F.lit(False))).checkpoint()
                self._write(fixed)
        out = (rows.join(F.broadcast(state), "survey_id", "left")
               .withColumn("_sex", _remapped_sex(F.col("_zero_one")))
               .withColumn("batch_id", F.lit(batch_id).cast("long"))
               .select(*CANONICAL_COLUMNS, "_sex_code", "batch_id"))
        self._write(out)
        (state.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.state))

    @staticmethod
    def _schema(rows: DataFrame) -> StructType:
        columns = rows.withColumns({"_sex": F.col("_sex_code").cast("tinyint"), "batch_id": F.lit(0).cast("long")})
        return columns.select(*CANONICAL_COLUMNS, "_sex_code", "batch_id").schema

    def _write(self, df: DataFrame) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("survey_id", "batch_id").parquet(self.table))


def canonical_stream(coded: DataFrame, text: DataFrame, static: SurveyTables,
                     settings: Settings | None = None) -> DataFrame:
    """Streaming canonical rows (sex as coded in the source) of both person layouts."""
    settings = settings or survey_settings(static.catalog)
    streaming = static.with_(persons=coded, roster=text)
    return canonical_rows(streaming, settings)


def start_ingest(coded: DataFrame, text: DataFrame, static: SurveyTables, out_dir: str,
                 checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of two streaming person sources into ``out_dir``.

    ``static`` supplies the catalog and household tables. With
    ``available_now`` the query processes what has landed and stops.
    """
    checkpoint_root(coded.sparkSession)
    stream = canonical_stream(coded, text, static)
    writer = stream.writeStream.foreachBatch(_BatchWriter(out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_canonical(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested canonical person table."""
    return spark.read.parquet(os.path.join(out_dir, TABLE_DIR)).select(*CANONICAL_COLUMNS)


def landing_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of Parquet files landing in ``path`` (oldest first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
