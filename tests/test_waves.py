"""Waves of delivery, on arrivals that the test makes up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import builders
from pyspark.sql import functions as F

from eduweave.operators.harmonize import canonical_rows
from eduweave.session import scratch_folder
from eduweave.streaming.ingest import _BatchWriter, read_canonical
from eduweave.streaming.waves import read_waves, start_wave_monitor


def brute_force(rows):
    """(source, first, last, rows, persons) of every wave."""
    waves = []
    for source, at, person in sorted(rows):
        if not waves or waves[-1][0] != source or at - waves[-1][2] > timedelta(days=7):
            waves.append([source, at, at, 0, set()])
        waves[-1][2] = at
        waves[-1][3] += 1
        waves[-1][4].add(person)
    return [(*wave[:4], len(wave[4])) for wave in waves]


def test_waves_after_stops_and_out_of_order(spark):
    rng, start = random.Random(8), datetime(2024, 1, 1, 12)
    rows = [(f"raw/{source}-person.dta", start + timedelta(days=rng.choice([0, 7, 14, 40, 60, 64]), seconds=rng.choice([0, 0, 1, 900])),
             rng.randrange(30)) for source in "ab" for _ in range(25)]
    rows += [("raw/c.csv", start, 1), ("raw/c.csv", start + timedelta(days=7), 1),
             ("raw/c.csv", start + timedelta(days=14, microseconds=1), 2)]
    rng.shuffle(rows)
    root, schema = scratch_folder(spark, "waves"), builders.persons(spark, []).schema
    empty = builders.roster(spark, [])
    empty.write.parquet(f"{root}/text")
    for at in range(0, len(rows), 20):
        part = [{"source_file": source, "received_at": time, "person_uid": person} for source, time, person in rows[at:at + 20]]
        builders.persons(spark, part).repartition(2).write.mode("append").parquet(f"{root}/coded")
        coded = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/coded")
        text = spark.readStream.schema(empty.schema).parquet(f"{root}/text")
        start_wave_monitor(coded, text, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    found = read_waves(spark, f"{root}/out").withColumns({name: F.unix_micros(name) for name in ("first_at", "last_at")})
    wanted = spark.createDataFrame(brute_force(rows), "source_file string, first_at timestamp, last_at timestamp, n_rows long, "
                                                      "n_persons long")
    wanted = wanted.withColumns({name: F.unix_micros(name) for name in ("first_at", "last_at")})
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))


def test_a_batch_is_harmonized_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    tables = builders.tables(spark, [builders.TEXT_SURVEY], [{"age": 7, "sex": i % 2, "attend": 1, "wgt": 1} for i in range(50)])
    rows, out = canonical_rows(tables), scratch_folder(spark, "ingested")
    _BatchWriter(out)(rows.mapInArrow(counted, rows.schema), 0)
    assert read.value == 50
    assert {row["_sex"] for row in read_canonical(spark, out).collect()} == {1, 2}
