"""Warm spells over a stream: any split into batches, and a restart, give the same spells."""

from pyspark.sql import functions as F

from tundra.sources.tables import load
from tundra.streaming import spells
from tundra.streaming.ingest import file_stream


def test_batches_and_restarts_change_nothing(spark, odd_dir, scratch):
    readings = load(spark, odd_dir, "temp_readings")
    folder = f"{scratch}/data/temp_readings.parquet"
    edges = ["1900-01-01", "1962-07-11", "1962-07-12", "1988-06-30", "2003-08-15", "2100-01-01"]
    out = f"{scratch}/out"
    for number, (start, stop) in enumerate(zip(edges, edges[1:])):
        part = readings.where((F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("loaded_at") < F.lit(stop).cast("timestamp_ntz")))
        part.coalesce(1).write.mode("append").parquet(folder)
        if number != 1:  # one batch takes two files
            found = spells.warm_spells_stream(spark, f"{scratch}/data", out)
    whole = spells.warm_spells_stream(spark, odd_dir)
    assert found.count() == whole.count() > 0 and found.exceptAll(whole).isEmpty()
    late = spark.read.parquet(f"{out}/late")
    in_time = readings.where("temperature >= 10").count() - late.where("temperature >= 10").count()
    assert late.count() > 0 and found.agg(F.sum("n_readings")).first()[0] == in_time
    assert spark.read.parquet(f"{out}/ended").count() > spells.open_spells(spark, out).count()


def test_files_one_by_one(spark, odd_dir, scratch):
    table = load(spark, odd_dir, "temp_readings")
    table.repartitionByRange(3, "loaded_at").sortWithinPartitions("loaded_at").write.parquet(f"{scratch}/data/temp_readings.parquet")
    source = file_stream(spark, f"{scratch}/data", "temp_readings", files_per_batch=3)
    spells.stream_warm_spells(source, f"{scratch}/out", f"{scratch}/checkpoint")
    assert spells.all_spells(spark, f"{scratch}/out").exceptAll(spells.warm_spells_stream(spark, odd_dir)).isEmpty()
