"""The history of versions gives back the readings of any earlier moment."""

import pytest
from pyspark.sql import functions as F

from tundra.plans import quality, versions
from tundra.sources.tables import load

COLUMNS = ["station", "obs_date", "obs_time", "temperature", "quality"]


@pytest.mark.parametrize("moment", ["1970-06-01 12:00:00", "1999-12-31 23:59:59", "2012-03-04 00:00:00", "2100-01-01 00:00:00"])
def test_readings_of_an_earlier_moment(spark, odd_dir, moment):
    readings = load(spark, odd_dir, "temp_readings")
    then = quality.current_versions(readings.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz")), "temperature").select(COLUMNS)
    found = versions.readings_as_of(versions.version_history(readings), moment).select(COLUMNS)
    assert found.count() == then.count() > 0 and found.exceptAll(then).isEmpty()
