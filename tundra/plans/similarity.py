"""Stations whose temperatures move together so closely that one is probably a copy of the other.

Comparing all pairs of stations would take their number squared.  Instead, random hyperplanes cut
each station's monthly anomalies into short codes: series that point in nearly the same direction
get the same code in some of the tables.  Of the stations that share a code, those whose codes in
all tables together differ as much as chance has it are dropped where they meet.  Only the others'
series are compared, and their correlation is then exact.  Each decade has codes of its own beside those of the whole record, so
stations that measured together for part of their time meet as well.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundra.plans.climate import monthly_anomalies
from tundra.session import fresh_output_dir

WHOLE_RECORD = -1
# Series that correlate by 0.9 are on different sides of one plane in seven, unrelated ones of every second.
MOST_SIDES_APART = 0.35


@lru_cache(maxsize=16)
def decade_planes(decade: int, planes: int) -> np.ndarray:
    """Random hyperplanes over the 120 months of a decade; the same in every task."""
    return np.random.default_rng([7, decade]).standard_normal((120, planes))


def codes_of(months: np.ndarray, values: np.ndarray, tables: int, bits: int, shortest: int) -> dict[int, np.ndarray]:
    """One code per table for the whole record and for each decade with ``shortest`` months.  ``months``
    are counted from the year 0.  A part of the record in which nothing varies has no codes."""
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    total, found = np.zeros(tables * bits), {}
    code = lambda sides: (sides.reshape(tables, bits) > 0) @ weights
    for decade in np.unique(months // 120):
        own = months // 120 == decade
        planes, part = decade_planes(int(decade), tables * bits)[months[own] % 120], values[own]
        total += part @ planes
        if len(part) >= shortest and np.ptp(part) > 1e-9:
            found[int(decade)] = code((part - part.mean()) @ planes)
    if len(values) >= shortest and np.ptp(values) > 1e-9:
        found[WHOLE_RECORD] = code(total)
    return found


def packed_sides(codes: np.ndarray, bits: int) -> np.ndarray:
    """The bits of all ``codes`` in as few 64-bit numbers as hold them."""
    sides = (codes[:, None] >> np.arange(bits)) & 1
    return np.packbits(np.pad(sides.ravel(), (0, -sides.size % 64)).astype(np.uint8)).view(np.int64)


def common_correlation(months_a, values_a, months_b, values_b) -> tuple[int, float | None]:
    """How many months two series share, and their correlation there (None if one doesn't vary)."""
    _, a, b = np.intersect1d(months_a, months_b, assume_unique=True, return_indices=True)
    x, y = values_a[a], values_b[b]
    if len(x) < 2 or np.ptp(x) <= 1e-9 or np.ptp(y) <= 1e-9:
        return len(x), None
    x, y = x - x.mean(), y - y.mean()
    return len(x), float(x @ y / np.sqrt((x @ x) * (y @ y)))


def similar_stations(readings: DataFrame, least: float = 0.9, shortest: int = 24, tables: int = 40, bits: int = 16) -> DataFrame:
    """Pairs of stations (station_a < station_b) with anomalies in at least ``shortest`` common months
    (n_months) and a correlation of at least ``least`` over all of them.

    More ``tables`` find more of the pairs near the limit; more ``bits`` leave fewer others to compare,
    which many more stations call for."""
    def encode(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("at")
        months, values = series["at"].to_numpy(), series["anomaly"].to_numpy()
        codes = [(part, found, packed_sides(found, bits)) for part, found in codes_of(months, values, tables, bits, shortest).items()]
        return pd.DataFrame({"station": series["station"].iloc[:1], "months": [months], "anomalies": [values], "codes": [codes]})

    spark, folder = readings.sparkSession, fresh_output_dir(readings.sparkSession, "similar_stations")
    monthly = monthly_anomalies(readings.where("station is not null")).select(
        "station", (F.col("year") * 12 + F.col("month") - 1).alias("at"), "anomaly")
    monthly.groupBy("station").applyInPandas(
        encode, "station string, months array<int>, anomalies array<double>, "
                "codes array<struct<part: int, codes: array<long>, sides: array<long>>>").write.parquet(folder)
    series = spark.read.parquet(folder)

    codes = (series.select("station", F.explode("codes").alias("of"))
             .select("station", "of.part", "of.sides", F.posexplode("of.codes").alias("slot", "code")))
    end = lambda e: codes.withColumnsRenamed({"station": f"station_{e}", "sides": f"sides_{e}"})
    apart = sum(F.bit_count(F.get("sides_a", F.lit(k)).bitwiseXOR(F.get("sides_b", F.lit(k)))) for k in range(-(-tables * bits // 64)))
    met = (end("a").join(end("b"), ["part", "slot", "code"])
           .where((F.col("station_a") < F.col("station_b")) & (apart <= int(MOST_SIDES_APART * tables * bits)))
           .select("station_a", "station_b").distinct())

    @F.pandas_udf("n_months long, correlation double")
    def compare(months_a: pd.Series, values_a: pd.Series, months_b: pd.Series, values_b: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([common_correlation(*pair) for pair in zip(months_a, values_a, months_b, values_b)],
                            columns=["n_months", "correlation"])

    side = lambda end: series.select(F.col("station").alias(f"station_{end}"), F.col("months").alias(f"months_{end}"),
                                     F.col("anomalies").alias(f"anomalies_{end}"))
    return (met.join(side("a"), "station_a").join(side("b"), "station_b")
            .select("station_a", "station_b", compare("months_a", "anomalies_a", "months_b", "anomalies_b").alias("found"))
            .select("station_a", "station_b", "found.*")
            .where((F.col("n_months") >= shortest) & (F.col("correlation") >= least) & ~F.isnan("correlation")))
