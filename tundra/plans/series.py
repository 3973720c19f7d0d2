"""Jumps in the monthly temperature series of stations.

Spark reduces the readings to one anomaly per station and month: the monthly mean against the
station's usual one for that calendar month.  A series then has at most twelve values per year,
however many readings there are, and each station's is searched in one piece."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.plans.climate import monthly_anomalies
from tundra.sources.tables import load


def best_cuts(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut ``values`` into periods of at least ``shortest``, so that the squared differences
    from the periods' means, plus ``penalty`` per cut, have the least sum.  The fewest cuts win a tie.

    The best cuts of every beginning of the series follow from those of shorter ones."""
    n = len(values)
    if n < 2 * shortest:
        return []
    sums, squares = (np.append(0, np.cumsum(x)) for x in (values, values * values))
    tie = 1e-9 * (squares[-1] + 1e-9)
    cost, cuts, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -penalty, -1
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        inner = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(inner, 0) + penalty
        least = np.flatnonzero(total <= total.min() + tie)
        at = least[cuts[least].argmin()]
        cost[end], cuts[end], last[end] = total[at], cuts[at] + 1, at
    found, at = [], last[n]
    while at:
        found.append(int(at))
        at = last[at]
    return found[::-1]


def level_periods(anomalies: DataFrame, shortest: int = 24, weight: float = 3.0) -> DataFrame:
    """From (station, year, month, anomaly): the periods of each station's record that keep one level.

    Per period: its number from 1, first_month and last_month (as their first days), n_months, and
    shift, how much its mean differs from that of the period before (NULL for the first).  A cut must
    pay ``weight`` * ln(n) times the noise, which is half the mean squared step between neighbours."""
    def search(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("first_day")
        values, n = series["anomaly"].to_numpy(), len(series)
        noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
        edges = [0, *best_cuts(values, shortest, weight * noise * math.log(n)), n]
        parts = list(zip(edges, edges[1:]))
        means = pd.Series([values[a:b].mean() for a, b in parts])
        days = series["first_day"].tolist()
        return pd.DataFrame({
            "station": series["station"].iloc[0], "period": range(1, len(parts) + 1), "first_month": [days[a] for a, _ in parts],
            "last_month": [days[b - 1] for _, b in parts], "n_months": [b - a for a, b in parts], "shift": means.diff()})

    dated = anomalies.select("station", F.make_date("year", "month", F.lit(1)).alias("first_day"), "anomaly")
    return (dated.groupBy("station")
            .applyInPandas(search, "station string, period int, first_month date, last_month date, n_months long, shift double")
            .withColumn("shift", F.nanvl("shift", F.lit(None).cast("double"))))


def station_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each station's temperatures jumped to another level, and by how much."""
    return level_periods(monthly_anomalies(load(spark, data_dir, "temp_readings")))
