"""Kernel (Nadaraya-Watson) temperature forecasts from station readings.

For a place, a date and a time of day, every reading dated strictly before the date gets
a weight from three Gaussian kernels ``K(x, h) = exp(-(x / h)^2)``: on the station's
great-circle distance from the place, on the reading's age in days and on the hours from
the reading's time of day forward to the target time.  The kernels are added or
multiplied, and the forecast is ``sum(w * temperature) / sum(w)``.

One pass over the readings serves all target times.  Only the hour kernel depends on the
target time, and it reads only the reading's second of day, so the readings are first
reduced to sufficient sums per second of day (at most 86,400 groups whatever the data
size); the eleven forecasts are then finished from those sums:

* product: ``A = sum(kd*ka*T)``, ``B = sum(kd*ka)``; forecast ``sum(kt*A) / sum(kt*B)``
* sum:     ``A = sum((kd+ka)*T)``, ``B = sum(kd+ka)``, ``S = sum(T)``, ``N = count``;
           forecast ``sum(A + kt*S) / sum(B + kt*N)``

The station distances are computed once on the station table, before it meets the
readings, and Spark broadcasts that table when its size allows.

Per reading the work is one hash-aggregate update; the hour kernels (an ``exp`` each,
eleven per target set) run on the per-second sums after the shuffle.  The map side
combines before shuffling, so each task ships at most 86,400 rows (one per second of the
day) however its readings are spread; a second of the day or a station holding a large
share of the readings changes nothing.  Computing the eleven hour kernels per reading
instead, with no grouping, was measured at about twenty times the per-reading CPU.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tundra.functions.geo import gaussian, gaussian_support_km, point_distance_km
from tundra.functions.timeofday import (
    circular_hours,
    elapsed_days,
    folded_hours_legacy,
    forward_hours,
    seasonal_days,
    second_of_day,
)
from tundra.operators.proximity import neighbourhood_pairs, proximity_pairs
from tundra.session import fresh_output_dir
from tundra.sources.tables import load
from tundra.sources.text import FEATURE_SCHEMA, nullable, read_delimited, write_feature_text

# Target times of day of a forecast, in the order they are reported; midnight comes last
# and belongs to the same target date.
TARGET_TIMES = (
    "04:00:00", "06:00:00", "08:00:00", "10:00:00", "12:00:00", "14:00:00",
    "16:00:00", "18:00:00", "20:00:00", "22:00:00", "00:00:00",
)


@dataclass(frozen=True)
class KernelSpec:
    """Where, when and how to forecast.

    ``combine`` is ``'sum'`` or ``'product'``.  ``date_metric`` is ``'elapsed'`` (days
    before the target date) or ``'seasonal'`` (days mod 365 folded at half a year).
    ``hour_metric`` is ``'forward'`` (hours forward to the target, in [0, 24)),
    ``'circular'`` (shortest way round the clock) or ``'legacy'`` (the folded form of
    the seasonal forecast, which divides hours by 3600 a second time).  ``double_kernel``
    applies the date and hour kernels twice, ``K(K(x, h), h)``.  ``on_missing`` decides
    what a reading of a station missing from the station list does: ``'drop'`` leaves it
    out, ``'error'`` fails the job.  ``swap_axes`` exchanges
    latitude and longitude for the place and every station (the legacy distance of the
    standard presets); the default measures true distances.
    """

    latitude: float
    longitude: float
    target_date: str
    h_distance: float
    h_days: float
    h_hours: float
    combine: str = "sum"
    date_metric: str = "elapsed"
    hour_metric: str = "forward"
    double_kernel: bool = False
    swap_axes: bool = False
    times: tuple[str, ...] = TARGET_TIMES
    on_missing: str = "drop"


# The three standard parameter sets (all with the legacy exchanged-axes distance).
FINAL = KernelSpec(58.4274, 14.826, "2013-11-04", 100.0, 50.0, 3.0, swap_axes=True)
NARROW = KernelSpec(57.7236, 12.9641, "2013-11-02", 100.0, 10.0, 1.0, swap_axes=True)
SEASONAL = KernelSpec(57.7236, 12.9641, "2013-11-02", 150.0, 30.0, 3.0,
                      date_metric="seasonal", hour_metric="legacy", double_kernel=True,
                      swap_axes=True)


def _second(text: str) -> int:
    h, m, s = (int(p) for p in text.split(":"))
    return h * 3600 + m * 60 + s


# ---------------------------------------------------------------------------
# Weights
# ---------------------------------------------------------------------------

def date_weight(days: Column, spec: KernelSpec) -> Column:
    d = seasonal_days(days) if spec.date_metric == "seasonal" else days
    k = gaussian(d, spec.h_days)
    return gaussian(k, spec.h_days) if spec.double_kernel else k


def hour_weight(target_second: int | Column, obs_second: Column, spec: KernelSpec) -> Column:
    f = forward_hours(target_second, obs_second)
    if spec.hour_metric == "legacy":
        f = folded_hours_legacy(f)
    elif spec.hour_metric == "circular":
        f = circular_hours(f)
    elif spec.hour_metric != "forward":
        raise ValueError(f"unknown hour metric {spec.hour_metric!r}")
    k = gaussian(f, spec.h_hours)
    return gaussian(k, spec.h_hours) if spec.double_kernel else k


# ---------------------------------------------------------------------------
# Inputs of the forecast
# ---------------------------------------------------------------------------

def station_distances(stations: DataFrame, spec: KernelSpec) -> DataFrame:
    """``station, distance_km`` from the spec's place for every listed station."""
    return stations.select(
        "station",
        point_distance_km("latitude", "longitude", spec.latitude, spec.longitude,
                          spec.swap_axes).alias("distance_km"),
    )


def history(readings: DataFrame, stations: DataFrame, before_date: str,
            on_missing: str = "drop") -> DataFrame:
    """Readings dated before ``before_date`` with a temperature and a listed station.

    Columns: ``station, obs_date, obs_second, temperature`` plus the station columns;
    copies stay.  Readings of unlisted stations are dropped by the inner join, or, with
    ``on_missing='error'``, fail the job naming the station.
    """
    rows = readings.where(
        (F.col("obs_date") < F.lit(before_date).cast("date")) & F.col("temperature").isNotNull()
    ).select("station", "obs_date", second_of_day("obs_time").alias("obs_second"), "temperature")
    if on_missing == "drop":
        return rows.join(stations, "station", "inner")
    if on_missing != "error":
        raise ValueError(f"on_missing must be 'drop' or 'error', not {on_missing!r}")
    listed = stations.withColumn("_listed", F.lit(True))
    joined = rows.join(listed, "station", "left")
    checked = F.when(F.col("_listed").isNull(), F.raise_error(
        F.concat(F.lit("reading of unlisted station "), F.col("station")))).otherwise(F.lit(True))
    return joined.where(checked).drop("_listed")


def reading_features(readings: DataFrame, stations: DataFrame, spec: KernelSpec = FINAL) -> DataFrame:
    """``distance_km, days_before, temperature`` of every reading before the target date."""
    h = history(readings, station_distances(stations, spec), spec.target_date, spec.on_missing)
    return h.select(
        "distance_km",
        elapsed_days(spec.target_date, "obs_date").cast("int").alias("days_before"),
        "temperature",
    )


# ---------------------------------------------------------------------------
# Forecasts
# ---------------------------------------------------------------------------

def _per_time(spec: KernelSpec) -> Column:
    """One (target_time, prediction) struct per target time, from the sums ``num<i>`` and
    ``den<i>``; a zero or missing total weight gives NULL."""
    return F.array(*[
        F.struct(F.lit(t).alias("target_time"),
                 F.try_divide(F.col(f"num{i}"), F.col(f"den{i}")).alias("prediction"))
        for i, t in enumerate(spec.times)
    ])


def _second_sums(spec: KernelSpec, combine: str) -> list[Column]:
    """What a forecast needs of the readings of one second of the day."""
    kd = gaussian("distance_km", spec.h_distance)
    ka = date_weight(elapsed_days(spec.target_date, "obs_date"), spec)
    t = F.col("temperature")
    if combine == "product":
        return [F.sum(kd * ka * t).alias("product_a"), F.sum(kd * ka).alias("product_b")]
    if combine == "sum":
        return [F.sum((kd + ka) * t).alias("sum_a"), F.sum(kd + ka).alias("sum_b"),
                F.sum(t).alias("s"), F.count(F.lit(1)).alias("n")]
    raise ValueError(f"combine must be 'sum' or 'product', not {combine!r}")


def _weighted_mean(kt: Column, combine: str) -> Column:
    """The forecast for one target time, whose hour weights are ``kt``; NULL without weight."""
    if combine == "product":
        return F.try_divide(F.sum(kt * F.col("product_a")), F.sum(kt * F.col("product_b")))
    return F.try_divide(F.sum(F.col("sum_a") + kt * F.col("s")), F.sum(F.col("sum_b") + kt * F.col("n")))


def kernel_forecasts(readings: DataFrame, stations: DataFrame, spec: KernelSpec,
                     combine: tuple[str, ...]) -> DataFrame:
    """One row per target time: ``target_time`` and ``prediction_<c>`` for each way ``c`` of
    combining the kernels.

    The readings are scanned once; see the module notes for the algebra.
    """
    h = history(readings, station_distances(stations, spec), spec.target_date, spec.on_missing)
    per_second = h.groupBy("obs_second").agg(*[x for c in combine for x in _second_sums(spec, c)])
    rows = [F.struct(F.lit(x).alias("target_time"), *[
        _weighted_mean(hour_weight(_second(x), F.col("obs_second"), spec), c).alias(f"prediction_{c}")
        for c in combine]) for x in spec.times]
    return per_second.agg(F.array(*rows).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def kernel_forecast(readings: DataFrame, stations: DataFrame, spec: KernelSpec) -> DataFrame:
    """One row per target time: ``target_time``, ``prediction`` (NULL without weight)."""
    return kernel_forecasts(readings, stations, spec, (spec.combine,)).withColumnRenamed(
        f"prediction_{spec.combine}", "prediction")


def kernel_forecast_series(readings: DataFrame, stations: DataFrame, spec: KernelSpec,
                           first_date: str, last_date: str, target_time: str = "12:00:00") -> DataFrame:
    """A forecast at one time of day for each date from ``first_date`` to ``last_date``,
    each from the readings dated before that day.

    Readings are reduced to sums per observation date (one row per calendar day), each
    day's sums are spread to the target dates after it with a bounded ``sequence``, and
    the date kernel is applied there.  One row per target date; NULL without weight.
    """
    h = history(readings, station_distances(stations, spec), last_date, spec.on_missing)
    kd = gaussian("distance_km", spec.h_distance)
    kt = hour_weight(_second(target_time), F.col("obs_second"), spec)
    t = F.col("temperature")
    if spec.combine == "product":
        per_day = h.groupBy("obs_date").agg(F.sum(kd * kt * t).alias("a"),
                                            F.sum(kd * kt).alias("b"))
    else:
        per_day = h.groupBy("obs_date").agg(F.sum((kd + kt) * t).alias("a"),
                                            F.sum(kd + kt).alias("b"),
                                            F.sum(t).alias("s"), F.count(F.lit(1)).alias("n"))
    first = F.lit(first_date).cast("date")
    last = F.lit(last_date).cast("date")
    spread = per_day.withColumn(
        "target_date",
        F.explode(F.sequence(F.greatest(F.date_add("obs_date", 1), first), last)))
    ka = date_weight(F.datediff("target_date", "obs_date"), spec)
    if spec.combine == "product":
        per_target = spread.groupBy("target_date").agg(
            F.sum(ka * F.col("a")).alias("num"), F.sum(ka * F.col("b")).alias("den"))
    else:
        per_target = spread.groupBy("target_date").agg(
            F.sum(F.col("a") + ka * F.col("s")).alias("num"),
            F.sum(F.col("b") + ka * F.col("n")).alias("den"))
    session = readings.sparkSession
    targets = session.range(1).select(F.explode(F.sequence(first, last)).alias("target_date"))
    return targets.join(per_target, "target_date", "left").select(
        "target_date", F.try_divide("num", "den").alias("prediction"))


def kernel_forecast_at_stations(readings: DataFrame, stations: DataFrame, points: DataFrame,
                                spec: KernelSpec) -> DataFrame:
    """Product-kernel forecasts for many places at once.

    ``points`` has ``station, latitude, longitude`` (the place's own code and position).
    The readings are reduced to per-station sums for every target time (one row per
    station), and each place pairs with the stations in reach of its distance kernel:
    beyond ``h * sqrt(746)`` km the kernel is exactly 0.0 in double precision, so the
    pairs are found with a grid equi-join rather than a Cartesian product and dropping
    the far pairs changes no sum.  One row per (place, target time).
    """
    if spec.combine != "product":
        raise ValueError("forecasts for many places need the product kernel")
    h = history(readings, stations.select("station"), spec.target_date, spec.on_missing)
    ka = date_weight(elapsed_days(spec.target_date, "obs_date"), spec)
    per_second = h.groupBy("station", "obs_second").agg(
        F.sum(ka * F.col("temperature")).alias("a"), F.sum(ka).alias("b"))
    kts = [hour_weight(_second(x), F.col("obs_second"), spec) for x in spec.times]
    per_station = per_second.groupBy("station").agg(
        *[F.sum(kt * F.col("a")).alias(f"a{i}") for i, kt in enumerate(kts)],
        *[F.sum(kt * F.col("b")).alias(f"b{i}") for i, kt in enumerate(kts)],
    )
    model = per_station.join(
        stations.select("station", F.col("latitude").alias("_s_lat"),
                        F.col("longitude").alias("_s_lon")), "station", "inner")
    places = points.select(F.col("station").alias("place"), F.col("latitude").alias("_p_lat"),
                           F.col("longitude").alias("_p_lon")).dropDuplicates(["place"])
    # The distance as the forecast measures it: with exchanged axes the longitude is
    # used as latitude and the reverse, so the grid is built in that frame too.
    p_lat, p_lon = ("_p_lon", "_p_lat") if spec.swap_axes else ("_p_lat", "_p_lon")
    s_lat, s_lon = ("_s_lon", "_s_lat") if spec.swap_axes else ("_s_lat", "_s_lon")
    pairs = neighbourhood_pairs(places, model, p_lat, p_lon, s_lat, s_lon,
                                gaussian_support_km(spec.h_distance))
    kd = gaussian("distance_km", spec.h_distance)
    n = len(spec.times)
    per_place = pairs.groupBy("place").agg(
        *[F.sum(kd * F.col(f"a{i}")).alias(f"num{i}") for i in range(n)],
        *[F.sum(kd * F.col(f"b{i}")).alias(f"den{i}") for i in range(n)],
    )
    return (
        places.select("place").join(per_place, "place", "left")
        .select(F.col("place").alias("station"), F.explode(_per_time(spec)).alias("_r"))
        .select("station", "_r.target_time", "_r.prediction")
    )


# ---------------------------------------------------------------------------
# Station-level views of the kernels
# ---------------------------------------------------------------------------

def station_weights(stations: DataFrame, spec: KernelSpec) -> DataFrame:
    """``station, distance_km, weight`` of the distance kernel for every station row."""
    return station_distances(stations, spec).withColumn(
        "weight", gaussian("distance_km", spec.h_distance))


def nearest(stations: DataFrame, latitude: float, longitude: float, k: int = 10) -> DataFrame:
    """The ``k`` stations nearest a place (true distances), ties by code as text.

    Planned as a per-partition top-k and one merge of ``k`` rows per partition.
    """
    d = stations.select(
        "station",
        point_distance_km("latitude", "longitude", latitude, longitude).alias("distance_km"))
    top = d.orderBy("distance_km", "station").limit(k)
    rank = F.row_number().over(Window.orderBy("distance_km", "station"))
    return top.select(rank.cast("int").alias("rank"), "station", "distance_km")


def close_station_pairs(stations: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Unordered pairs of different stations closer than ``max_km`` (true distances)."""
    a = stations.select(F.col("station").alias("station_a"), F.col("latitude").alias("_a_lat"),
                        F.col("longitude").alias("_a_lon"))
    b = stations.select(F.col("station").alias("station_b"), F.col("latitude").alias("_b_lat"),
                        F.col("longitude").alias("_b_lon"))
    pairs = proximity_pairs(a, b, "_a_lat", "_a_lon", "_b_lat", "_b_lon", max_km)
    return pairs.where(F.col("station_a") < F.col("station_b")).select(
        "station_a", "station_b", "distance_km")


def bandwidth_profile(features: DataFrame, widths: dict[str, tuple[float, ...]]) -> DataFrame:
    """Gaussian weight curves over the observed range of each feature.

    For each feature and width: one row per whole number ``x`` from ``floor(min)`` to
    ``floor(max)`` of the feature, with ``weight = exp(-(x / width)^2)``.  No rows when
    ``features`` is empty.
    """
    aggs = []
    for name in widths:
        aggs += [F.min(name).alias(f"lo_{name}"), F.max(name).alias(f"hi_{name}")]
    ranges = features.agg(*aggs)
    curves = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.lit(float(w)).alias("width"),
                 F.floor(F.col(f"lo_{name}")).alias("lo"), F.floor(F.col(f"hi_{name}")).alias("hi"))
        for name, ws in widths.items() for w in ws
    ])
    return (
        ranges.select(F.explode(curves).alias("c"))
        .where(F.col("c.lo").isNotNull())
        .select("c.feature", "c.width", F.explode(F.sequence("c.lo", "c.hi")).alias("x"))
        .withColumn("weight", F.exp(-F.pow(F.col("x") / F.col("width"), 2)))
    )


# ---------------------------------------------------------------------------
# Jobs over the input tables
# ---------------------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "temp_readings"), load(spark, data_dir, "weather_stations")


def kernel_forecast_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive forecast at 58.4274, 14.826 for 2013-11-04 (widths 100 km, 50 days, 3 h)."""
    return kernel_forecast(*_inputs(spark, data_dir), FINAL)


def kernel_forecast_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative forecast with the same place, date and widths."""
    return kernel_forecast(*_inputs(spark, data_dir), replace(FINAL, combine="product"))


def kernel_forecast_sum_true_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive forecast with distances from correctly ordered coordinates."""
    return kernel_forecast(*_inputs(spark, data_dir), replace(FINAL, swap_axes=False))


def kernel_forecast_product_true_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative forecast with distances from correctly ordered coordinates."""
    return kernel_forecast(*_inputs(spark, data_dir),
                           replace(FINAL, combine="product", swap_axes=False))


def kernel_forecast_narrow_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive forecast at 57.7236, 12.9641 for 2013-11-02 (widths 100 km, 10 days, 1 h)."""
    return kernel_forecast(*_inputs(spark, data_dir), NARROW)


def kernel_forecast_narrow_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative forecast with the narrow preset."""
    return kernel_forecast(*_inputs(spark, data_dir), replace(NARROW, combine="product"))


def kernel_forecast_seasonal_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive forecast with seasonal days, folded hours and doubled date/hour kernels."""
    return kernel_forecast(*_inputs(spark, data_dir), SEASONAL)


def kernel_forecast_seasonal_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative forecast with the seasonal preset."""
    return kernel_forecast(*_inputs(spark, data_dir), replace(SEASONAL, combine="product"))


def kernel_forecast_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative final-preset forecast at every regional station's position."""
    readings, stations = _inputs(spark, data_dir)
    points = load(spark, data_dir, "regional_stations")
    return kernel_forecast_at_stations(readings, stations, points,
                                       replace(FINAL, combine="product"))


def kernel_forecast_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noon multiplicative forecast for each day of November 2013 at the final place."""
    return kernel_forecast_series(*_inputs(spark, data_dir), replace(FINAL, combine="product"),
                                  "2013-11-01", "2013-11-30", "12:00:00")


def kernel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, age in days and temperature of each reading before 2013-11-04."""
    return reading_features(*_inputs(spark, data_dir), FINAL)


def kernel_features_sample(spark: SparkSession, data_dir: str, fraction: float = 0.001,
                           seed: int = 20131104, path: str | None = None) -> DataFrame:
    """A Bernoulli sample of the kernel features written as ``a, b, c`` text parts.

    Each reading is kept with probability ``fraction`` by a hash of the seed and its place in
    the input files, so the same seed gives the same rows however Spark splits them.  The sample is rebalanced before the write (a shuffle
    of the sampled rows only), so adaptive execution writes a few well-sized files rather
    than one small file per input task.  Returns the rows read back from the text.
    """
    readings, stations = _inputs(spark, data_dir)
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    kept = readings.where(F.pmod(place, F.lit(1 << 40)) < round(fraction * (1 << 40)))
    sample = reading_features(kept, stations, FINAL).hint("rebalance")
    path = path or fresh_output_dir(spark, "kernel_features_sample")
    write_feature_text(sample, path)
    return read_delimited(spark, path, nullable(FEATURE_SCHEMA), sep=",",
                          ignoreLeadingWhiteSpace="true")


def feature_samples_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel features for the final and the narrow place and date, appended by name."""
    readings, stations = _inputs(spark, data_dir)
    a = reading_features(readings, stations, FINAL)
    b = reading_features(readings, stations, NARROW)
    return a.unionByName(b)


def station_distance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from 57.7236, 12.9641 (exchanged axes) and its 150 km Gaussian weight."""
    spec = replace(SEASONAL, h_distance=150.0)
    return station_weights(load(spark, data_dir, "weather_stations"), spec)


def kernel_bandwidth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight curves for 150 and 100 km, and 1000 and 50 days, over the features' range."""
    features = reading_features(*_inputs(spark, data_dir), FINAL)
    return bandwidth_profile(features, {"distance_km": (150.0, 100.0),
                                        "days_before": (1000.0, 50.0)})


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stations nearest 58.4274, 14.826."""
    return nearest(load(spark, data_dir, "weather_stations"), 58.4274, 14.826, 10)


def stations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of stations less than 50 km apart."""
    return close_station_pairs(load(spark, data_dir, "weather_stations"), 50.0)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the direct formula, one weight per (reading, target).
# ---------------------------------------------------------------------------

def _distance_sql(spec: KernelSpec, lat: str = "latitude", lon: str = "longitude") -> str:
    if spec.swap_axes:
        lat1, lon1, lat2, lon2 = repr(spec.longitude), repr(spec.latitude), lon, lat
    else:
        lat1, lon1, lat2, lon2 = repr(spec.latitude), repr(spec.longitude), lat, lon
    return _haversine_sql(lat1, lon1, lat2, lon2)


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    return f"(6367.0 * 2 * asin(least(1.0, sqrt({a}))))"


def _kernel_sql(x: str, h: float) -> str:
    return f"exp(-pow(({x}) / {float(h)!r}, 2))"


_SECOND_SQL = ("(CAST(split_part(obs_time, ':', 1) AS INTEGER) * 3600 + "
               "CAST(split_part(obs_time, ':', 2) AS INTEGER) * 60 + "
               "CAST(split_part(obs_time, ':', 3) AS INTEGER))")


def _weight_sql(spec: KernelSpec, target_date_sql: str, target_second_sql: str) -> str:
    days = f"date_diff('day', h.obs_date, {target_date_sql})"
    if spec.date_metric == "seasonal":
        days = f"least(({days}) % 365, 365 - ({days}) % 365)"
    ka = _kernel_sql(days, spec.h_days)
    hours = f"((({target_second_sql} - h.sec) % 86400 + 86400) % 86400) / 3600.0"
    if spec.hour_metric == "legacy":
        hours = f"(CASE WHEN {hours} > 12 THEN 24 - ({hours}) / 3600.0 ELSE ({hours}) / 3600.0 END)"
    elif spec.hour_metric == "circular":
        hours = f"least({hours}, 24 - ({hours}))"
    kt = _kernel_sql(hours, spec.h_hours)
    if spec.double_kernel:
        ka, kt = _kernel_sql(ka, spec.h_days), _kernel_sql(kt, spec.h_hours)
    kd = _kernel_sql("h.km", spec.h_distance)
    op = " * " if spec.combine == "product" else " + "
    return f"({kd}{op}{ka}{op}{kt})"


def _targets_sql(spec: KernelSpec) -> str:
    values = ", ".join(f"('{t}', {_second(t)}, {i})" for i, t in enumerate(spec.times))
    return f"(VALUES {values}) AS t(target_time, tsec, pos)"


def kernel_forecast_sql(spec: KernelSpec) -> str:
    """Direct forecast for one place: one weight per (reading, target time)."""
    w = _weight_sql(spec, f"DATE '{spec.target_date}'", "t.tsec")
    return f"""
WITH s AS (SELECT station, {_distance_sql(spec)} AS km FROM weather_stations),
h AS (SELECT r.obs_date, {_SECOND_SQL} AS sec, r.temperature, s.km
      FROM temp_readings r JOIN s ON r.station = s.station
      WHERE r.obs_date < DATE '{spec.target_date}' AND r.temperature IS NOT NULL)
SELECT t.target_time, sum({w} * h.temperature) / nullif(sum({w}), 0) AS prediction
FROM {_targets_sql(spec)} LEFT JOIN h ON TRUE
GROUP BY t.target_time, t.pos ORDER BY t.pos"""


KERNEL_FORECAST_SUM_SQL = kernel_forecast_sql(FINAL)
KERNEL_FORECAST_PRODUCT_SQL = kernel_forecast_sql(replace(FINAL, combine="product"))
KERNEL_FORECAST_SUM_TRUE_DISTANCE_SQL = kernel_forecast_sql(replace(FINAL, swap_axes=False))
KERNEL_FORECAST_PRODUCT_TRUE_DISTANCE_SQL = kernel_forecast_sql(
    replace(FINAL, combine="product", swap_axes=False))
KERNEL_FORECAST_NARROW_SUM_SQL = kernel_forecast_sql(NARROW)
KERNEL_FORECAST_NARROW_PRODUCT_SQL = kernel_forecast_sql(replace(NARROW, combine="product"))
KERNEL_FORECAST_SEASONAL_SUM_SQL = kernel_forecast_sql(SEASONAL)
KERNEL_FORECAST_SEASONAL_PRODUCT_SQL = kernel_forecast_sql(replace(SEASONAL, combine="product"))

_PRODUCT_FINAL = replace(FINAL, combine="product")

KERNEL_FORECAST_ALL_STATIONS_SQL = f"""
WITH p AS (SELECT DISTINCT station AS place, latitude AS plat, longitude AS plon FROM regional_stations),
h AS (SELECT r.obs_date, {_SECOND_SQL} AS sec, r.temperature, s.latitude, s.longitude
      FROM temp_readings r JOIN weather_stations s ON r.station = s.station
      WHERE r.obs_date < DATE '{FINAL.target_date}' AND r.temperature IS NOT NULL),
hp AS (SELECT p.place, h.obs_date, h.sec, h.temperature,
              {_haversine_sql('p.plon', 'p.plat', 'h.longitude', 'h.latitude')} AS km
       FROM p LEFT JOIN h ON TRUE)
SELECT h.place AS station, t.target_time,
       sum({_weight_sql(_PRODUCT_FINAL, f"DATE '{FINAL.target_date}'", 't.tsec')} * h.temperature)
       / nullif(sum({_weight_sql(_PRODUCT_FINAL, f"DATE '{FINAL.target_date}'", 't.tsec')}), 0) AS prediction
FROM hp AS h, {_targets_sql(FINAL)}
GROUP BY h.place, t.target_time"""

KERNEL_FORECAST_DAILY_SERIES_SQL = f"""
WITH s AS (SELECT station, {_distance_sql(FINAL)} AS km FROM weather_stations),
d AS (SELECT CAST(x AS DATE) AS target_date
      FROM generate_series(DATE '2013-11-01', DATE '2013-11-30', INTERVAL 1 DAY) g(x)),
h AS (SELECT r.obs_date, {_SECOND_SQL} AS sec, r.temperature, s.km
      FROM temp_readings r JOIN s ON r.station = s.station WHERE r.temperature IS NOT NULL)
SELECT d.target_date,
       sum({_weight_sql(_PRODUCT_FINAL, 'd.target_date', '43200')} * h.temperature)
       / nullif(sum({_weight_sql(_PRODUCT_FINAL, 'd.target_date', '43200')}), 0) AS prediction
FROM d LEFT JOIN h ON h.obs_date < d.target_date
GROUP BY d.target_date ORDER BY d.target_date"""


def kernel_features_sql(spec: KernelSpec = FINAL) -> str:
    return f"""
SELECT {_distance_sql(spec, 's.latitude', 's.longitude')} AS distance_km,
       CAST(date_diff('day', r.obs_date, DATE '{spec.target_date}') AS INTEGER) AS days_before,
       r.temperature
FROM temp_readings r JOIN weather_stations s ON r.station = s.station
WHERE r.obs_date < DATE '{spec.target_date}' AND r.temperature IS NOT NULL"""


KERNEL_FEATURES_SQL = kernel_features_sql(FINAL)
FEATURE_SAMPLES_UNION_SQL = kernel_features_sql(FINAL) + "\nUNION ALL" + kernel_features_sql(NARROW)

STATION_DISTANCE_WEIGHTS_SQL = f"""
SELECT station, {_distance_sql(SEASONAL)} AS distance_km,
       exp(-pow({_distance_sql(SEASONAL)} / 150.0, 2)) AS weight
FROM weather_stations"""

NEAREST_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distance_km, station) AS INTEGER) AS rank, station, distance_km
FROM (SELECT station, {_haversine_sql('58.4274', '14.826', 'latitude', 'longitude')} AS distance_km
      FROM weather_stations) d
ORDER BY rank LIMIT 10"""

STATIONS_WITHIN_RADIUS_SQL = f"""
SELECT * FROM (
  SELECT a.station AS station_a, b.station AS station_b,
         {_haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
  FROM weather_stations a JOIN weather_stations b ON a.station < b.station) p
WHERE distance_km < 50"""

KERNEL_BANDWIDTH_PROFILE_SQL = f"""
WITH f AS ({kernel_features_sql(FINAL)}),
r AS (SELECT floor(min(distance_km)) AS dlo, floor(max(distance_km)) AS dhi,
             floor(min(days_before)) AS alo, floor(max(days_before)) AS ahi FROM f),
c AS (SELECT 'distance_km' AS feature, 150.0 AS width, dlo AS lo, dhi AS hi FROM r
      UNION ALL SELECT 'distance_km', 100.0, dlo, dhi FROM r
      UNION ALL SELECT 'days_before', 1000.0, alo, ahi FROM r
      UNION ALL SELECT 'days_before', 50.0, alo, ahi FROM r)
SELECT c.feature, CAST(c.width AS DOUBLE) AS width, CAST(x AS BIGINT) AS x,
       exp(-pow(x / c.width, 2)) AS weight
FROM c, generate_series(CAST(c.lo AS BIGINT), CAST(c.hi AS BIGINT)) g(x)
WHERE c.lo IS NOT NULL"""
