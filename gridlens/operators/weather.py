"""Weather forecasts: energy indices, latest vintages, country aggregates, outlooks and panels.

Forecast rows are keyed by (location, model, retrieval time, valid time).
The site table is a small dimension (one row per forecast location); joins
against it are left to Spark's size-checked broadcast.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.timecols import hour_bucket

READINGS = [
    "temperature_2m_c",
    "apparent_temperature_c",
    "relative_humidity_2m_pct",
    "precipitation_probability_pct",
    "precipitation_mm",
    "cloud_cover_pct",
    "wind_speed_10m_ms",
    "wind_speed_80m_ms",
    "wind_gusts_10m_ms",
    "wind_direction_10m_deg",
    "shortwave_radiation_wm2",
    "direct_radiation_wm2",
    "diffuse_radiation_wm2",
]
AVERAGED_READINGS = [r for r in READINGS if r != "wind_direction_10m_deg"]
INDICES = [
    "heating_degree_18c",
    "cooling_degree_22c",
    "solar_generation_index",
    "wind_generation_index",
    "renewables_weather_index",
    "load_weather_index",
]

# WMO weather interpretation codes (code table 4677 as used by forecast APIs).
WMO_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Light freezing drizzle",
    57: "Dense freezing drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Light freezing rain",
    67: "Heavy freezing rain",
    71: "Slight snow fall",
    73: "Moderate snow fall",
    75: "Heavy snow fall",
    77: "Snow grains",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}


def _guard(x: Column, value: Column) -> Column:
    """NULL input gives NULL (``greatest``/``least`` would skip NULLs)."""
    return F.when(x.isNotNull(), value)


def _clip01(x: Column) -> Column:
    return _guard(x, F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))


def index_columns() -> list[Column]:
    t = F.col("temperature_2m_c")
    ghi = F.col("shortwave_radiation_wm2")
    v80 = F.col("wind_speed_80m_ms")
    heating = _guard(t, F.greatest(F.lit(18.0) - t, F.lit(0.0)))
    cooling = _guard(t, F.greatest(t - F.lit(22.0), F.lit(0.0)))
    solar = _clip01(ghi / 1000.0)
    wind = _guard(v80, F.least(F.pow(F.greatest(v80, F.lit(0.0)) / 12.0, 3), F.lit(1.0)))
    renew = _clip01(F.lit(0.55) * wind + F.lit(0.45) * solar)
    load = heating + F.lit(0.75) * cooling
    return [
        heating.alias("heating_degree_18c"),
        cooling.alias("cooling_degree_22c"),
        solar.alias("solar_generation_index"),
        wind.alias("wind_generation_index"),
        renew.alias("renewables_weather_index"),
        load.alias("load_weather_index"),
    ]


def weather_label(code: Column) -> Column:
    pairs = []
    for k, v in WMO_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.when(code.isNotNull(), F.coalesce(F.element_at(lookup, code.cast("int")), F.concat(F.lit("WMO code "), code.cast("string"))))


def weather_indices(df: DataFrame) -> DataFrame:
    """Energy-weather indices and a WMO label for every forecast row."""
    return df.select(
        "location_id", "weather_model", "retrieved_at", "forecast_time", *index_columns(), weather_label(F.col("weather_code")).alias("weather_label")
    )


def latest_vintage(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Newest retrieval per enabled location and valid time, over all models."""
    enabled = sites.where(F.col("enabled")).select("location_id", "country_code", "aggregation_weight")
    j = weather.join(enabled, "location_id")
    w = Window.partitionBy("location_id", "forecast_time").orderBy(F.col("retrieved_at").desc(), F.col("weather_model"), *[F.col(r).asc_nulls_last() for r in READINGS])
    latest = j.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return latest.select("location_id", "forecast_time", "weather_model", "retrieved_at", *READINGS, "weather_code", "country_code", "aggregation_weight")


def country_weather(latest: DataFrame, sites: DataFrame) -> DataFrame:
    """Weight-averaged readings and indices per country and hour; Σw counts rows whose reading is NULL."""
    names = sites.select("location_id", "country_name")
    rows = latest.join(names, "location_id").select("*", *index_columns())
    w = F.col("aggregation_weight")
    total_w = F.sum(w)
    aggs = [F.max("retrieved_at").alias("retrieved_at")]
    for m in AVERAGED_READINGS + INDICES:
        aggs.append(F.when(total_w != 0, F.sum(F.col(m) * w) / total_w).alias(m))
    out = rows.groupBy("country_code", "country_name", "forecast_time").agg(*aggs)
    market_area = F.when(F.col("country_code") == "DE", F.lit("DE_LU")).otherwise(F.col("country_code"))
    return out.withColumn("market_area", market_area)


def weather_outlook(cw: DataFrame, now: datetime, hours: int = 24) -> DataFrame:
    window = cw.where((F.col("forecast_time") >= F.lit(now)) & (F.col("forecast_time") < F.lit(now + timedelta(hours=hours))))
    return window.groupBy("country_code").agg(
        F.max("wind_speed_80m_ms").alias("peak_wind_ms"),
        F.max("shortwave_radiation_wm2").alias("peak_radiation_wm2"),
        F.max("renewables_weather_index").alias("peak_renewables_index"),
        F.sum("precipitation_mm").alias("total_rain_mm"),
        F.avg("temperature_2m_c").alias("mean_temperature_c"),
    )


def weather_snapshot(latest: DataFrame, now: datetime) -> DataFrame:
    """Per location, the latest-vintage row nearest to ``now`` (the earlier of two equally near)."""
    dist = F.abs(F.unix_micros("forecast_time") - F.unix_micros(F.lit(now)))
    w = Window.partitionBy("location_id").orderBy(dist, F.col("forecast_time"))
    best = latest.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return best.select(
        "location_id", "forecast_time", "retrieved_at", "temperature_2m_c", "wind_speed_80m_ms", "shortwave_radiation_wm2", "weather_code"
    )


def weather_energy_panel(cw: DataFrame, load_da: DataFrame, res_forecast: DataFrame, prices_main: DataFrame) -> DataFrame:
    """Country weather beside the hour's load forecast, wind and solar forecasts and day-ahead price.

    Every market source is reduced to (map_code, hour) before the left
    joins onto the weather spine.
    """
    load_h = load_da.groupBy("map_code", hour_bucket("ts").alias("_h")).agg(F.avg("load_mw").alias("load_forecast_mw"))
    pt = F.col("production_type")
    per_ts = res_forecast.groupBy("map_code", "ts").agg(
        F.sum(F.when(pt.isin("Wind Onshore", "Wind Offshore"), F.col("day_ahead_mw"))).alias("_wind"),
        F.sum(F.when(pt == "Solar", F.col("day_ahead_mw"))).alias("_solar"),
    )
    res_h = per_ts.groupBy("map_code", hour_bucket("ts").alias("_h")).agg(
        F.avg("_wind").alias("wind_forecast_mw"), F.avg("_solar").alias("solar_forecast_mw")
    )
    price_h = prices_main.groupBy("map_code", hour_bucket("ts").alias("_h")).agg(F.avg("price").alias("price"))
    spine = cw.select(
        "country_code", "forecast_time", "temperature_2m_c", "wind_speed_80m_ms", "shortwave_radiation_wm2",
        F.col("market_area").alias("map_code"), hour_bucket("forecast_time").alias("_h"),
    )
    keys = ["map_code", "_h"]
    out = spine.join(load_h, keys, "left").join(res_h, keys, "left").join(price_h, keys, "left")
    return out.select(
        "country_code", "forecast_time", "temperature_2m_c", "wind_speed_80m_ms", "shortwave_radiation_wm2",
        "load_forecast_mw", "wind_forecast_mw", "solar_forecast_mw", "price",
    )


def vintage_envelope(weather: DataFrame, min_lead: int = 1, max_lead: int = 47) -> DataFrame:
    """Mean, min and max temperature over the vintages of each valid hour (leads 1..47 hours)."""
    rows = weather.dropDuplicates(["location_id", "weather_model", "retrieved_at", "forecast_time"])
    lead = (F.unix_seconds("forecast_time") - F.unix_seconds(F.date_trunc("hour", "retrieved_at"))) / 3600.0
    rows = rows.where((lead >= min_lead) & (lead <= max_lead))
    return rows.groupBy("location_id", "weather_model", "forecast_time").agg(
        F.countDistinct("retrieved_at").alias("vintages"),
        F.avg("temperature_2m_c").alias("mean_temperature_c"),
        F.min("temperature_2m_c").alias("min_temperature_c"),
        F.max("temperature_2m_c").alias("max_temperature_c"),
    )


def variable_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, min, mean and max per column, as one global aggregation expanded to rows."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n_{c}"), F.min(x).alias(f"_lo_{c}"), F.avg(x).alias(f"_m_{c}"), F.max(x).alias(f"_hi_{c}")]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("variable"),
                F.col(f"_n_{c}").alias("count"),
                F.col(f"_lo_{c}").alias("min"),
                F.col(f"_m_{c}").alias("mean"),
                F.col(f"_hi_{c}").alias("max"),
            )
            for c in columns
        ]
    )
    return one.select(F.inline(rows))
