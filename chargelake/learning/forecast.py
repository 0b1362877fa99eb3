"""Three-month forecast of monthly incidents per maintenance lot.

Most lots have too few monthly incidents to estimate their own trend, so the forecast is top-down:
a recency-weighted linear trend is fitted to network totals and allocated by each lot's share.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.assets import get_assets_with_location, join_station_lot
from chargelake.entities.cases import get_recent_incidents
from chargelake.functions.parsing import read_time
from chargelake.functions.times import shift_month, utc_month
from chargelake.functions.values import sum_or_zero
from chargelake.learning.splits import HORIZON_MONTHS, get_horizon_start
from chargelake.sources.extracts import Extracts
from chargelake.sources.scratch import materialize

# Monthly exponential decay factors for weighting the trend fit and each lot's share.
_TREND_DECAY = 0.94
_SHARE_DECAY = 0.92


def _forecast_network_trend(monthly_totals: dict[int, int]) -> list[float]:
    """Forecast network-wide incidents for months 0, 1, ... from totals for months -1, -2, ..."""
    months = np.arange(min(monthly_totals, default=-1), 0)
    counts = [monthly_totals.get(month, 0) for month in months]
    coefficients = np.polyfit(
        months, counts, deg=min(1, len(months) - 1), w=_TREND_DECAY ** (-months / 2)
    )
    return np.polyval(coefficients, range(HORIZON_MONTHS)).clip(min=0).tolist()


def forecast_incidents_by_lot(
    incidents_df: DataFrame, stations_df: DataFrame, start: date
) -> DataFrame:
    """Return each lot's monthly forecasts from ``start``, with actual and prior-year counts."""
    month = F.months_between(utc_month(read_time("create_date__c")), F.lit(start)).cast(
        "int"
    )
    incident_months_df = incidents_df.select("asset_id", month.alias("month"))
    counts_df = materialize(
        join_station_lot(incident_months_df, stations_df)
        .groupBy("lote", "month")
        .count(),
        "lot-months",
    )

    monthly_totals = dict(
        counts_df.where("month < 0").groupBy("month").sum("count").collect()
    )
    total_weight = (
        sum(n * _SHARE_DECAY**-month for month, n in monthly_totals.items()) or 1.0
    )
    n, month = F.col("count"), F.col("month")
    share = F.sum(F.when(month < 0, n * F.pow(_SHARE_DECAY, -month))) / total_weight
    monthly_forecasts = (
        F.struct(
            F.lit(shift_month(start, offset)).alias("month_start"),
            sum_or_zero(F.when(month == offset, n)).alias("n_actual"),
            sum_or_zero(F.when(month == offset - 12, n)).alias("n_year_before"),
            (share * network_forecast).alias("forecast"),
        )
        for offset, network_forecast in enumerate(
            _forecast_network_trend(monthly_totals)
        )
    )
    lot_forecasts_df = counts_df.groupBy("lote").agg(
        F.when(share.isNotNull(), F.array(*monthly_forecasts)).alias("months")
    )
    return lot_forecasts_df.select("lote", F.inline("months"))


def forecast_lot_incidents(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Forecast each lot's monthly incidents and backtest against actuals."""
    source = Extracts(spark, source_dir)
    incidents_df = get_recent_incidents(source, run_date, any_asset=True)
    return forecast_incidents_by_lot(
        incidents_df, get_assets_with_location(source), get_horizon_start(run_date)
    )
