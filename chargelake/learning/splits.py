"""Time-based train/test splits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from chargelake.functions.parsing import read_time
from chargelake.functions.times import start_of_day, shift_month
from chargelake.operators.filters import filter_changed_since

HORIZON_MONTHS = 3


def hold_out_last_year(
    df: DataFrame, timestamp_col: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test) 365 days before the run date, dropping unparseable timestamps."""
    cutoff = start_of_day(run_date - timedelta(days=365))
    return df.where(read_time(timestamp_col) < cutoff), filter_changed_since(
        df, timestamp_col, cutoff
    )


def get_horizon_start(run_date: date) -> date:
    """Return the start of the last three months in the full extract, which lags by one month."""
    return shift_month(run_date, -HORIZON_MONTHS - 1)
