"""High-volume weekday futures bars and the side-by-side close pivot.

Steps, in this order:

1. one volume threshold, the baseline product's 75th-percentile volume,
   learned before any weekday filtering and applied to every product;
2. keep bars above it whose trade date is a weekday;
3. add price range, intraday return and a seven-row moving average of close
   per instrument;
4. save the filtered bars, and pivot the mean close per trade date into one
   column per listed product, saved and read back.

Each job saves its result under the ``table`` name it is given, replacing it
on a rerun, or else in a new database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as B
from tidemark.operators import summaries as S
from tidemark.operators import timeseries as T
from tidemark.plans.bars import BASELINE_PRODUCT, product_codes, raw_bars, volume_threshold
from tidemark.plans.catalog import save_result

# Row order of an instrument's bars for the moving average: trade date, then
# load time, then the remaining columns so that the order is total.
MA_ORDER = ["Date", "loaded_at", "source_file", "close", "open", "high", "low", "volume", "product"]

FILTERED_COLUMNS = [
    "instrument_id", "product", "Date", "open", "high", "low", "close", "volume",
    "source_file", "loaded_at", "Price_Range", "Daily_Return", "7D_MA_Close",
]


def high_volume_weekdays(raw: DataFrame, threshold) -> DataFrame:
    """Raw bars above the threshold on weekdays, with ``Date`` parsed to a date."""
    kept = B.weekday_rows(B.with_trade_date(B.above_volume(raw.select(*B.RAW_COLUMNS), threshold)))
    return kept.drop("Date").withColumnRenamed("trade_date", "Date")


def filtered_bars(raw: DataFrame, threshold) -> DataFrame:
    """High-volume weekday bars with range, return and the seven-row moving average."""
    kept = B.with_range_return(high_volume_weekdays(raw, threshold))
    ma = T.moving_average(kept, "close", 7, partition=["instrument_id"], order=MA_ORDER, out="7D_MA_Close", stretch="quarter")
    return ma.select(*FILTERED_COLUMNS)


def close_pivot(filtered: DataFrame, products: list) -> DataFrame:
    """Mean close per trade date, one column per product code, rounded to 2 places."""
    return S.pivot_mean(filtered, "Date", "product", "close", products, places=2)


def futures_filtered(spark: SparkSession, data_dir: str, baseline: str = BASELINE_PRODUCT,
                     exact: bool = True, provider: str = "parquet", table: str | None = None) -> DataFrame:
    """Filtered bars of every product, saved as a table and read back."""
    raw = raw_bars(spark, data_dir)
    t = volume_threshold(raw, baseline, exact=exact)
    return save_result(filtered_bars(raw, t), "futures_filtered", table, provider)


def futures_close_pivot(spark: SparkSession, data_dir: str, baseline: str = BASELINE_PRODUCT,
                        exact: bool = True, provider: str = "parquet", table: str | None = None) -> DataFrame:
    """Flagship: the close pivot over high-volume weekday bars, saved and read back.

    The moving average plays no part in the pivot, so it is not computed here.
    """
    raw = raw_bars(spark, data_dir)
    t = volume_threshold(raw, baseline, exact=exact)
    kept = high_volume_weekdays(raw, t).select("Date", "product", "close")
    pivot = close_pivot(kept, product_codes(spark, data_dir))
    return save_result(pivot, "high_volume_closes", table, provider)


# Product codes and the ticker labels the side-by-side comparison shows them under.
TICKERS = {"CRUDE": "Crude", "GASOLINE": "Gasoline"}


def ticker_union(kept: DataFrame, tickers: dict[str, str]) -> DataFrame:
    """Label each product's bars with its ticker and concatenate them by column name."""
    out = None
    for product, ticker in tickers.items():
        part = B.with_label(kept.where(F.col("product") == product), "Ticker", ticker).select("Date", "Ticker", "close")
        out = part if out is None else B.union_by_name(out, part)
    return out


def crude_gasoline_ticker_pivot(spark: SparkSession, data_dir: str, tickers: dict[str, str] | None = None,
                                baseline: str = BASELINE_PRODUCT, exact: bool = True,
                                provider: str = "parquet", table: str | None = None) -> DataFrame:
    """Crude and gasoline closes side by side, one column per ticker label.

    The same high-volume weekday bars as the product pivot, but each product
    is first tagged with a literal ticker label and the labelled sets are
    combined by name before pivoting, as a two-instrument comparison is
    usually built; saved as a table and read back.
    """
    tickers = tickers or TICKERS
    raw = raw_bars(spark, data_dir)
    t = volume_threshold(raw, baseline, exact=exact)
    labelled = ticker_union(high_volume_weekdays(raw, t), tickers)
    pivot = S.pivot_mean(labelled, "Date", "Ticker", "close", list(tickers.values()), places=2)
    return save_result(pivot, "ticker_close_pivot", table, provider)
