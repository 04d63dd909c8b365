"""Batch jobs over the daily futures bar table (``fuel_bars``).

Each public function takes a session and the folder holding the tables and
returns a DataFrame; the ones that persist results write under the shared
folder named by ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import lenient_trade_date
from tidemark.operators import bars as B
from tidemark.operators import keyed as K
from tidemark.operators import summaries as S
from tidemark.operators import timeseries as T
from tidemark.operators.impute import impute
from tidemark.operators.quantiles import approx_quantile, exact_quantile
from tidemark.plans.catalog import replace_table
from tidemark.session import fresh_database, new_run_dir
from tidemark.sources.tables import read_table

# Volume quantile used for the high-volume threshold, and the product it is
# learned from.
THRESHOLD_QUANTILE = Fraction(3, 4)
BASELINE_PRODUCT = "CRUDE"


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fuel_bars")


def load_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated bars (latest delivery per instrument and trade date)."""
    return B.clean_bars(raw_bars(spark, data_dir))


# --- ingestion --------------------------------------------------------------

def ingest_bars(raw: DataFrame, table: str) -> DataFrame:
    """Validate raw bars into the clean ``table``, partitioned by trade date.

    Rejected rows go to ``<table>_rejected`` with their reason.  A rerun, also
    after a stop, replaces both with the result for ``raw``.
    """
    replace_table(B.rejected_rows(raw.select(*B.RAW_COLUMNS)), f"{table}_rejected")
    return replace_table(B.clean_bars(raw).select(*B.CLEAN_COLUMNS), table, partition_by=["trade_date"])


def fuel_bars_ingest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Clean bar table, partitioned by trade date and read back; in a new database unless named."""
    return ingest_bars(raw_bars(spark, data_dir), table or f"{fresh_database(spark, 'bars')}.clean_bars")


# --- row-level queries over raw bars -----------------------------------------

def parse_bar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text with its lenient trade date."""
    d = raw_bars(spark, data_dir).select("Date").distinct()
    return d.withColumn("trade_date", lenient_trade_date("Date"))


def bar_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every distinct readable trade date."""
    d = raw_bars(spark, data_dir).select(lenient_trade_date("Date").alias("trade_date")).where(
        F.col("trade_date").isNotNull()).distinct()
    td = F.col("trade_date")
    return d.select(td, F.year(td).alias("Year"), F.month(td).alias("Month"),
                    F.dayofmonth(td).alias("Day"), F.dayofweek(td).alias("day_of_week"))


def bar_range_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar with its price range and intraday return."""
    cols = ["instrument_id", "product", "Date", "open", "high", "low", "close", "volume", "loaded_at"]
    return B.with_range_return(raw_bars(spark, data_dir).select(*cols))


def weekday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars whose trade date falls Monday to Friday."""
    return B.weekday_rows(B.with_trade_date(raw_bars(spark, data_dir)))


def bar_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` raw rows."""
    return raw_bars(spark, data_dir).limit(n)


def map_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw bar's volume doubled and plus ten, one output row per input row."""
    return B.volume_arithmetic(raw_bars(spark, data_dir))


def filter_even_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars whose volume is an even number."""
    return B.even_volume(raw_bars(spark, data_dir))


def bars_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRUDE and GASOLINE bars concatenated by column name, duplicates kept."""
    raw = raw_bars(spark, data_dir)
    left = raw.where(F.col("product") == "CRUDE").select("Date", "product", "close")
    right = raw.where(F.col("product") == "GASOLINE").select("close", "Date", "product")
    return B.union_by_name(left, right)


def schema_report(spark: SparkSession, data_dir: str, table: str = "fuel_bars") -> DataFrame:
    """The read schema of a table as rows: position, name, type, nullable."""
    schema = read_table(spark, data_dir, table).schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per source file."""
    return S.quality_report(raw_bars(spark, data_dir), lenient_trade_date("Date"))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars re-delivered with a different close."""
    return S.revisions(B.with_trade_date(raw_bars(spark, data_dir)))


# --- keyed operators over raw bars --------------------------------------------

def join_bars_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars joined to instruments by id (null-safe, repeated keys multiply)."""
    bars = raw_bars(spark, data_dir).select("instrument_id", "product", "Date", "close")
    inst = read_table(spark, data_dir, "fuel_instruments").select("instrument_id", "symbol", "hub")
    j = K.join_by_key(bars, inst, "instrument_id")
    return j.select(F.col("l.instrument_id").alias("instrument_id"), "r.symbol", "r.hub",
                    "l.product", "l.Date", "l.close")


def reduce_sum_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume over all raw bars with the row count; null total for no volume."""
    return K.reduce_sum(raw_bars(spark, data_dir), "volume", out="total_volume")


def reduce_by_key_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume per product over the raw bars."""
    return K.reduce_by_key(raw_bars(spark, data_dir), "product", "volume", out="total_volume")


def group_by_key_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every close of each instrument as one ordered list."""
    return K.group_by_key(raw_bars(spark, data_dir), "instrument_id", "close",
                          order=["loaded_at", "Date", "close"], out="closes")


def instruments_per_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct instruments per product and month."""
    dated = B.with_trade_date(raw_bars(spark, data_dir)).where(F.col("trade_date").isNotNull())
    return K.distinct_count_approx(
        dated, ["product", F.trunc("trade_date", "month").alias("month")], "instrument_id",
        rsd=0.01, out="instruments")


# --- quantiles, thresholds and imputation ---------------------------------------

def volume_quantile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 75th-percentile volume per product."""
    q = exact_quantile(raw_bars(spark, data_dir), ["product"], "volume", THRESHOLD_QUANTILE, out="volume_p75")
    return q.select("product", "n", "volume_p75")


def volume_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 75th-percentile volume per product (rank error 0.05)."""
    return approx_quantile(raw_bars(spark, data_dir), ["product"], "volume", 0.75, 0.05, out="volume_p75")


def volume_threshold(raw: DataFrame, baseline: str = BASELINE_PRODUCT, exact: bool = True,
                     rank_error: float = 0.05):
    """The baseline product's 75th-percentile volume, or None if it has no volume.

    One scalar reaches the driver and comes back as a literal, so the later
    ``volume > t`` filter is pushed into the Parquet scan.
    """
    base = raw.where(F.col("product") == F.lit(baseline)).select("product", "volume")
    if exact:
        rows = exact_quantile(base, ["product"], "volume", THRESHOLD_QUANTILE, out="t").collect()
    else:
        rows = approx_quantile(base, ["product"], "volume", float(THRESHOLD_QUANTILE), rank_error, out="t").collect()
    return rows[0]["t"] if rows else None


def bars_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of every product above the baseline's exact 75th-percentile volume."""
    raw = raw_bars(spark, data_dir)
    return B.above_volume(raw, volume_threshold(raw, exact=True))


def impute_median_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars with missing open, close and volume filled by the product's exact lower median."""
    return impute(raw_bars(spark, data_dir), "product", ["open", "close", "volume"], "median")


def impute_mean_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars with missing open, close and volume filled by the product's mean (volume truncated)."""
    return impute(raw_bars(spark, data_dir), "product", ["open", "close", "volume"], "mean")


# --- analytics over clean bars ------------------------------------------------------

def moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving average of close per instrument over clean bars, rounded to 2 places."""
    clean = load_clean_bars(spark, data_dir).select("instrument_id", "trade_date", "close")
    return T.moving_average(clean)


def moving_average_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-row moving average as a trading rule on every contract, against simply holding it."""
    return T.moving_average_rule(load_clean_bars(spark, data_dir))


def instrument_bar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars and the instrument list held against each other."""
    return S.instrument_check(load_clean_bars(spark, data_dir), read_table(spark, data_dir, "fuel_instruments"))


def rolling_volatility_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bar sample standard deviation of daily log returns per instrument (not annualised)."""
    clean = load_clean_bars(spark, data_dir).select("instrument_id", "trade_date", "close")
    return T.rolling_volatility(clean, 20).select("instrument_id", "trade_date", "log_return", "vol_20")


def price_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars whose log return lies more than four population sd from the instrument's mean."""
    clean = load_clean_bars(spark, data_dir).select("instrument_id", "trade_date", "close")
    return T.spike_flags(clean, 4.0).select("instrument_id", "trade_date", "log_return", "z")


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each instrument's history: consecutive clean bars more than four days apart."""
    clean = load_clean_bars(spark, data_dir).select("instrument_id", "trade_date")
    return T.gaps(clean, 4)


def monthly_ohlc_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly open, high, low, close, volume and bar count per instrument from clean bars."""
    return T.monthly_ohlc(load_clean_bars(spark, data_dir))


def close_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of close against calendar day per instrument (price units per day)."""
    return T.trend_slope(load_clean_bars(spark, data_dir))


def product_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and trade date: active instruments, total volume, mean close, extremes."""
    clean = B.clean_bars(raw_bars(spark, data_dir))
    return S.daily_product_summary(clean)


def front_month_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous series per product from its most traded contract on each trade date."""
    clean = B.clean_bars(raw_bars(spark, data_dir))
    return S.most_active_per_day(clean)


def top_instruments_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten instruments of each product with the largest total clean-bar volume."""
    clean = load_clean_bars(spark, data_dir)
    return S.top_n_by_total(clean, "product", "instrument_id", "volume", 10, "total_volume")


def product_codes(spark: SparkSession, data_dir: str) -> list:
    """Product codes of the product list, in list order (a fixed-size table)."""
    return S.labels_in_order(read_table(spark, data_dir, "fuel_products"), "product")


def close_pivot_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close per trade date, one column per listed product."""
    clean = B.clean_bars(raw_bars(spark, data_dir))
    return S.pivot_mean(clean, "trade_date", "product", "close", product_codes(spark, data_dir),
                        places=2, row_key_out="Date")


def product_close_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily mean closes between every pair of products in the bars.

    The daily means (one row per product and date) are written once, so the
    product list and the correlations both read that small table instead of
    cleaning the bars twice.
    """
    clean = B.clean_bars(raw_bars(spark, data_dir))
    daily = clean.groupBy("product", "trade_date").agg(F.avg("close").alias("m"))
    path = new_run_dir(spark, "daily_means")
    daily.write.parquet(path)
    return S.pairwise_correlation(spark.read.parquet(path), "trade_date", "product", "m")
