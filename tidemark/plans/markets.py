"""Jobs that set futures prices side by side: over time, along the curve, and with power generation."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import curves as C
from tidemark.operators import summaries as S
from tidemark.plans.bars import front_month_continuous, load_clean_bars
from tidemark.plans.power import power_daily_stats
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

# Power series by the fuel they burn, and the product that prices it.
FUEL_OF_SERIES = {"Fossil gas": "NATGAS", "Fossil hard coal": "COAL", "Fossil oil": "FUELOIL"}


def product_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price index per product that follows its most active contract without jumping when the contract changes."""
    clean = load_clean_bars(spark, data_dir)
    return C.return_index(S.most_active_per_day(clean), clean)


def product_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fall of a product's return index below its earlier high."""
    return C.drawdowns(product_return_index(spark, data_dir))


def term_structure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest against next contract month per product and trade date."""
    return C.term_structure(load_clean_bars(spark, data_dir), read_table(spark, data_dir, "fuel_instruments"))


def crack_spread_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refining margins from the most active crude, gasoline and heating oil contracts."""
    return C.crack_spreads(front_month_continuous(spark, data_dir))


def generation_prices(daily: DataFrame, active: DataFrame, fuels: dict[str, str]) -> DataFrame:
    """Daily generation of some series beside the latest close of their fuel that was known that day.

    ``daily`` has ``country``, ``day``, ``series`` and ``mean_value``;
    ``active`` has one bar per product and trade date.
    """
    last_day = daily.agg(F.max("day")).first()[0]
    product = F.create_map(*map(F.lit, chain(*fuels.items())))[F.col("series")]
    closes = active.where(F.col("close").isNotNull() & F.col("product").isin(*fuels.values())).select(
        "product", F.col("trade_date").alias("price_date"), "close")
    return C.last_known(daily.withColumn("product", product), "day", closes, "product", "price_date", last_day).select(
        "country", "day", "series", "mean_value", "product", "price_date", "close")


def fuel_generation_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's daily gas, coal and oil generation beside the latest fuel price known that day."""
    burnt = power_daily_stats(spark, data_dir).where(F.col("series").isin(*FUEL_OF_SERIES)).select("country", "day", "series", "mean_value")
    # Written once: both the last day and the join read it, and parsing the responses is the expensive part.
    folder = new_run_dir(spark, "fuel_generation")
    burnt.write.parquet(folder)
    return generation_prices(spark.read.parquet(folder), front_month_continuous(spark, data_dir), FUEL_OF_SERIES)
