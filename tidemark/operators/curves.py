"""Price series that run across contracts: return indexes, drawdowns, futures curves and spreads.

All of these work on one row per product and trade date, so their windows
hold at most one row for each day of the calendar, however many bars there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Index values this close to each other, relative to their size, count as equal.
EQUAL = 1e-9


def return_index(active: DataFrame, clean: DataFrame, start: float = 100.0) -> DataFrame:
    """Index per product that follows its most active contract without jumping when the contract changes.

    ``active`` holds the most active bar per product and trade date, ``clean``
    all clean bars.  Each day's factor compares the close with the close of
    the same contract on the product's day before; it is 1 where there is none.
    """
    days = Window.partitionBy("product").orderBy("trade_date")
    followed = active.where("close > 0").select(
        "product", "trade_date", "instrument_id", "close", F.lag("trade_date").over(days).alias("_before"))
    earlier = clean.where("close > 0").select("instrument_id", F.col("trade_date").alias("_before"), F.col("close").alias("_close"))
    factors = followed.join(earlier, ["instrument_id", "_before"], "left").select(
        "product", "trade_date", "instrument_id", F.coalesce(F.col("close") / F.col("_close"), F.lit(1.0)).alias("factor"))
    return factors.withColumn("index_value", start * F.product("factor").over(days))


def drawdowns(index: DataFrame) -> DataFrame:
    """Every unbroken run of days on which a product's index lies below its earlier high.

    ``peak_date`` is the day before the run and ``recovery_date`` the day
    after it, null while the index is still below.
    """
    days = Window.partitionBy("product").orderBy("trade_date")
    high = F.max("index_value").over(days.rowsBetween(Window.unboundedPreceding, -1))
    value = F.col("index_value")
    marked = index.select("product", "trade_date", "index_value", high.alias("_high")).withColumn(
        "_below", F.coalesce(value < F.col("_high") * (1 - EQUAL), F.lit(False)))
    # A run and the day before it share a number: how many days so far were not below.
    runs = marked.withColumn("_run", F.count_if(~F.col("_below")).over(days))
    below = F.when(F.col("_below"), value)
    lowest = runs.withColumn("_lowest", F.min(below).over(Window.partitionBy("product", "_run")))
    found = lowest.groupBy("product", "_run").agg(
        F.min("trade_date").alias("peak_date"),
        F.min(F.when(below <= F.col("_lowest") * (1 + EQUAL), F.col("trade_date"))).alias("trough_date"),
        F.count(below).alias("days"), (F.min(below) / F.max(F.when(F.col("_below"), F.col("_high"))) - 1).alias("drawdown"))
    after = F.lead("peak_date").over(Window.partitionBy("product").orderBy("_run"))
    return found.withColumn("recovery_date", after).where("days > 0").select(
        "product", "peak_date", "trough_date", "recovery_date", "days", "drawdown")


def term_structure(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Nearest and next contract month per product and trade date, with their mean closes and the spread between them.

    Only months after the trade date count; months without a close are skipped.
    """
    months = instruments.select("instrument_id", "contract_month")
    curve = clean.where(F.col("close").isNotNull()).join(months, "instrument_id").where("contract_month > trade_date").groupBy(
        "product", "trade_date", "contract_month").agg(F.avg("close").alias("_m"))
    # A product has at most a few hundred contract months, so a day's curve is a short list.
    points = F.sort_array(F.collect_list(F.struct("contract_month", "_m")))
    near, following = F.get("_c", F.lit(0)), F.get("_c", F.lit(1))
    return curve.groupBy("product", "trade_date").agg(points.alias("_c")).where(F.size("_c") >= 2).select(
        "product", "trade_date", near["contract_month"].alias("near_month"), following["contract_month"].alias("next_month"),
        near["_m"].alias("near_close"), following["_m"].alias("next_close"), (following["_m"] - near["_m"]).alias("spread"))


def crack_spreads(active: DataFrame, gallons: int = 42) -> DataFrame:
    """Refining margins per barrel of crude on days with a close for crude, gasoline and heating oil.

    ``gasoline_crack`` turns a barrel into gasoline; ``crack_321`` turns three
    barrels into two of gasoline and one of heating oil.
    """
    def close(product: str):
        return F.max(F.when(F.col("product") == product, F.col("close")))

    sides = active.where(F.col("product").isin("CRUDE", "GASOLINE", "HEATOIL")).groupBy("trade_date").agg(
        close("CRUDE").alias("crude"), close("GASOLINE").alias("gasoline"), close("HEATOIL").alias("heatoil")).dropna()
    crude, gasoline, heatoil = (F.col(c) for c in ("crude", "gasoline", "heatoil"))
    return sides.withColumns({"gasoline_crack": gallons * gasoline - crude,
                              "crack_321": (2 * gallons * gasoline + gallons * heatoil - 3 * crude) / 3})


def last_known(rows: DataFrame, day: str, prices: DataFrame, key: str, price_day: str, last_day) -> DataFrame:
    """Each row with the latest price of its ``key`` on or before its ``day``.

    A price is valid from its day until the day before the next one, or until
    ``last_day``.  It is written out once per calendar day, so the join is on
    key and day: a few keys then spread over many tasks.
    """
    following = F.lead(price_day).over(Window.partitionBy(key).orderBy(price_day))
    until = F.coalesce(F.date_sub(following, 1), F.greatest(F.lit(last_day).cast("date"), F.col(price_day)))
    daily = prices.withColumn("_until", until).withColumn(
        day, F.explode(F.sequence(F.col(price_day), F.col("_until"), F.expr("INTERVAL 1 DAY")))).drop("_until")
    return rows.join(daily, [key, day], "left")
