"""Exchange rates: quote cleaning and conversion of payment amounts to KRW.

Quotes are few next to payments and don't grow with them, so they are sent to all
tasks, and payments are converted where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.times import PLAIN_DATE, PLAIN_TIME

BASE_CURRENCY = "KRW"


def _usable(rates: DataFrame) -> DataFrame:
    return rates.where(F.col("exchange_rate").isNotNull() & (F.col("exchange_rate") > 0))


def _rate_one(currency: Column, base_currency: str | None) -> Column:
    if base_currency is None:
        return F.lit(False)
    return F.coalesce(currency == F.lit(base_currency), F.lit(False))


def convert_same_day(
    staged_trx: DataFrame,
    staged_rates: DataFrame,
    one_per_day: bool = False,
    base_currency: str | None = None,
) -> DataFrame:
    """Join each payment to the quotes of its currency on the same UTC day.

    By default every quote of that day matches, so a payment with k quotes
    gives k rows, and one without gives one row with NULL rate.  With
    ``one_per_day`` only the day's latest quote counts (latest fetch winning),
    so each payment gives exactly one row.  ``base_currency`` gets rate 1.
    """
    rates = staged_rates.select(
        F.col("currency_code"), F.to_date("rate_at_utc").alias("_rate_date"),
        "rate_at_utc", "extracted_at", "exchange_rate",
    )
    if one_per_day:
        rates = rates.groupBy("currency_code", "_rate_date").agg(
            F.max_by("exchange_rate", F.struct("rate_at_utc", "extracted_at")).alias("exchange_rate")
        )
    rates = rates.select("currency_code", "_rate_date", "exchange_rate")
    trx = staged_trx.withColumn("_trx_date", F.to_date("trx_at_utc"))
    cond = (trx["currency"] == rates["currency_code"]) & (trx["_trx_date"] == rates["_rate_date"])
    rate = F.when(_rate_one(F.col("currency"), base_currency), F.lit(1.0)).otherwise(F.col("exchange_rate"))
    return (
        trx.join(F.broadcast(rates), cond, "left")
        .withColumn("exchange_rate", rate)
        .withColumn("amount_krw", F.col("amount") * F.col("exchange_rate"))
        .drop("currency_code", "_rate_date", "_trx_date")
    )


def quote_intervals(staged_rates: DataFrame) -> DataFrame:
    """Validity interval of each usable quote: from its time to the next quote's.

    One quote per (code, time), the latest fetch winning.  The window runs
    over quotes only, partitioned by currency.
    """
    latest = (
        _usable(staged_rates)
        .where(F.col("rate_at_utc").isNotNull())
        .groupBy("currency_code", "rate_at_utc")
        .agg(F.max_by("exchange_rate", "extracted_at").alias("exchange_rate"))
    )
    w = Window.partitionBy("currency_code").orderBy("rate_at_utc")
    return latest.withColumn("valid_to", F.lead("rate_at_utc").over(w))


def convert_as_of(
    staged_trx: DataFrame,
    staged_rates: DataFrame,
    base_currency: str | None = None,
) -> DataFrame:
    """Convert each payment at the latest quote at or before its time.

    Never a later quote, so no look-ahead.  The range condition becomes an
    equi-join on (currency, day) by spreading each quote's validity interval
    over the days it covers.  A currency's last quote is valid without end; it is
    joined by currency alone, as the closing rate.  One output row per staged row.
    ``base_currency`` (such as KRW) converts at rate 1.
    """
    intervals = quote_intervals(staged_rates)
    trx = staged_trx.withColumn("_trx_date", F.to_date("trx_at_utc"))
    days = intervals.where(F.col("valid_to").isNotNull()).withColumn(
        "_day", F.explode(F.sequence(F.to_date("rate_at_utc"), F.to_date("valid_to")))
    )
    closing = intervals.where(F.col("valid_to").isNull()).select(
        F.col("currency_code").alias("_code"), F.col("rate_at_utc").alias("_closed_at"), F.col("exchange_rate").alias("_closing")
    )
    cond = (
        (trx["currency"] == days["currency_code"])
        & (trx["_trx_date"] == days["_day"])
        & (days["rate_at_utc"] <= trx["trx_at_utc"])
        & (trx["trx_at_utc"] < days["valid_to"])
    )
    one = _rate_one(F.col("currency"), base_currency)
    closed = F.col("trx_at_utc") >= F.col("_closed_at")
    # There is one closing rate for each of the world's currencies.
    return (
        trx.join(F.broadcast(days), cond, "left")
        .join(F.broadcast(closing), F.col("currency") == F.col("_code"), "left")
        .withColumn("exchange_rate", F.when(one, F.lit(1.0)).when(closed, F.col("_closing")).otherwise(F.col("exchange_rate")))
        .withColumn("rate_at_utc", F.when(one, F.lit(None)).when(closed, F.col("_closed_at")).otherwise(F.col("rate_at_utc")))
        .withColumn("amount_krw", F.col("amount") * F.col("exchange_rate"))
        .drop("currency_code", "valid_to", "_day", "_trx_date", "_code", "_closed_at", "_closing")
    )


def clean_code(code) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.trim(c))


def fx_quote_latest(staged_rates: DataFrame) -> DataFrame:
    """One clean quote per currency and quote time, the latest fetch winning."""
    return (
        _usable(staged_rates.withColumn("currency_code", clean_code("currency_code")))
        .groupBy("currency_code", "rate_at_utc")
        .agg(F.max_by(F.struct("exchange_rate", "extracted_at"), "extracted_at").alias("_q"))
        .select("currency_code", "rate_at_utc", "_q.exchange_rate", "_q.extracted_at")
    )


def fx_daily_rates(latest_quotes: DataFrame) -> DataFrame:
    """Open, close, low and high rate per currency and UTC day; quotes without a valid time have no day."""
    return (
        latest_quotes.where(F.col("rate_at_utc").isNotNull())
        .withColumn("rate_date", F.to_date("rate_at_utc"))
        .groupBy("currency_code", "rate_date")
        .agg(
            F.min_by("exchange_rate", "rate_at_utc").alias("open_rate"),
            F.max_by("exchange_rate", "rate_at_utc").alias("close_rate"),
            F.min("exchange_rate").alias("low_rate"),
            F.max("exchange_rate").alias("high_rate"),
            F.count_distinct("rate_at_utc").alias("quotes"),
        )
    )


def fx_quote_problems(raw_rates: DataFrame) -> DataFrame:
    """Quotes that break a rule, each with the first rule broken.

    ``revised``: another fetch of the same code and quote time carries a
    different positive rate and was fetched later.  Fetches of one quote are
    few, so the window over (code, quote time) stays small.
    """
    fetches = F.collect_list(F.struct("exchange_rate", "extracted_at")).over(
        Window.partitionBy("currency_code", "base_date")
    )
    rate = F.col("exchange_rate")
    revised = F.exists(
        F.col("_fetches"),
        lambda f: (f["exchange_rate"] > 0) & (f["exchange_rate"] != rate) & (f["extracted_at"] > F.col("extracted_at")),
    )
    bad_time = ~(F.col("base_date").rlike(PLAIN_TIME) | F.col("base_date").rlike(PLAIN_DATE))
    reason = (
        F.when(rate.isNull(), "null_rate")
        .when(rate <= 0, "non_positive_rate")
        .when(~F.coalesce(F.col("currency_code").rlike("^[A-Z]{3}$"), F.lit(False)), "bad_code")
        .when(F.coalesce(bad_time, F.lit(True)), "bad_time")
        .when(F.coalesce(revised, F.lit(False)), "revised")
    )
    return (
        raw_rates.withColumn("_fetches", fetches)
        .select(*raw_rates.columns, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def rate_coverage(staged_trx: DataFrame, staged_rates: DataFrame, base_currency: str = BASE_CURRENCY) -> DataFrame:
    """Per currency and day, payments that have and lack a same-day quote."""
    quoted = staged_rates.select(
        F.col("currency_code").alias("_code"), F.to_date("rate_at_utc").alias("_day"), F.lit(True).alias("_quoted")
    ).distinct()
    trx = staged_trx.where(~F.coalesce(F.col("currency") == F.lit(base_currency), F.lit(False)))
    trx = trx.withColumn("trx_date", F.to_date("trx_at_utc"))
    joined = trx.join(
        quoted, (F.col("currency") == F.col("_code")) & (F.col("trx_date") == F.col("_day")), "left"
    )
    return (
        joined.groupBy("currency", "trx_date")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.coalesce(F.col("_quoted"), F.lit(False))).alias("with_rate"),
        )
        .withColumn("without_rate", F.col("payments") - F.col("with_rate"))
    )
