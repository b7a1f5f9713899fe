"""Exchange-rate payloads: JSON responses of a rates service, in units of each
currency per 1 unit of the base currency (AZN)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.cleaning import RATE

PAYLOAD_SCHEMA = "struct<base:string, date:string, rates:map<string,double>>"


def _code(k: Column) -> Column:
    """Currency code with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(k, r"^\s+|\s+$", ""))


def rate_to_base(rate: Column) -> Column:
    """Base units per currency unit: 1/rate rounded half to even to 6 places, 0 if rate <= 0."""
    return (
        F.when(rate > 0, F.bround(F.lit(1.0) / rate, 6))
        .otherwise(F.lit(0.0))
        .cast(RATE)
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Adds `parsed`: base, date and `entries`, the rates as an array of
    (currency_code, rate_from_azn) with normalised codes. Two entries of one
    payload that normalise to the same code fail the job."""
    parsed = F.from_json("payload", PAYLOAD_SCHEMA)
    entries = F.transform(
        F.map_entries(parsed["rates"]),
        lambda e: F.struct(_code(e["key"]).alias("currency_code"), e["value"].alias("rate_from_azn")),
    )
    codes = F.transform(entries, lambda e: e["currency_code"])
    checked = F.when(
        F.size(F.array_distinct(codes)) != F.size(codes),
        F.raise_error(F.lit("exchange-rate payload repeats a currency code")),
    ).otherwise(entries)
    return payloads.withColumn(
        "parsed",
        F.struct(parsed["base"].alias("base"), parsed["date"].alias("date"), checked.alias("entries")),
    )


def explode_rates(parsed: DataFrame, *keep) -> DataFrame:
    """One row per rates entry with currency_code, rate_from_azn and rate_to_azn."""
    return (
        parsed.select(*keep, F.inline("parsed.entries"))
        .withColumn("rate_to_azn", rate_to_base(F.col("rate_from_azn")))
    )


def newest_payload(payloads: DataFrame) -> DataFrame:
    """The response with the greatest fetched_at (ties: greatest payload text), as
    a single global max aggregate."""
    newest = F.max(F.struct("fetched_at", "payload", *[c for c in payloads.columns
                                                       if c not in ("fetched_at", "payload")]))
    return payloads.agg(newest.alias("_n")).select("_n.*").where(F.col("fetched_at").isNotNull())


def fx_rates(payloads: DataFrame) -> DataFrame:
    """Rates of the newest response: currency_code, rate_from_azn, rate_to_azn and
    _source_name. Missing or empty rates fail the job."""
    newest = parse_payloads(newest_payload(payloads))
    checked = newest.withColumn(
        "parsed",
        F.when(
            F.coalesce(F.size("parsed.entries"), F.lit(0)) <= 0,
            F.raise_error(F.lit("exchange-rate payload has no rates")),
        ).otherwise(F.col("parsed")),
    )
    return explode_rates(checked, F.col("source_url").alias("_source_name"))


def fx_rate_history(payloads: DataFrame) -> DataFrame:
    """Every stored response parsed into dated rates per currency."""
    parsed = parse_payloads(payloads)
    return explode_rates(
        parsed, "fetched_at", F.col("parsed.date").cast("date").alias("rate_date")
    ).select("fetched_at", "rate_date", "currency_code", "rate_from_azn", "rate_to_azn")
