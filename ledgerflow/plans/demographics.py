"""Customer age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import age_band, age_years, date_from_millis
from ledgerflow.plans import sql_views as _v

UNKNOWN_BAND = "unknown"


def _today(now):
    return F.to_date(F.lit(now).cast("timestamp"))


def age_demographic(customers: DataFrame, now) -> DataFrame:
    """Customer events per age band as of the date of ``now``.

    Every event counts, including deletes, tombstones and invalid records;
    an unknown or negative age counts as '< 18'.  Columns: age_range, count.
    """
    birth = date_from_millis("birthdate")
    band = age_band(age_years(birth, _today(now)))
    return customers.groupBy(band.alias("age_range")).agg(F.count(F.lit(1)).alias("count"))


def with_age_band(customer_state: DataFrame, now) -> DataFrame:
    """Add ``age_range`` to live customers; unknown birth dates are 'unknown'."""
    band = age_band(age_years("birth_date", _today(now)), unknown_label=UNKNOWN_BAND)
    return customer_state.withColumn("age_range", band)


def age_demographic_current(customer_state: DataFrame, now) -> DataFrame:
    """Live customers per age band, each counted once.  Columns: age_range,
    customers."""
    return (
        with_age_band(customer_state, now)
        .groupBy("age_range")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


# DuckDB SQL over the archived feed tables stating the same result; the tests compare the two.
def age_band_sql(age: str, unknown: str = "< 18") -> str:
    """The age-band CASE expression over an integer age column."""
    return f"""(CASE WHEN {age} IS NULL THEN '{unknown}' WHEN {age} < 18 THEN '< 18'
  WHEN {age} < 25 THEN '18-25' WHEN {age} < 35 THEN '25-35' WHEN {age} < 45 THEN '35-45'
  WHEN {age} < 55 THEN '45-55' WHEN {age} < 65 THEN '55-65' WHEN {age} < 75 THEN '65-75'
  ELSE '75+' END)"""


def age_sql(birth_date: str, now: str) -> str:
    return f"CAST(floor((CAST({now} AS DATE) - {birth_date}) / 365.25) AS INTEGER)"


AGE_DEMOGRAPHIC_SQL = f"""
SELECT {age_band_sql(age_sql(_v.date_sql('birthdate'), _v.replay_clock('customer_feed')))} AS age_range,
  count(*) AS count
FROM {_v.CUSTOMERS} GROUP BY 1"""
