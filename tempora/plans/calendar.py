"""The trading calendar (date dimension).

One row per day from a generated ``sequence`` (no recursion), with calendar
and April-to-March fiscal parts.  Closures are the fixed national holidays
plus every weekday, inside the span the price feed covers, on which no usable
price row exists.  Holidays are marked before the previous and next trading
days are linked, so the links skip them.  The calendar is bounded (about
11,000 days) and does not grow with the data, so its ordered windows run on
one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fixed national market holidays, as (month, day): 26 January, 15 August, 2 October.
FIXED_HOLIDAYS = [(1, 26), (8, 15), (10, 2)]


def trading_calendar(spark: SparkSession, prices: DataFrame, start: str = "2000-01-01",
                     end: str = "2030-12-31") -> DataFrame:
    """Calendar, fiscal and trading-day columns for every day in ``[start, end]``.

    A price row is usable when its date lies between ``start`` and the day it
    arrived; a weekday between the first and last usable dates with no usable
    row is a closure.
    """
    fixed = " OR ".join(f"(month(d) = {m} AND day(d) = {dd})" for m, dd in FIXED_HOLIDAYS)
    return spark.sql(f"""
        WITH days AS (SELECT explode(sequence(DATE'{start}', DATE'{end}', INTERVAL 1 DAY)) AS d),
        usable AS (SELECT DISTINCT price_date FROM {{p}}
                   WHERE price_date >= DATE'{start}' AND price_date <= to_date(arrived_at)),
        marked AS (
            SELECT d, dayofweek(d) IN (1, 7) AS is_weekend,
                   ({fixed}) OR coalesce(dayofweek(d) NOT IN (1, 7)
                                         AND d BETWEEN (SELECT min(price_date) FROM usable)
                                                   AND (SELECT max(price_date) FROM usable)
                                         AND u.price_date IS NULL, false) AS is_holiday
            FROM days LEFT JOIN usable u ON u.price_date = d),
        flagged AS (SELECT *, NOT is_weekend AND NOT is_holiday AS is_trading_day FROM marked)
        SELECT d AS calendar_date, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
               day(d) AS day_of_month, dayofweek(d) - 1 AS day_of_week, dayofyear(d) AS day_of_year,
               weekofyear(d) AS week_of_year, date_format(d, 'MMMM') AS month_name, date_format(d, 'EEEE') AS day_name,
               is_weekend, last_day(d) = d AS is_month_end,
               last_day(d) = d AND month(d) IN (3, 6, 9, 12) AS is_quarter_end,
               month(d) = 12 AND day(d) = 31 AS is_year_end,
               CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END AS fiscal_year,
               CAST(floor(((month(d) + 8) % 12) / 3) + 1 AS INT) AS fiscal_quarter,
               (month(d) + 8) % 12 + 1 AS fiscal_month,
               is_holiday, is_trading_day,
               max(CASE WHEN is_trading_day THEN d END) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS previous_trading_day,
               min(CASE WHEN is_trading_day THEN d END) OVER (ORDER BY d ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                   AS next_trading_day
        FROM flagged""", p=prices)


def calendar_summary(spark: SparkSession, calendar: DataFrame) -> DataFrame:
    return spark.sql("""
        SELECT fiscal_year, count(*) AS total_days, count_if(is_trading_day) AS trading_days,
               count_if(is_weekend) AS weekend_days
        FROM {c} GROUP BY GROUPING SETS ((fiscal_year), ())""", c=calendar)


def month_end_trading_days(spark: SparkSession, calendar: DataFrame) -> DataFrame:
    return spark.sql("""
        SELECT trunc(calendar_date, 'MM') AS month_start,
               max(CASE WHEN is_trading_day THEN calendar_date END) AS last_trading_day,
               count_if(is_trading_day) AS trading_days,
               month(trunc(calendar_date, 'MM')) IN (3, 6, 9, 12) AS is_quarter_end_month,
               min_by(fiscal_year, calendar_date) AS fiscal_year
        FROM {c} GROUP BY trunc(calendar_date, 'MM')""", c=calendar)
