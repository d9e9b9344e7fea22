"""DuckDB reference queries for the jobs in ``dates_and_rates``."""

from snapstrata.jobs.common_sql import latest_rows_sql
from snapstrata.retail import FX

VALID_RATES = f"(SELECT * FROM {latest_rows_sql(FX)} WHERE isfinite(exchange_rate) AND exchange_rate > 0)"

NEXT_CALENDAR_DAYS = """
WITH days AS (SELECT (SELECT max(calendar_date) FROM calendar_snapshots) + range::INT AS day FROM range(1, 32))
SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day AS calendar_date, year(day)::INT AS year_number,
    'Q' || quarter(day) || '-' || year(day) AS year_quarter,
    (year(day) * 100 + quarter(day))::INT AS year_quarter_number, quarter(day)::INT AS quarter_number,
    strftime(day, '%B %Y') AS year_month_name, strftime(day, '%b %Y') AS year_month_short,
    strftime(day, '%Y%m')::INT AS year_month_number, strftime(day, '%B') AS month_name,
    strftime(day, '%b') AS month_short, month(day)::INT AS month_number, strftime(day, '%A') AS day_of_week,
    strftime(day, '%a') AS day_of_week_short, (dayofweek(day) + 1)::INT AS day_of_week_number,
    (isodow(day) < 6)::INT AS working_day, (isodow(day) < 6)::INT AS working_day_number
FROM days WHERE day IS NOT NULL
"""

NEXT_DAY_RATES = f"""
SELECT rate_date + 1 AS rate_date, from_currency, to_currency, exchange_rate
FROM (SELECT * FROM {latest_rows_sql(FX)} QUALIFY rate_date = max(rate_date) OVER ())
"""

DAILY_RATES = f"""
WITH quotes AS {VALID_RATES},
days AS (
    SELECT from_currency, to_currency,
        unnest(generate_series(min(rate_date), (SELECT max(rate_date) FROM quotes), INTERVAL 1 DAY))::DATE AS rate_date
    FROM quotes GROUP BY from_currency, to_currency)
SELECT days.rate_date, from_currency, to_currency, exchange_rate, quotes.rate_date AS quoted_date,
    quotes.rate_date < days.rate_date AS is_filled
FROM days ASOF JOIN quotes USING (from_currency, to_currency, rate_date)
"""
