"""DuckDB reference queries for the market reports."""

from tickertone.plans.sql import (
    FETCHES_CTE,
    QUOTES_CTE,
    RESPONSES_CTE,
    RETURNS_CTE,
    from_epoch,
    json_number,
)

ASSET_CATALOG = f"""
WITH {FETCHES_CTE}
SELECT coin_id, upper(coin_id) AS display_id, name, symbol,
       CASE WHEN count(fetch_id) = 0 THEN 'never_quoted'
            WHEN bool_or(watched) THEN 'tracked' ELSE 'unlisted' END AS status,
       count(DISTINCT timestamp) AS quote_count, count(DISTINCT timestamp::DATE) AS day_count,
       min(timestamp) AS first_quoted, max(timestamp) AS last_quoted
FROM (FROM fetches FULL JOIN (SELECT *, true AS watched FROM assets) USING (coin_id))
GROUP BY coin_id, name, symbol
"""

ASSET_SUMMARY = f"""
WITH {FETCHES_CTE}
SELECT count(*) AS asset_count,
       coalesce(string_agg(coin_id, ', ' ORDER BY last_date DESC NULLS LAST, coin_id), '')
           AS asset_list
FROM (SELECT coin_id, max(timestamp)::DATE AS last_date FROM fetches GROUP BY ALL)
"""

CURRENCY_QUOTES = f"""
WITH {RESPONSES_CTE}
SELECT snapshot_id, coin_id, currency, {json_number("entry", "currency")} AS price,
       {json_number("entry", "currency || '_market_cap'")} AS market_cap,
       {json_number("entry", "currency || '_24h_vol'")} AS volume_24h,
       {json_number("entry", "currency || '_24h_change'")} AS change_24h,
       {from_epoch(json_number("entry", "'last_updated_at'"))} AS timestamp
FROM (SELECT *, unnest(list_distinct(string_split(vs_currencies, ','))) AS currency FROM entries)
WHERE price IS NOT NULL
"""

COMBINED_QUOTES = f"""
WITH {FETCHES_CTE}, {RESPONSES_CTE},
feeds AS (
    SELECT *, 'quotes' AS feed FROM fetches
    UNION ALL BY NAME SELECT *, 'snapshots' AS feed FROM wide_fetches
)
SELECT coin_id, timestamp, price_usd, market_cap, volume_24h, feed,
       count(DISTINCT feed) OVER (PARTITION BY coin_id, timestamp) = 2 AS in_both
FROM feeds WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY coin_id, timestamp ORDER BY fetched_at DESC, feed, fetch_id DESC) = 1
"""

CANDLES = f"""
WITH {QUOTES_CTE}
SELECT coin_id, timestamp::DATE AS calc_date, first(price_usd ORDER BY timestamp) AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       last(price_usd ORDER BY timestamp) AS close_price,
       last(volume_24h ORDER BY timestamp) FILTER (volume_24h IS NOT NULL) AS close_volume,
       count(*) AS quote_count
FROM quotes GROUP BY ALL
"""

TIME_WEIGHTED_PRICES = f"""
WITH {QUOTES_CTE},
holdings AS (
    SELECT *, least(lead(timestamp) OVER (PARTITION BY coin_id ORDER BY timestamp),
                    timestamp + INTERVAL 6 HOUR) AS held_until
    FROM quotes
),
parts AS (
    SELECT *, date_diff('second', greatest(timestamp, calc_date::TIMESTAMP),
                        least(held_until, (calc_date + 1)::TIMESTAMP)) AS held
    FROM (SELECT *, unnest([timestamp::DATE, timestamp::DATE + 1]) AS calc_date FROM holdings)
)
SELECT coin_id, calc_date, sum(held)::BIGINT AS covered_seconds,
       sum(price_usd * held) / sum(held) AS weighted_price,
       avg(price_usd) FILTER (timestamp::DATE = calc_date) AS mean_price
FROM parts WHERE held > 0 GROUP BY ALL
"""

ROLLING_STATS = f"""
WITH {RETURNS_CTE}
SELECT r.coin_id, r.calc_date, r.price_usd, r.daily_return,
       avg(e.price_usd) FILTER (r.calc_date - e.calc_date < 7) AS average_7d,
       stddev_samp(e.daily_return) FILTER (r.calc_date - e.calc_date < 30) AS volatility_30d,
       r.price_usd / max(e.price_usd) - 1 AS drawdown
FROM returns r JOIN returns e ON e.coin_id = r.coin_id AND e.calc_date <= r.calc_date
GROUP BY r.coin_id, r.calc_date, r.price_usd, r.daily_return
"""

TOP_MOVERS = f"""
WITH {RETURNS_CTE}
SELECT calc_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY calc_date, daily_return > 0
                          ORDER BY abs(daily_return) DESC, coin_id)::INT AS place,
       coin_id, price_usd, daily_return
FROM returns WHERE daily_return <> 0 QUALIFY place <= 5
"""

CAP_WEIGHTED_INDEX = f"""
WITH {RETURNS_CTE},
weights AS (
    SELECT coin_id, timestamp::DATE + 1 AS calc_date, avg(market_cap) AS weight
    FROM quotes WHERE market_cap > 0 GROUP BY ALL
),
dates AS (
    SELECT calc_date, count(*) AS member_count,
           sum(weight * daily_return) / sum(weight) AS index_return,
           first(coin_id ORDER BY weight DESC, coin_id) AS top_coin_id,
           max(weight) / sum(weight) AS top_share
    FROM returns JOIN weights USING (coin_id, calc_date)
    WHERE daily_return IS NOT NULL GROUP BY ALL
)
SELECT calc_date, member_count, index_return,
       100 * product(1 + index_return) OVER (ORDER BY calc_date) AS index_level,
       top_coin_id, top_share
FROM dates
"""
