"""DuckDB SQL queries for the expected streaming output tables after all input is processed."""

from tickertone.plans.sql import (
    FETCHES_CTE,
    QUALIFY_LATEST_FETCH,
    NEWS_CTE,
    SIGHTINGS_CTE,
    build_mentions_query,
)

_USABLE_QUOTES_CTE = f"{FETCHES_CTE}, usable AS (FROM fetches WHERE timestamp IS NOT NULL AND price_usd > 0)"

QUOTE_BOARD = f"""
WITH {_USABLE_QUOTES_CTE}
SELECT coin_id, name, timestamp, price_usd, market_cap, volume_24h, change_24h
FROM usable LEFT JOIN assets USING (coin_id)
QUALIFY row_number() OVER (
    PARTITION BY coin_id ORDER BY timestamp DESC, fetched_at DESC, fetch_id DESC) = 1
"""

NEXT_QUOTES = f"""
WITH {_USABLE_QUOTES_CTE}, {SIGHTINGS_CTE},
seen AS (SELECT DISTINCT headline_id, title, timestamp AS seen_at FROM sightings),
quotes AS (FROM usable {QUALIFY_LATEST_FETCH})
SELECT headline_id, m.coin_id, seen_at,
       if(q.timestamp <= seen_at + INTERVAL 1 HOUR, q.timestamp, NULL) AS quoted_at,
       if(quoted_at IS NULL, NULL, q.price_usd) AS price_usd
FROM ({build_mentions_query("seen")}) m
ASOF LEFT JOIN quotes q ON m.coin_id = q.coin_id AND seen_at < q.timestamp
"""

SLIDING_SENTIMENT = f"""
WITH {NEWS_CTE}
SELECT date_trunc('hour', timestamp) - to_hours(hours_back) AS window_start,
       window_start + INTERVAL 6 HOUR AS window_end, count(*) AS news_count,
       count(*) FILTER (sentiment_score > 0) AS positive_count,
       count(*) FILTER (sentiment_score < 0) AS negative_count,
       avg(sentiment_score) AS sentiment_index
FROM news, range(6) steps(hours_back) GROUP BY window_start
"""

HEADLINE_SESSIONS = f"""
WITH {SIGHTINGS_CTE},
marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY source, title ORDER BY timestamp)
                          + INTERVAL 2 HOUR AS returned
    FROM (SELECT DISTINCT source, title, timestamp FROM sightings WHERE title IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (returned) OVER (PARTITION BY source, title ORDER BY timestamp)
               AS stay_no
    FROM marked
)
SELECT source, title, min(timestamp) AS stay_start, max(timestamp) AS stay_end,
       count(*) AS sighting_count
FROM numbered GROUP BY source, title, stay_no
"""
