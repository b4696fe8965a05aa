"""DuckDB reference queries for the data quality checks."""

from tickertone.plans.sql import (
    FETCHES_CTE,
    GOLD_CTE,
    QUOTES_CTE,
    RECORDS_CTE,
    RESPONSES_CTE,
    SIGHTINGS_CTE,
    json_number,
    parse_timestamp_sql,
)

PRICE_ERRORS = rf"""
WITH {RESPONSES_CTE},
findings AS (
    SELECT snapshot_id, NULL::VARCHAR AS entry_key, fetched_at,
           CASE WHEN body IS NULL OR regexp_full_match(body, '\s*(\{{\s*\}})?\s*') THEN 'empty'
                WHEN kind IS NULL THEN 'malformed'
                WHEN kind <> 'OBJECT' THEN 'not_object' END AS reason
    FROM responses
    UNION ALL
    SELECT snapshot_id, coin_id, fetched_at,
           CASE WHEN starts_with(coin_id, '_') THEN 'reserved_key'
                WHEN price IS NULL AND seconds IS NULL THEN 'not_a_quote'
                WHEN seconds IS NULL THEN 'no_time'
                WHEN price IS NULL THEN 'no_price'
                WHEN price <= 0 THEN 'bad_price' END
    FROM (SELECT *, {json_number("entry", "'usd'")} AS price,
                 {json_number("entry", "'last_updated_at'")} AS seconds
          FROM top_level)
)
SELECT snapshot_id, entry_key, reason, fetched_at::DATE AS ingest_date
FROM findings WHERE reason IS NOT NULL
"""

HEADLINE_ERRORS = rf"""
WITH {RECORDS_CTE},
findings AS (
    SELECT file_id, record_no,
           CASE WHEN title IS NULL THEN 'no_title'
                WHEN length(title) <= 15 THEN 'short_title'
                WHEN scraped_at IS NULL THEN 'no_time'
                WHEN {parse_timestamp_sql("scraped_at", "+")} IS NULL THEN 'bad_time'
                WHEN source IS NULL THEN 'no_source' END AS reason,
           title, scraped_at
    FROM records
    UNION ALL
    SELECT file_id, 0,
           CASE WHEN body IS NULL OR regexp_full_match(body, '\s*(\[\s*\])?\s*') THEN 'empty'
                WHEN NOT readable THEN 'malformed' END,
           NULL, NULL
    FROM files
)
FROM findings WHERE reason IS NOT NULL
"""

FIELD_PROFILE = f"""
WITH {RESPONSES_CTE},
fields AS (
    SELECT coin_id, fetched_at, f.key AS field_name,
           CASE f.type WHEN 'NULL' THEN NULL WHEN 'UBIGINT' THEN 'bigint'
                WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct'
                WHEN 'DOUBLE' THEN if(regexp_full_match(f.value, '-?[0-9]+'), 'bigint', 'double')
                ELSE lower(f.type) END AS kind
    FROM entries, json_each(entry) f
),
totals AS (SELECT coin_id, count(*) AS entry_count FROM entries GROUP BY ALL)
SELECT coin_id, field_name,
       CASE WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS present_count, count(*) - count(kind) AS null_count,
       max(entry_count) - count(*) AS missing_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields JOIN totals USING (coin_id) GROUP BY coin_id, field_name
"""

REQUEST_OUTCOMES = f"""
WITH {RESPONSES_CTE},
requests AS (
    SELECT snapshot_id, fetched_at::DATE AS ingest_date,
           unnest(list_distinct(requested_ids)) AS coin_id,
           snapshot_id IN (SELECT snapshot_id FROM top_level) AS answered
    FROM responses
),
outcomes AS (
    SELECT ingest_date, coin_id,
           CASE WHEN NOT answered THEN 'failed' WHEN type IS NULL THEN 'absent'
                WHEN {json_number("entry", "'usd'")} IS NULL THEN 'unpriced'
                ELSE 'priced' END AS outcome
    FROM requests LEFT JOIN top_level USING (snapshot_id, coin_id)
)
SELECT ingest_date, coin_id, count(*) AS request_count,
       count(*) FILTER (outcome = 'failed') AS failed_count,
       count(*) FILTER (outcome = 'absent') AS absent_count,
       count(*) FILTER (outcome = 'unpriced') AS unpriced_count,
       count(*) FILTER (outcome = 'priced') AS priced_count
FROM outcomes GROUP BY ALL
"""

ROW_COUNT_RECONCILIATION = f"""
WITH {FETCHES_CTE}, {SIGHTINGS_CTE},
raw(feed, id, arrival, name, timestamp) AS (
    SELECT 'market', fetch_id, fetched_at, coin_id, timestamp FROM fetches
    UNION ALL SELECT 'news', headline_id, landed_at, title, timestamp FROM all_sightings
),
copies AS (SELECT *, row_number() OVER (PARTITION BY feed, id) AS copy_no FROM raw),
classed AS (
    SELECT *, CASE WHEN copy_no > 1 THEN 'repeated' WHEN timestamp IS NULL THEN 'untimed'
                   WHEN rank() OVER (PARTITION BY feed, name, timestamp ORDER BY arrival, id) > 1
                        THEN 'duplicate' ELSE 'new' END AS class
    FROM copies
)
SELECT feed, arrival::DATE AS arrival_date, count(*) AS raw_rows,
       count(*) FILTER (class = 'repeated') AS repeated_rows,
       count(*) FILTER (class = 'untimed') AS untimed_rows,
       count(*) FILTER (class = 'duplicate') AS duplicate_rows,
       count(*) FILTER (class = 'new') AS new_rows,
       count(*) FILTER (class = 'new' AND timestamp::DATE < arrival::DATE) AS late_rows
FROM classed GROUP BY ALL
"""

CONFLICTING_VERSIONS = f"""
WITH {FETCHES_CTE}
SELECT coin_id, timestamp, count(DISTINCT fetch_id) AS fetch_count,
       count(DISTINCT [price_usd, market_cap, volume_24h]) AS version_count,
       min(price_usd) AS min_price, max(price_usd) AS max_price,
       first(price_usd ORDER BY fetched_at DESC, fetch_id DESC) AS kept_price
FROM fetches WHERE timestamp IS NOT NULL GROUP BY ALL HAVING version_count > 1
"""

OUTAGES = f"""
WITH {FETCHES_CTE},
times AS (SELECT DISTINCT coin_id, timestamp FROM fetches WHERE timestamp IS NOT NULL),
steps AS (
    SELECT *, lead(timestamp) OVER (PARTITION BY coin_id ORDER BY timestamp) AS resumed,
           max(timestamp) OVER () AS latest
    FROM times
)
SELECT coin_id, timestamp AS gap_start, coalesce(resumed, latest) AS gap_end,
       date_diff('second', gap_start, gap_end) AS gap_seconds, resumed IS NULL AS still_open
FROM steps WHERE gap_seconds > 86400
"""

SPIKES = f"""
WITH {QUOTES_CTE},
judged AS (
    SELECT coin_id, timestamp, price_usd, median(price_usd) OVER around AS median_price
    FROM quotes
    WINDOW around AS (PARTITION BY coin_id ORDER BY timestamp
                      ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY count(price_usd) OVER around >= 4
)
SELECT *, price_usd / median_price AS ratio FROM judged WHERE ratio > 1.25 OR ratio < 0.8
"""

CHANGE_24H_RECONCILIATION = f"""
WITH {QUOTES_CTE}
SELECT q.coin_id, q.timestamp, q.change_24h AS reported_change,
       if(b.timestamp >= q.timestamp - INTERVAL 26 HOUR, b.timestamp, NULL) AS base_time,
       if(base_time IS NULL, NULL, 100 * (q.price_usd / b.price_usd - 1)) AS computed_change,
       abs(computed_change - reported_change) > 2 AS disagrees
FROM quotes q ASOF LEFT JOIN quotes b
  ON q.coin_id = b.coin_id AND q.timestamp - INTERVAL 24 HOUR >= b.timestamp
"""

GOLD_ISSUES = f"""
WITH {GOLD_CTE},
checked AS (
    SELECT calc_date, coin_id, unnest([
        if(calc_date IS NULL, 'no_date', NULL),
        if(price_usd IS NULL, 'no_price', NULL),
        if(price_usd <= 0, 'price_not_positive', NULL),
        if(peak_volume IS NULL, 'no_volume', NULL),
        if(calc_date IS NOT NULL AND news_count = 0, 'no_news', NULL),
        if(coin_id <> lower(coin_id) AND lower(coin_id) IN (SELECT coin_id FROM gold),
           'case_variant', NULL)]) AS issue
    FROM gold
)
FROM checked WHERE issue IS NOT NULL
"""
