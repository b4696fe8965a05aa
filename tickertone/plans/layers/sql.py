"""DuckDB reference queries for the output of the layer jobs."""

from tickertone.plans.sql import (
    FETCHES_CTE,
    GOLD_CTE,
    QUALIFY_LATEST_FETCH,
    NEWS_CTE,
    RECORDS_CTE,
    RESPONSES_CTE,
    SIGHTINGS_CTE,
    build_gold_query,
    parse_timestamp_sql,
    build_scoring_query,
    to_utc,
)

_CUTOVER = "TIMESTAMP '2024-03-01 12:00:00'"

LANDED_RESPONSES = rf"""
SELECT DISTINCT snapshot_id, {to_utc("fetched_at")}::DATE AS ingest_date,
       strftime({to_utc("fetched_at")}, 'market_data_%H%M%S.json') AS file_name, body
FROM price_snapshots
WHERE regexp_replace(body, '[ \t\n\v\f\r]', '', 'g') NOT IN ('', '{{}}', '[]')
"""

COMPACTED_RECORDS = f"WITH {RECORDS_CTE} FROM records"

SILVER_QUOTES = f"""
WITH {RESPONSES_CTE}
SELECT coin_id, timestamp, price_usd, market_cap, volume_24h FROM wide_fetches {QUALIFY_LATEST_FETCH}
"""

SILVER_HEADLINES = f"""
WITH {RECORDS_CTE},
kept AS (
    SELECT title, {parse_timestamp_sql("scraped_at")} AS timestamp, min(source) AS source
    FROM records GROUP BY ALL
)
{build_scoring_query("kept")}
"""

BUILT_QUOTES = f"""
SELECT coin_id, price_usd, market_cap, volume_24h, timestamp FROM ({SILVER_QUOTES})
"""

BUILT_HEADLINES = (
    f"SELECT source, title, timestamp, sentiment_score FROM ({SILVER_HEADLINES})"
)

GOLD_ROWS = f"WITH {GOLD_CTE} FROM gold ORDER BY calc_date DESC NULLS LAST, coin_id"

CHART_POINTS = f"""
WITH {GOLD_CTE}
SELECT coin_id, calc_date,
       row_number() OVER (PARTITION BY coin_id ORDER BY calc_date)::INT AS point_no,
       price_usd, sentiment_index,
       upper(coin_id[:1]) || lower(coin_id[2:]) || ': Price vs. Sentiment Analysis of News'
           AS chart_title,
       coin_id || '_trend_dashboard.png' AS chart_file,
       strftime(calc_date, '%Y-%m-%d') AS date_label,
       '$' || if(price_usd < 1000, format('{{:,.2f}}', price_usd),
                 format('{{:,}}', round_even(price_usd, 0)::BIGINT)) AS price_label,
       CASE sign(sentiment_index) WHEN 1 THEN '#2ca02c' WHEN -1 THEN '#d62728' ELSE '#7f7f7f' END
           AS bar_color
FROM gold WHERE calc_date IS NOT NULL
"""

MERGED_QUOTES = f"""
WITH {FETCHES_CTE},
merged AS (FROM fetches WHERE timestamp IS NOT NULL {QUALIFY_LATEST_FETCH}),
existing AS (FROM fetches WHERE fetched_at < {_CUTOVER} {QUALIFY_LATEST_FETCH})
SELECT coin_id, timestamp, m.price_usd, m.market_cap, m.volume_24h,
       CASE WHEN e.fetch_id IS NULL THEN 'inserted'
            WHEN [m.price_usd, m.market_cap, m.volume_24h]
                 IS DISTINCT FROM [e.price_usd, e.market_cap, e.volume_24h] THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged m LEFT JOIN existing e USING (coin_id, timestamp)
"""

MONTHLY_LOADED_NEWS = f"""
WITH {SIGHTINGS_CTE},
batches AS (
    SELECT title, timestamp, min(source) AS source,
           date_trunc('month', landed_at)::DATE AS load_month
    FROM sightings GROUP BY ALL
),
added AS (FROM batches QUALIFY load_month = min(load_month) OVER (PARTITION BY title, timestamp))
SELECT title, timestamp, source, sentiment_score, load_month FROM ({build_scoring_query("added")})
"""

REFRESHED_GOLD = f"""
WITH {GOLD_CTE},
old_quotes AS (FROM fetches WHERE fetched_at < {_CUTOVER} {QUALIFY_LATEST_FETCH}),
old_titles AS (SELECT DISTINCT title, timestamp FROM all_sightings WHERE landed_at < {_CUTOVER}),
old_news AS ({build_scoring_query("old_titles")}),
old_gold AS ({build_gold_query("old_quotes", "old_news")})
SELECT g.*, CASE WHEN o.coin_id IS NULL THEN 'inserted'
                 WHEN g IS DISTINCT FROM o THEN 'updated' ELSE 'unchanged' END AS refresh_action
FROM gold g LEFT JOIN old_gold o
  ON g.coin_id = o.coin_id AND g.calc_date IS NOT DISTINCT FROM o.calc_date
"""

RESCORING_CHANGES = f"""
WITH {NEWS_CTE},
last_edits AS (
    SELECT word, polarity FROM lexicon_edits
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited AS (
    FROM last_edits UNION ALL SELECT word, polarity FROM lexicon ANTI JOIN last_edits USING (word)
),
stored AS (SELECT title, timestamp, sentiment_score AS old_score FROM news)
SELECT timestamp::DATE AS calc_date, count(*) AS news_count,
       count(*) FILTER (abs(sentiment_score::DOUBLE - old_score::DOUBLE) > 1e-6) AS changed_count,
       avg(old_score) AS old_sentiment, avg(sentiment_score) AS new_sentiment
FROM ({build_scoring_query("stored", "edited")}) GROUP BY ALL
"""

FLATTENED_QUOTES = f"WITH {RESPONSES_CTE} FROM wide_fetches"

DEDUPLICATED_QUOTES = f"""
WITH {FETCHES_CTE}
SELECT coin_id, timestamp, price_usd, market_cap, volume_24h FROM fetches {QUALIFY_LATEST_FETCH}
"""

DEDUPLICATED_NEWS = f"""
WITH {SIGHTINGS_CTE} SELECT timestamp, title, min(source) AS source FROM all_sightings GROUP BY ALL
"""

MARKET_BY_DAY = f"""
WITH {GOLD_CTE}
SELECT timestamp::DATE AS calc_date, coin_id, avg(price_usd) AS price_usd,
       max(volume_24h) AS peak_volume
FROM silver_market GROUP BY ALL
"""

NEWS_BY_DAY = f"""
WITH {GOLD_CTE}
SELECT timestamp::DATE AS calc_date, avg(sentiment_score) AS sentiment_index, count(*) AS news_count
FROM silver_news GROUP BY ALL
"""

QUOTES_IN_FILES = f"""
WITH {RESPONSES_CTE}
SELECT coin_id, timestamp, price_usd, market_cap, volume_24h,
       date_trunc('second', fetched_at) AS fetched_at
FROM wide_fetches
"""

RECORDS_IN_FILES = f"WITH {RECORDS_CTE} SELECT source, title, scraped_at FROM records"

SINGLE_ASSET_CHART_POINTS = f"""
SELECT * EXCLUDE (chart_title, chart_file, date_label) FROM ({CHART_POINTS})
WHERE coin_id = 'zorvanth' ORDER BY calc_date
"""

# Recompute each row as of each arrival date; keep a version if its quotes or news count changed.
GOLD_VERSIONS = f"""
WITH {FETCHES_CTE}, {SIGHTINGS_CTE},
dated AS (SELECT *, timestamp::DATE AS calc_date, fetched_at::DATE AS arrived FROM fetches),
first_arrivals AS (
    SELECT title, timestamp, min(landed_at)::DATE AS arrived FROM sightings GROUP BY ALL
),
news AS (SELECT *, timestamp::DATE AS calc_date FROM ({build_scoring_query("first_arrivals")})),
days AS (
    SELECT calc_date, arrived AS valid_from FROM dated UNION SELECT calc_date, arrived FROM news
),
winners AS (
    SELECT dated.*, valid_from FROM dated
    JOIN days ON days.calc_date IS NOT DISTINCT FROM dated.calc_date AND arrived <= valid_from
    QUALIFY row_number() OVER (
        PARTITION BY valid_from, coin_id, timestamp ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
editions AS (
    SELECT calc_date, coin_id, valid_from, content,
           round(mean_price::DECIMAL(38, 9), 2)::DOUBLE AS price_usd, peak_volume,
           coalesce(round(mean_score::DECIMAL(38, 9), 4), 0)::DOUBLE AS sentiment_index,
           coalesce(news_count, 0) AS news_count
    FROM (SELECT calc_date, coin_id, valid_from, avg(price_usd) AS mean_price,
                 max(volume_24h) AS peak_volume,
                 bit_xor(hash([timestamp::TEXT, price_usd::TEXT, volume_24h::TEXT]::TEXT))
                     AS content
          FROM winners GROUP BY ALL)
    LEFT JOIN (SELECT calc_date, valid_from, avg(sentiment_score) AS mean_score,
                      count(*) AS news_count
               FROM days JOIN news USING (calc_date) WHERE arrived <= valid_from GROUP BY ALL)
    USING (calc_date, valid_from)
),
changed AS (
    FROM editions QUALIFY (content, news_count) IS DISTINCT FROM
        lag((content, news_count)) OVER (PARTITION BY calc_date, coin_id ORDER BY valid_from)
)
SELECT calc_date, coin_id, valid_from, lead(valid_from) OVER by_day AS valid_to,
       (row_number() OVER by_day)::INT AS version_no,
       price_usd, peak_volume, sentiment_index, news_count
FROM changed WINDOW by_day AS (PARTITION BY calc_date, coin_id ORDER BY valid_from)
"""
