"""DuckDB reference queries for the reports that combine prices and news."""

from tickertone.plans.sql import (
    NEWS_CTE,
    QUOTES_CTE,
    RETURNS_CTE,
    SIGHTINGS_CTE,
    build_mentions_query,
    build_scoring_query,
)


def _correlation(x: str, y: str, min_pairs: int) -> str:
    return f"""if(count({x} + {y}) >= {min_pairs}
                  AND count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1
                  AND count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1, corr({x}, {y}), NULL)"""


_AFTER_NEWS_CTE = f"""{RETURNS_CTE}, {NEWS_CTE},
after_news AS (
    SELECT r.*, sentiment_index
    FROM returns r LEFT JOIN sentiment s ON s.calc_date = r.calc_date - 1
)"""

PERIOD_METRICS = f"""
WITH {QUOTES_CTE}, {NEWS_CTE},
grains AS (SELECT unnest(['hour', 'week', 'month']) AS grain),
market AS (
    SELECT grain, date_trunc(grain, timestamp) AS period_start, coin_id, count(*) AS quote_count,
           avg(price_usd) AS price_usd, max(volume_24h) AS peak_volume
    FROM quotes, grains GROUP BY ALL
),
mood AS (
    SELECT grain, date_trunc(grain, timestamp) AS period_start, avg(sentiment_score) AS mean_score,
           count(*) AS news_count
    FROM news, grains GROUP BY ALL
)
SELECT market.*, coalesce(mean_score, 0) AS sentiment_index, coalesce(news_count, 0) AS news_count
FROM market LEFT JOIN mood USING (grain, period_start)
"""

LOCAL_DAY_METRICS = f"""
WITH {QUOTES_CTE}, {SIGHTINGS_CTE},
instants AS (
    SELECT DISTINCT title, timezone('America/New_York', timestamp) AS instant FROM sightings
),
mood AS (
    SELECT timezone('Asia/Tokyo', instant)::DATE AS calc_date, avg(sentiment_score) AS mean_score,
           count(*) AS news_count
    FROM ({build_scoring_query("instants")}) GROUP BY ALL
),
market AS (
    SELECT timezone('Asia/Tokyo', timezone('UTC', timestamp))::DATE AS calc_date, coin_id,
           avg(price_usd) AS price_usd, max(volume_24h) AS peak_volume
    FROM quotes GROUP BY ALL
)
SELECT market.*, coalesce(mean_score, 0) AS sentiment_index, coalesce(news_count, 0) AS news_count
FROM market LEFT JOIN mood USING (calc_date)
"""

FORWARD_FILLED_SERIES = f"""
WITH {RETURNS_CTE}, {NEWS_CTE},
calendar AS (
    SELECT coin_id,
           unnest(generate_series(min(calc_date), max(calc_date), INTERVAL 1 DAY))::DATE
               AS calc_date
    FROM prices GROUP BY coin_id
)
SELECT c.coin_id, c.calc_date, p.price_usd, (c.calc_date - p.calc_date)::INT AS stale_days,
       coalesce(s.sentiment_index, 0) AS sentiment_index, coalesce(s.news_count, 0) AS news_count
FROM calendar c ASOF JOIN prices p ON c.coin_id = p.coin_id AND c.calc_date >= p.calc_date
LEFT JOIN sentiment s ON s.calc_date = c.calc_date
"""

TREND_LINES = f"""
WITH {RETURNS_CTE}, {NEWS_CTE}
SELECT p.*,
       (SELECT weighted_avg(e.price_usd, pow(0.5, (p.calc_date - e.calc_date) / 7))
        FROM prices e WHERE e.coin_id = p.coin_id AND e.calc_date <= p.calc_date) AS price_trend,
       (SELECT weighted_avg(e.sentiment_index, pow(0.5, (p.calc_date - e.calc_date) / 7))
        FROM sentiment e WHERE e.calc_date <= p.calc_date) AS sentiment_trend
FROM prices p
"""

SAME_DAY_CORRELATIONS = f"""
WITH {RETURNS_CTE}, {NEWS_CTE},
dates AS (FROM returns LEFT JOIN sentiment USING (calc_date)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY daily_return) AS by_return,
           row_number() OVER (PARTITION BY coin_id ORDER BY sentiment_index) AS by_sentiment
    FROM dates WHERE daily_return + sentiment_index IS NOT NULL
),
ranks AS (
    SELECT coin_id, calc_date, avg(by_return) OVER (PARTITION BY coin_id, daily_return) AS x,
           avg(by_sentiment) OVER (PARTITION BY coin_id, sentiment_index) AS y
    FROM numbered
)
SELECT coin_id, count(sentiment_index) AS price_days,
       {_correlation("price_usd", "sentiment_index", 3)} AS price_corr,
       count(x) AS return_days,
       {_correlation("daily_return", "sentiment_index", 3)} AS return_corr,
       {_correlation("x", "y", 3)} AS rank_corr
FROM dates LEFT JOIN ranks USING (coin_id, calc_date) GROUP BY coin_id
"""

LAGGED_CORRELATIONS = f"""
WITH {RETURNS_CTE}, {NEWS_CTE}
SELECT coin_id, (r.calc_date - s.calc_date)::INT AS lag_days, count(*) AS pair_count,
       {_correlation("daily_return", "sentiment_index", 10)} AS correlation
FROM returns r JOIN sentiment s ON abs(r.calc_date - s.calc_date) <= 7
WHERE daily_return IS NOT NULL GROUP BY coin_id, lag_days HAVING pair_count >= 10
"""

ROLLING_CORRELATION = f"""
WITH {_AFTER_NEWS_CTE}
SELECT p.coin_id, p.calc_date, count(daily_return + sentiment_index) AS pair_count,
       {_correlation("daily_return", "sentiment_index", 10)} AS correlation
FROM prices p JOIN after_news e
  ON e.coin_id = p.coin_id AND p.calc_date - e.calc_date BETWEEN 0 AND 29
GROUP BY p.coin_id, p.calc_date
"""

RETURNS_AFTER_NEWS = f"""
WITH {_AFTER_NEWS_CTE}
SELECT coin_id,
       CASE sign(sentiment_index) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'zero'
            ELSE 'no_news' END AS sentiment_sign,
       count(*) AS day_count, count(*) FILTER (daily_return > 0) AS up_days,
       avg(daily_return) AS mean_return, product(1 + daily_return) - 1 AS compound_return
FROM after_news WHERE daily_return IS NOT NULL GROUP BY coin_id, sentiment_sign
"""

GRANGER_STATISTICS = f"""
WITH {_AFTER_NEWS_CTE},
triples AS (
    SELECT t.coin_id, t.daily_return AS y, p.daily_return AS past, t.sentiment_index AS mood
    FROM after_news t JOIN returns p ON p.coin_id = t.coin_id AND p.calc_date = t.calc_date - 1
    WHERE y + past + mood IS NOT NULL
),
fits AS (
    SELECT coin_id, count(*) AS day_count, stddev_pop(y) / stddev_pop(mood) AS scale,
           corr(y, past) AS yp, corr(y, mood) AS ym, corr(past, mood) AS pm,
           (yp * yp + ym * ym - 2 * yp * ym * pm) / (1 - pm * pm) AS fit,
           isfinite(fit) AND fit < 1 - 1e-12 AND pm * pm < 1 - 1e-12 AS testable
    FROM triples GROUP BY coin_id HAVING day_count >= 20
)
SELECT coin_id, day_count,
       if(testable, scale * (ym - yp * pm) / (1 - pm * pm), NULL) AS sentiment_coef,
       if(testable, (fit - yp * yp) * (day_count - 3) / (1 - fit), NULL) AS f_stat
FROM fits
"""

ASSET_NEWS_METRICS = f"""
WITH {RETURNS_CTE}, {NEWS_CTE},
own AS (
    SELECT timestamp::DATE AS calc_date, coin_id, count(*) AS mention_count,
           avg(sentiment_score) AS asset_sentiment
    FROM ({build_mentions_query("news")}) GROUP BY ALL
)
SELECT calc_date, coin_id, price_usd, coalesce(mention_count, 0) AS mention_count, asset_sentiment,
       sentiment_index AS overall_sentiment
FROM prices LEFT JOIN own USING (calc_date, coin_id) LEFT JOIN sentiment USING (calc_date)
"""

PRICE_REACTIONS = f"""
WITH {QUOTES_CTE}, {NEWS_CTE},
titles AS (SELECT title, sentiment_score, min(timestamp) AS first_seen FROM news GROUP BY ALL)
SELECT title, m.coin_id, first_seen, sentiment_score,
       if(b.timestamp >= first_seen - INTERVAL 6 HOUR, b.price_usd, NULL) AS price_before,
       if(a.timestamp >= first_seen + INTERVAL 18 HOUR, a.price_usd, NULL) AS price_after,
       price_after / price_before - 1 AS reaction
FROM ({build_mentions_query("titles")}) m
ASOF LEFT JOIN quotes b ON m.coin_id = b.coin_id AND first_seen >= b.timestamp
ASOF LEFT JOIN quotes a ON m.coin_id = a.coin_id AND first_seen + INTERVAL 24 HOUR >= a.timestamp
"""

TRAILING_NEWS = f"""
WITH {QUOTES_CTE}, {NEWS_CTE},
spans AS (
    SELECT t.timestamp, count(*) AS news_count, avg(sentiment_score) AS mean_score
    FROM (SELECT DISTINCT timestamp FROM quotes) t
    JOIN news n ON n.timestamp <= t.timestamp AND n.timestamp > t.timestamp - INTERVAL 6 HOUR
    GROUP BY t.timestamp
)
SELECT coin_id, timestamp, price_usd, coalesce(news_count, 0) AS news_count,
       coalesce(mean_score, 0) AS sentiment_index
FROM quotes LEFT JOIN spans USING (timestamp)
"""
