"""DuckDB SQL reference queries that define the expected output of the news reports."""

from tickertone.plans.sql import (
    NEWS_CTE,
    RECORDS_CTE,
    SIGHTINGS_CTE,
    build_scoring_query,
    tokenise_sql,
)

_NORMALISED_TITLE = (
    r"trim(regexp_replace(lower(title), '[\t-\r\x85\p{Z}]+', ' ', 'g'), ' ')"
)

_HEADLINE_WORDS_CTE = f"""
titles AS (SELECT DISTINCT headline_id, title FROM headlines),
tokens AS (
    SELECT headline_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (SELECT headline_id, {tokenise_sql("title")} AS words FROM titles)
)"""

_ITEMS_CTE = f"{SIGHTINGS_CTE}, items AS (SELECT DISTINCT source, title, timestamp FROM sightings)"

RECURRING_HEADINGS = f"""
WITH {RECORDS_CTE},
named AS (FROM records WHERE source IS NOT NULL AND title IS NOT NULL),
outlets AS (SELECT source, count(DISTINCT file_id) AS outlet_files FROM named GROUP BY ALL)
SELECT source, title, count(DISTINCT file_id) AS file_count,
       file_count / max(outlet_files) AS file_share, count(DISTINCT ingest_date) AS day_count
FROM named JOIN outlets USING (source)
GROUP BY source, title HAVING file_share > 0.5 AND day_count >= 5
"""

LEXICON_SCORES = f"""
WITH {_HEADLINE_WORDS_CTE} SELECT headline_id, sentiment_score FROM ({build_scoring_query("titles")})
"""

MODIFIED_SCORES = f"""
WITH {_HEADLINE_WORDS_CTE},
context AS (
    SELECT headline_id, polarity,
           lag(if(polarity IS NULL, factor, NULL), 1) OVER in_title AS near,
           lag(if(polarity IS NULL, factor, NULL), 2) OVER in_title AS far
    FROM tokens LEFT JOIN lexicon USING (word)
    WINDOW in_title AS (PARTITION BY headline_id ORDER BY word_no)
),
worths AS (
    SELECT *, greatest(-1, least(1, polarity * if(near IS NULL, 1, near * coalesce(far, 1))))
               AS worth
    FROM context WHERE polarity IS NOT NULL
)
SELECT headline_id, count(worth)::INT AS polar_words,
       coalesce(avg(worth), 0)::FLOAT AS sentiment_score,
       coalesce(avg(polarity), 0)::FLOAT AS plain_score
FROM titles LEFT JOIN worths USING (headline_id) GROUP BY headline_id
"""

BALANCE_SCORES = f"""
WITH {_HEADLINE_WORDS_CTE},
signs AS (
    SELECT headline_id, sign(polarity) AS sign FROM tokens JOIN lexicon USING (word)
    WHERE polarity <> 0
)
SELECT headline_id, coalesce(avg(sign), 0)::FLOAT AS sentiment_score,
       count(sign) = 0 AS scorer_failed
FROM titles LEFT JOIN signs USING (headline_id) GROUP BY headline_id
"""

MENTIONS = f"""
WITH {_HEADLINE_WORDS_CTE},
hits AS (
    SELECT tokens.*, coin_id, 'name' AS kind FROM tokens JOIN assets ON word = lower(name)
    UNION ALL SELECT tokens.*, coin_id, 'symbol' FROM tokens JOIN assets ON word = lower(symbol)
)
SELECT headline_id, coin_id, if(min(kind) = max(kind), min(kind), 'both') AS matched_by,
       count(DISTINCT word_no)::INT AS hit_count, min(word_no)::INT AS first_word_no
FROM hits GROUP BY headline_id, coin_id
"""

LIFETIMES = f"""
WITH {SIGHTINGS_CTE}
SELECT {_NORMALISED_TITLE} AS headline, first(title ORDER BY timestamp, headline_id) AS first_title,
       first(source ORDER BY timestamp, headline_id) AS first_source,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(DISTINCT timestamp) AS sighting_count, count(DISTINCT source) AS source_count
FROM sightings WHERE headline <> '' GROUP BY headline
"""

FRESH_SENTIMENT = f"""
WITH {NEWS_CTE},
debuts AS (
    SELECT min(timestamp)::DATE AS calc_date, any_value(sentiment_score) AS score
    FROM news WHERE {_NORMALISED_TITLE} <> '' GROUP BY {_NORMALISED_TITLE}
)
SELECT calc_date, news_count, sentiment_index AS sentiment_all, count(score) AS fresh_count,
       avg(score) AS sentiment_fresh
FROM sentiment LEFT JOIN debuts USING (calc_date) GROUP BY ALL
"""

EXTREME_TITLES = f"""
WITH {NEWS_CTE},
titles AS (
    SELECT timestamp::DATE AS calc_date, title, sentiment_score, min(timestamp) AS first_seen
    FROM news WHERE sentiment_score <> 0 GROUP BY ALL
)
SELECT calc_date, if(sentiment_score > 0, 'positive', 'negative') AS side,
       row_number() OVER (PARTITION BY calc_date, sentiment_score > 0
                          ORDER BY abs(sentiment_score) DESC, first_seen, title)::INT AS place,
       title, sentiment_score, first_seen
FROM titles QUALIFY place <= 3
"""

OUTLET_BIAS = f"""
WITH {_ITEMS_CTE},
dated AS (SELECT *, timestamp::DATE AS calc_date FROM ({build_scoring_query("items")})),
outlets AS (
    SELECT source, calc_date, count(*) AS item_count,
           count(*) FILTER (sentiment_score > 0) AS positive_count,
           count(*) FILTER (sentiment_score < 0) AS negative_count,
           avg(sentiment_score) AS mean_score
    FROM dated GROUP BY ALL
),
compared AS (
    SELECT o.*, avg(d.sentiment_score) AS others_score
    FROM outlets o LEFT JOIN dated d
      ON d.calc_date = o.calc_date AND d.source IS DISTINCT FROM o.source
    GROUP BY ALL
)
SELECT *, mean_score - others_score AS bias FROM compared
"""

WORD_CONTRIBUTIONS = f"""
WITH {NEWS_CTE},
occurrences AS (
    SELECT timestamp::DATE AS calc_date, word,
           polarity / count(*) OVER (PARTITION BY title, timestamp) AS earned
    FROM (SELECT *, unnest({tokenise_sql("title")}) AS word FROM news) JOIN lexicon USING (word)
    WHERE polarity IS NOT NULL
)
SELECT calc_date, word, count(*) AS occurrence_count, sum(earned) / max(news_count) AS contribution
FROM occurrences JOIN sentiment USING (calc_date) GROUP BY calc_date, word
"""

COVERAGE = f"""
WITH {_ITEMS_CTE},
titles AS (
    SELECT title, count(*) AS total, count(polarity) AS known
    FROM (SELECT title, unnest({tokenise_sql("title")}) AS word FROM (SELECT DISTINCT title FROM items))
    LEFT JOIN lexicon USING (word) GROUP BY title
)
SELECT source, date_trunc('week', timestamp)::DATE AS week_start, count(*) AS item_count,
       count(*) - count(total) AS wordless_count, count(*) FILTER (known = 0) AS unscored_count,
       coalesce(sum(total), 0)::BIGINT AS word_count,
       coalesce(sum(known), 0)::BIGINT AS known_count, sum(known) / sum(total) AS coverage
FROM items LEFT JOIN titles USING (title) GROUP BY source, week_start
"""

TRENDING_WORDS = f"""
WITH {SIGHTINGS_CTE},
counts AS (
    SELECT calc_date, word, count(DISTINCT title) AS title_count
    FROM (SELECT timestamp::DATE AS calc_date, title, unnest({tokenise_sql("title")}) AS word
          FROM sightings)
    GROUP BY ALL
),
lifts AS (
    SELECT c.*, coalesce(sum(e.title_count), 0)::BIGINT AS prior_count,
           7 * c.title_count / (prior_count + 7) AS lift
    FROM counts c LEFT JOIN counts e
      ON e.word = c.word AND c.calc_date - e.calc_date BETWEEN 1 AND 7
    WHERE c.title_count >= 2 GROUP BY c.calc_date, c.word, c.title_count
)
SELECT calc_date,
       row_number() OVER (PARTITION BY calc_date ORDER BY lift DESC, title_count DESC, word)::INT
           AS place,
       word, title_count, prior_count, lift
FROM lifts QUALIFY place <= 10
"""

TOP_PHRASES = f"""
WITH {NEWS_CTE},
occurrences AS (
    SELECT CASE sign(sentiment_score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative'
                ELSE 'zero' END AS sentiment_sign,
           unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase
    FROM (SELECT sentiment_score, {tokenise_sql("title")} AS words FROM news)
),
counts AS (SELECT *, count(*) AS estimated_count FROM occurrences GROUP BY ALL)
SELECT sentiment_sign,
       row_number() OVER (PARTITION BY sentiment_sign ORDER BY estimated_count DESC, phrase)::INT
           AS place,
       phrase, estimated_count,
       sum(estimated_count) OVER (PARTITION BY sentiment_sign)::BIGINT AS total_phrases
FROM counts QUALIFY place <= 25
"""
