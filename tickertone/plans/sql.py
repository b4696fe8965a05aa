"""Common table expressions shared by the ``sql`` modules, in DuckDB's dialect.

They read views named after the raw tables and return timezone-naive UTC timestamps. The tests use
them as a reference for the Spark jobs, so they favour clarity and correctness over performance.
"""


def to_utc(instant: str) -> str:
    """Return SQL that converts an instant to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({instant}))"


def from_epoch(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp, or null outside years 1 to 9999."""
    instant = f"try(make_timestamp({seconds}::BIGINT * 1000000))"
    return f"if(year({instant}) BETWEEN 1 AND 9999, {instant}, NULL)"


def tokenise_sql(text: str) -> str:
    """Return SQL that tokenises text into a list of lower-case words."""
    return rf"regexp_extract_all(lower({text}), '\p{{L}}+')"


def parse_timestamp_sql(text: str, fraction_quantifier: str = "{1,6}") -> str:
    """Return SQL that parses an ISO timestamp string, yielding null if it is invalid."""
    pattern = rf"\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{fraction_quantifier})?"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS TIMESTAMP), NULL)"


def json_number(entry: str, field: str) -> str:
    """Return SQL that extracts a numeric JSON field, or null. ``field`` is a SQL expression."""
    value = f"json_extract({entry}, '/' || {field})"
    return f"if(json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), {value}::DOUBLE, NULL)"


def build_scoring_query(table: str, lexicon: str = "lexicon") -> str:
    """Build a query that adds the title's ``sentiment_score`` to every row of ``table``."""
    return f"""
        SELECT r.*, coalesce(s.score, 0)::FLOAT AS sentiment_score
        FROM {table} r LEFT JOIN (
            SELECT title, avg(polarity) AS score
            FROM (SELECT title, unnest({tokenise_sql("title")}) AS word
                  FROM (SELECT DISTINCT title FROM {table}))
            JOIN {lexicon} USING (word)
            GROUP BY title
        ) s USING (title)"""


def build_mentions_query(table: str) -> str:
    """Build a query that joins each row of ``table`` to every ``coin_id`` its title mentions."""
    return f"""
        SELECT r.*, m.coin_id
        FROM {table} r JOIN (
            SELECT DISTINCT title, coin_id
            FROM (SELECT title, unnest({tokenise_sql("title")}) AS word FROM {table})
            JOIN (SELECT coin_id, unnest([lower(name), lower(symbol)]) AS word FROM assets)
            USING (word)
        ) m USING (title)"""


def build_gold_query(quotes: str, scored_news: str) -> str:
    """Build a query that aggregates deduplicated quotes and scored news into Gold rows."""
    return f"""
        SELECT calc_date, coin_id,
               round(mean_price::DECIMAL(38, 9), 2)::DOUBLE AS price_usd, peak_volume,
               coalesce(round(mean_score::DECIMAL(38, 9), 4), 0)::DOUBLE AS sentiment_index,
               coalesce(news_count, 0) AS news_count
        FROM (SELECT timestamp::DATE AS calc_date, coin_id, avg(price_usd) AS mean_price,
                     max(volume_24h) AS peak_volume
              FROM {quotes} GROUP BY ALL)
        LEFT JOIN (SELECT timestamp::DATE AS calc_date, avg(sentiment_score) AS mean_score,
                          count(*) AS news_count
                   FROM {scored_news} GROUP BY ALL) USING (calc_date)"""


QUALIFY_LATEST_FETCH = """QUALIFY row_number() OVER (
    PARTITION BY coin_id, timestamp ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

FETCHES_CTE = f"""
fetches AS (
    SELECT coin_id, {from_epoch("last_updated_at")} AS timestamp, usd AS price_usd,
           usd_market_cap AS market_cap, usd_24h_vol AS volume_24h, usd_24h_change AS change_24h,
           {to_utc("fetched_at")} AS fetched_at, quote_id AS fetch_id
    FROM price_quotes
)"""

QUOTES_CTE = f"""{FETCHES_CTE},
quotes AS (
    FROM (FROM fetches WHERE timestamp IS NOT NULL {QUALIFY_LATEST_FETCH}) WHERE price_usd > 0
)"""

RETURNS_CTE = f"""{QUOTES_CTE},
prices AS (
    SELECT coin_id, timestamp::DATE AS calc_date,
           if(min(price_usd) = max(price_usd), min(price_usd), avg(price_usd)) AS price_usd
    FROM quotes GROUP BY ALL
),
returns AS (
    SELECT p.*, p.price_usd / y.price_usd - 1 AS daily_return
    FROM prices p LEFT JOIN prices y ON y.coin_id = p.coin_id AND y.calc_date = p.calc_date - 1
)"""

SIGHTINGS_CTE = f"""
all_sightings AS (
    SELECT headline_id, source, title, {parse_timestamp_sql("scraped_at")} AS timestamp,
           {to_utc("landed_at")} AS landed_at
    FROM headlines
),
sightings AS (FROM all_sightings WHERE timestamp IS NOT NULL)"""

NEWS_CTE = f"""{SIGHTINGS_CTE},
unscored_news AS (SELECT DISTINCT title, timestamp FROM sightings),
news AS ({build_scoring_query("unscored_news")}),
sentiment AS (
    SELECT timestamp::DATE AS calc_date, avg(sentiment_score) AS sentiment_index,
           count(*) AS news_count
    FROM news GROUP BY ALL
)"""

GOLD_CTE = f"""{FETCHES_CTE}, {SIGHTINGS_CTE},
silver_market AS (FROM fetches {QUALIFY_LATEST_FETCH}),
silver_titles AS (SELECT DISTINCT title, timestamp FROM all_sightings),
silver_news AS ({build_scoring_query("silver_titles")}),
gold AS ({build_gold_query("silver_market", "silver_news")})"""

RESPONSES_CTE = f"""
responses AS (
    SELECT DISTINCT snapshot_id, {to_utc("fetched_at")} AS fetched_at, requested_ids, vs_currencies,
           body, CASE WHEN json_valid(body) THEN json_type(body) END AS kind
    FROM price_snapshots
),
top_level AS (
    SELECT snapshot_id, fetched_at, vs_currencies, e.key AS coin_id, e.value AS entry, e.type
    FROM responses, json_each(if(kind = 'OBJECT', body, '{{}}')) e
),
entries AS (FROM top_level WHERE type = 'OBJECT' AND NOT starts_with(coin_id, '_')),
wide_fetches AS (
    SELECT coin_id, {from_epoch(json_number("entry", "'last_updated_at'"))} AS timestamp,
           {json_number("entry", "'usd'")} AS price_usd,
           {json_number("entry", "'usd_market_cap'")} AS market_cap,
           {json_number("entry", "'usd_24h_vol'")} AS volume_24h,
           fetched_at, snapshot_id AS fetch_id
    FROM entries WHERE price_usd IS NOT NULL OR timestamp IS NOT NULL
)"""

RECORDS_CTE = f"""
files AS (
    SELECT DISTINCT file_id, {to_utc("landed_at")}::DATE AS ingest_date, body,
           CASE WHEN NOT coalesce(json_valid(body), false) THEN false
                WHEN json_type(body) <> 'ARRAY' THEN false
                ELSE list_has_all(['OBJECT'], json_type(body, '$[*]')) END AS readable
    FROM headline_files
),
records AS (
    SELECT file_id, e.key::INT + 1 AS record_no, ingest_date, e.value ->> 'source' AS source,
           e.value ->> 'title' AS title, e.value ->> 'scraped_at' AS scraped_at
    FROM files, json_each(if(readable, body, '[]')) e
)"""
