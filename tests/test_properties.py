"""Property-based tests of operators against pure Python references. Each example is a small table."""

import json
from datetime import UTC, datetime, timedelta
from statistics import fmean, median

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, explode, lit, timestamp_seconds

from tests.brute_force import compute_price_alerts
from tests.support import assert_same_rows, make_df, collect_rows
from tickertone.operators.headlines import file_records
from tickertone.operators.moves import detect_price_moves
from tickertone.operators.snapshots import extract_snapshot_quotes
from tickertone.plans.quality.prices import detect_price_spikes
from tickertone.plans.signals.events import with_trailing_news
from tickertone.plans.signals.series import with_ewma

table_test_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

QUOTES_SCHEMA = "coin_id string, timestamp timestamp, price_usd double"
ANCHORS_SCHEMA = (
    "coin_id string, alert_no int, timestamp timestamp, anchor_price double"
)
EPOCH = datetime.fromtimestamp(0, UTC)

# Use multiples of three hours around the epoch, +/- one second, to exercise every window boundary.
timestamp_strategy = st.builds(
    lambda steps, seconds: EPOCH + timedelta(hours=3 * steps, seconds=seconds),
    st.integers(-12, 12),
    st.integers(-1, 1),
)
quote_table_strategy = st.dictionaries(
    st.tuples(st.sampled_from("aaab"), timestamp_strategy),
    st.integers(5, 9).map(float),
    min_size=40,
).map(lambda prices: [(*key, price) for key, price in prices.items()])

number_strategy = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
json_value_strategy = (
    number_strategy
    | number_strategy
    | st.text()
    | st.sampled_from([None, True, "1", [1], {"usd": 1}])
)


def documents(value_strategy):
    """Return a strategy for lists of JSON documents, some intentionally truncated."""
    json_strategy = st.builds(
        json.dumps, value_strategy, indent=st.just(4), ensure_ascii=st.booleans()
    )
    return st.lists(
        json_strategy | json_strategy | json_strategy.map(lambda text: text[:-1]),
        min_size=30,
    )


def parse_json_or_empty(body):
    try:
        return json.loads(body)
    except ValueError:
        return {}


@table_test_settings
@given(
    documents(
        st.dictionaries(st.text(), st.fixed_dictionaries({"usd": json_value_strategy}))
    )
)
def test_flattening_preserves_arbitrary_keys_and_numbers(spark, bodies):
    rows = [(snapshot_id, EPOCH, body) for snapshot_id, body in enumerate(bodies)]
    responses_df = make_df(
        spark, "snapshot_id bigint, fetched_at timestamp, body string", rows
    )
    expected = [
        (snapshot_id, key, float(entry["usd"]))
        for snapshot_id, body in enumerate(bodies)
        for key, entry in parse_json_or_empty(body).items()
        if type(entry["usd"]) in (int, float) and not key.startswith("_")
    ]
    quotes_df = extract_snapshot_quotes(responses_df).select(
        "fetch_id", "coin_id", "price_usd"
    )
    assert sorted(quotes_df.collect()) == sorted(expected)


@table_test_settings
@given(documents(st.lists(st.fixed_dictionaries({"title": st.none() | st.text()}))))
def test_file_parsing_preserves_arbitrary_titles(spark, bodies):
    records_df = file_records(
        make_df(spark, "file_id int, body string", enumerate(bodies))
    )
    expected = [
        (file_id, record_no, record["title"])
        for file_id, body in enumerate(bodies)
        for record_no, record in enumerate(parse_json_or_empty(body), start=1)
    ]
    assert_same_rows(records_df.select("file_id", "record_no", "title"), expected)


@table_test_settings
@given(
    quote_table_strategy,
    st.lists(st.tuples(timestamp_strategy, st.integers(-1, 1)), min_size=30),
)
def test_trailing_news_window_has_microsecond_precision(
    spark, quotes, time_offset_pairs
):
    news = [
        (base_time + timedelta(microseconds=offset), 0.25 + offset / 2)
        for base_time, offset in time_offset_pairs
    ]
    expected = []
    for coin_id, quote_time, price in quotes:
        scores = [
            score
            for news_time, score in news
            if quote_time - timedelta(hours=6) < news_time <= quote_time
        ]
        expected.append((coin_id, quote_time, price, len(scores), fmean(scores or [0])))
    news_df = make_df(spark, "timestamp timestamp, sentiment_score float", news)
    assert_same_rows(
        with_trailing_news(make_df(spark, QUOTES_SCHEMA, quotes), news_df), expected
    )


@table_test_settings
@given(quote_table_strategy, st.integers(1, 3))
def test_spike_detection_window_spans_day_boundaries(spark, quotes, window_radius):
    expected = []
    for coin_id in "ab":
        series = sorted(quote for quote in quotes if quote[0] == coin_id)
        prices = [price for *_, price in series]
        for index, price in enumerate(prices):
            neighbours = (
                prices[:index][-window_radius:] + prices[index + 1 :][:window_radius]
            )
            if len(neighbours) >= 2 and not 0.8 <= price / median(neighbours) <= 1.25:
                expected.append(
                    (*series[index], median(neighbours), price / median(neighbours))
                )
    assert_same_rows(
        detect_price_spikes(
            make_df(spark, QUOTES_SCHEMA, quotes), window_radius, min_neighbours=2
        ),
        expected,
    )


@table_test_settings
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([0.002, 0.02]),
    st.integers(0, 3_000),
)
def test_incremental_price_moves_match_sequential_scan(
    spark, rng, volatility, split_index
):
    quotes, price = [], 100.0
    for fetch_id in range(3_000):
        price = round(price * rng.uniform(1 - volatility, 1 + volatility), 1)
        fetched_at = EPOCH + timedelta(minutes=fetch_id // 2 * 6)
        delay = rng.choices([0, 3, -3, 600, -600], [500, 50, 500, 20, 1])[0]
        spike_factor = rng.choices([1, 1.1, 0.5], [500, 1, 1])[0]
        quote_time = fetched_at - timedelta(minutes=delay)
        quotes.append(("a", quote_time, price * spike_factor, fetched_at, fetch_id))

    alerts, anchors = [], []
    for batch in (quotes[:split_index], quotes[split_index:]):
        moves_df = detect_price_moves(
            make_df(
                spark, f"{QUOTES_SCHEMA}, fetched_at timestamp, fetch_id bigint", batch
            ),
            make_df(spark, ANCHORS_SCHEMA, anchors),
            0.1,
        )
        rows = collect_rows(moves_df)
        alerts += [row for row in rows if row[3]]
        anchors = [(*row[:3], row[5]) for row in rows if not row[3]]
    assert_same_rows(alerts, compute_price_alerts(quote[:3] for quote in quotes))


def test_price_moves_match_sequential_scan_for_rising_and_oscillating_hot_keys(spark):
    row_id = F.col("id")
    price_exprs = {
        "rising": 1.0001**row_id,
        "swinging": 1.0 + row_id % 2,
        "flat": lit(1.0),
    }
    price_map = create_map(
        *[col for name, expr in price_exprs.items() for col in (lit(name), expr)]
    )
    quotes_df = spark.range(45_000).select(
        explode(price_map).alias("coin_id", "price_usd"),
        *[
            timestamp_seconds(5 * row_id).alias(name)
            for name in ("timestamp", "fetched_at")
        ],
        row_id.alias("fetch_id"),
    )
    moves_df = detect_price_moves(quotes_df, make_df(spark, ANCHORS_SCHEMA, []), 0.1)
    expected = compute_price_alerts(
        sorted(collect_rows(quotes_df.select("coin_id", "timestamp", "price_usd")))
    )
    rows = collect_rows(moves_df)
    assert sorted(row for row in rows if row[3]) == expected
    assert sorted(row[0] for row in rows if not row[3]) == sorted(price_exprs)


@table_test_settings
@given(
    st.dictionaries(
        st.integers(-9, 9) | st.integers(-2000, 2000), st.floats(1, 9), min_size=30
    )
)
def test_ewma_uses_full_history_without_overflow(spark, values):
    def compute_ewma(day):
        history_days = [d for d in values if d <= day]
        return fmean(
            [values[d] for d in history_days], [0.5 ** (day - d) for d in history_days]
        )

    expected = [
        (EPOCH.date() + timedelta(day), value, compute_ewma(day))
        for day, value in values.items()
    ]
    input_df = make_df(
        spark, "calc_date date, value double", [row[:2] for row in expected]
    )
    assert_same_rows(with_ewma(input_df, [], "value", "trend", half_life=1), expected)
