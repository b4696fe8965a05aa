"""Small raw tables of edge-case test data.

All assets, outlets and headlines are synthetic, and the malformed bodies and pages are
intentional. The rows span March 1, where the incremental jobs split their input, and the start
of daylight saving time in New York.
"""

import json
import random
from datetime import timedelta
from html import escape
from itertools import count

from tests.support import parse_utc, to_epoch_seconds

FIRST_DAY = parse_utc("2024-02-12T00:00:00")
DAY_COUNT = 30

ASSETS = [
    ("alpha", "Alpha", "ALP"),
    ("ALPHA", None, "ALP"),
    ("beta.v2", "Bétaine", None),
    ('gamma, "the" <coin> & co\n', "Gamma", "GAMMA"),
    (" delta ", "Delta", "DLT"),
    ("frozen", "Frozen", "FRZ"),
    ("never-quoted", "Omega", "OMG"),
    ("nameless", None, None),
]

LEXICON = [
    ("good", 0.75, None),
    ("great", 1.0, None),
    ("bad", -0.75, None),
    ("grim", -0.375, None),
    ("flat", 0.0, None),
    ("süß", 0.25, None),
    ("pretty", 0.125, 1.5),
    ("not", None, -0.5),
    ("very", None, 1.75),
    ("market", None, None),
]

EDGE_CASE_TITLES = [
    None,
    "",
    " \t ",
    "+1.25% / 17:30",
    "Exactly fifteen",
    "Exactly sixteen.",
    "ALPHA\tlooks  GOOD\n",
    " alpha looks good",
    "Not very good, not bad: $ALP and Gamma's GAMMA",
    "very very great and pretty bad, not market good",
    'Bétaine is "süß" \\ Betaine isn\'t 🚀',
    "good bad flat",
    "Рынок растёт 市場",
    "～ great",
    "\U0001f600 great",
    "Alphabet is no alpha" + " and on and on" * 400 + " until it turns grim for Omega",
]

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "3 hours ago",
    "2024-02-30T10:00:00",
    "2024-02-20T24:00:00",
    "2024-02-20T23:59:60",
    "2024-02-20 10:00:00",
    "2024-02-20T10:00:00Z",
    "2024-02-20T10:00:00\n",
    "2024-02-20",
    "2024-02-20T10:00:00",
    "2024-02-20T10:00:00.000000",
    "2024-02-20T23:59:59.999999",
    "2024-03-10T02:30:00",
    "2024-03-10T03:30:00",
]

CORRUPT_BODIES = [
    None,
    "",
    " \n",
    "{}",
    "{ \n}",
    "[]",
    "null",
    "12",
    '"text"',
    "<html>429</html>",
]

EDGE_CASE_ENTRIES = {
    "_meta": {"usd": 1, "last_updated_at": 1709200000},
    "status": {"error_code": 429},
    "notice": "maintenance",
    "gone": None,
    "hollow": {},
    "listed": [{"usd": 1}],
    "ALPHA": {"usd": 3, "USD": 4, "last_updated_at": 1709200000},
    "quoted": {"usd": "12.5", "usd_24h_vol": True, "last_updated_at": 1709200000},
    "timeless": {
        "usd": 1.25e-07,
        "last_updated_at": "soon",
        "tags": ["a"],
        "links": {"b": 1},
    },
    "free": {"usd": 0, "usd_market_cap": None, "last_updated_at": 1709200000},
    "owing": {"usd": -1.0, "usd_market_cap": 10**20, "last_updated_at": 1709200000},
    "in-millis": {"usd": 2.0, "last_updated_at": 1709200000000},
}

EDGE_CASE_HEADINGS = [
    "<h3>Exactly fifteen</h3><h3></h3><h3>Exactly sixteen.</h3>",
    "<H3 CLASS=lead title='a > b'>Upper-case tag with an angle</H3 >",
    '<h3\ndata-x="</h3>">\n <a href="?a=1&amp;b">Inner <b>tags</b><br>and a break</a> </h3>',
    "<!-- <h3>A heading inside a comment</h3> -->",
    "<script>x = '<h3>A heading inside a script</h3>'</script>",
    "<STYLE>a:after{content:'<h3>A heading inside a style</h3>'}</STYLE>",
    "<h3>Around<!-- a </h3> comment --> and <script>'a script'</script> it goes on</h3>",
    "<h3>&nbsp;R&amp;D &amp;amp; caf&eacute; &#8364;5 &#x1F680; &lt;b&gt; &rarr; </h3>",
    "<h3>One < two, and three > two</h3>",
    "<h3>🚀🚀🚀🚀🚀🚀🚀🚀🚀🚀</h3><h30>Another element altogether</h30>",
    '<a title="<h3>A heading inside an attribute</h3>">link</a>',
]


def build_edge_case_tables():
    """Build deterministic rows, as dicts, for every raw table."""
    rng = random.Random(7)
    titles = [_generate_title(rng) for _ in range(120)]
    pages = _generate_pages(rng, titles)
    feed_tables = {
        "price_quotes": _assign_shuffled_ids("quote_id", _generate_quotes(rng), rng),
        "price_snapshots": _assign_shuffled_ids(
            "snapshot_id", _generate_responses(rng), rng
        ),
        "headlines": _assign_shuffled_ids(
            "headline_id", _generate_headlines(rng, titles), rng
        ),
        "headline_files": _assign_shuffled_ids("file_id", _files(rng, titles), rng),
        "headline_labels": _assign_shuffled_ids("label_id", _generate_labels(rng), rng),
        "news_pages": _assign_shuffled_ids("page_id", pages, rng),
    }
    edits = [("good", -0.5, 1), ("good", 0.5, 1), ("good", 1.0, 0), ("bad", None, 0)]
    edits += [("market", 0.25, 0), ("rally", 0.5, 0), ("unlisted", None, 0)]
    return {
        **{name: rows + rows[::9] + rows[:2] for name, rows in feed_tables.items()},
        "pages": [
            {
                "page_id": page_id,
                "html": page["html"] and page["html"].replace("h3", "h1"),
            }
            for page_id, page in enumerate(pages)
        ],
        "assets": [dict(zip(("coin_id", "name", "symbol"), row)) for row in ASSETS],
        "lexicon": [dict(zip(("word", "polarity", "factor"), row)) for row in LEXICON],
        "lexicon_edits": [
            {
                "edit_id": edit_id,
                "word": word,
                "polarity": polarity,
                "edited_at": _make_timestamp(day),
            }
            for edit_id, (word, polarity, day) in enumerate(edits)
        ],
    }


def _assign_shuffled_ids(id_column, rows, rng):
    """Assign unique random IDs that are independent of arrival order."""
    ids = rng.sample(range(-5, 10 * len(rows)), len(rows))
    return [{**row, id_column: row_id} for row, row_id in zip(rows, ids, strict=True)]


def _make_timestamp(day, hours=0.0):
    return FIRST_DAY + timedelta(days=day, hours=hours)


def _format_iso(timestamp):
    return timestamp.replace(tzinfo=None).isoformat()


def _generate_title(rng):
    vocabulary = [word for word, *_ in LEXICON] + [
        "rally",
        "Alpha",
        "ALP",
        "Gamma",
        "DLT",
        "FRZ",
    ]
    return " ".join(rng.choices(vocabulary, k=rng.randint(3, 7)))


def _generate_quotes(rng):
    rows = []
    for coin_id, price, quotes_per_day in [
        ("alpha", 990.0, 24),
        ("ALPHA", 0.004, 1),
        ("beta.v2", 12.0, 3),
        (ASSETS[3][0], 1234.5, 2),
        (" delta ", 5.0, 3),
        ("frozen", 0.1, 3),
        ("", 7.0, 1),
    ]:
        for day in range(DAY_COUNT):
            if day == 3 or (quotes_per_day == 1 and day % 7 < 2):
                continue
            # Whole hours put quotes exactly on the boundaries of every lookback and holding period.
            for hour in sorted(rng.sample(range(24), quotes_per_day)):
                price *= 1 if coin_id == "frozen" else rng.uniform(0.96, 1.04)
                bad_prices = [None, 0.0, -1.0] + (
                    [] if coin_id == "frozen" else [price * 3]
                )
                quote = {
                    "coin_id": coin_id,
                    "usd": rng.choice(bad_prices) if rng.random() < 0.08 else price,
                    "usd_market_cap": rng.choice([None, 0.0, price * 1e6, price * 2e6]),
                    "usd_24h_vol": (
                        rng.choice([None, 0.0, price * 9]) if coin_id else None
                    ),
                    "usd_24h_change": rng.choice([None, 0.5, -7.5]),
                    "last_updated_at": int(_make_timestamp(day, hour).timestamp()),
                    "fetched_at": _make_timestamp(
                        day, hour + rng.choice([-0.001, 0.1, 0.1, 0.1, 90])
                    ),
                }
                rows.append(quote)
                if rng.random() < 0.15:
                    fetched_at = quote["fetched_at"] + timedelta(
                        days=rng.choice([0, 1, 9])
                    )
                    revised_price = rng.choice([quote["usd"], *bad_prices])
                    rows.append(
                        {**quote, "usd": revised_price, "fetched_at": fetched_at}
                    )
    for coin_id, usd, last_updated_at, day in [
        ("alpha", 1.0, None, 1),
        ("alpha", 2.0, None, 25),
        ("untimed", None, None, 2),
        ("in-millis", 1.0, 1709200000000, 2),
        ("before-1970", 2.675, -1, 2),
        ("half", 1234.5, to_epoch_seconds("2024-02-20T23:59:59"), 9),
        ("owing", -1.005, to_epoch_seconds("2024-02-20T00:00:00"), 9),
    ]:
        fields = {
            "usd": usd,
            "last_updated_at": last_updated_at,
            "fetched_at": _make_timestamp(day),
        }
        rows.append({"coin_id": coin_id, **fields})
    return rows


def _generate_headlines(rng, titles):
    rows = []
    for day in (day for day in range(1, DAY_COUNT + 1) if day not in (6, 20)):
        for title in (
            rng.sample(titles, 4) + rng.sample(EDGE_CASE_TITLES, 2) + ["A great advert"]
        ):
            scrape_time = _make_timestamp(day, rng.randrange(20))
            source = rng.choice(["wire", "wire", "daily", None])
            for _ in range(rng.randint(1, 3)):
                landed_at = scrape_time + timedelta(days=rng.choice([0, 0, 0, 12]))
                fields = {
                    "title": title,
                    "scraped_at": _format_iso(scrape_time),
                    "landed_at": landed_at,
                }
                rows.append({"source": source, **fields})
                if rng.random() < 0.1:
                    rows.append(
                        {
                            **fields,
                            "source": "Wire",
                            "landed_at": _make_timestamp(day + 15),
                        }
                    )
                scrape_time += timedelta(hours=2, microseconds=rng.choice([-1, 0, 1]))
    rows += [
        {
            "source": "wire",
            "title": "All week",
            "scraped_at": _format_iso(scrape_time),
            "landed_at": scrape_time,
        }
        for scrape_time in (_make_timestamp(8, 1.5 * step) for step in range(70))
    ]
    return rows + [
        {
            "source": "daily",
            "title": title,
            "scraped_at": scraped_at,
            "landed_at": _make_timestamp(28),
        }
        for scraped_at in EDGE_CASE_TIMESTAMPS
        for title in ("Grim for Alpha", None)
    ]


def _generate_responses(rng):
    timestamps = [
        to_epoch_seconds("2024-02-29T23:59:59"),
        to_epoch_seconds("2024-03-01T00:00:00"),
        1709400000,
        None,
    ]

    def make_body():
        entries = {
            coin_id: {
                "usd": rng.choice([None, 7, round(rng.uniform(1, 2000), 6)]),
                "usd_market_cap": rng.uniform(1e6, 1e12),
                "usd_24h_vol": rng.uniform(1, 1e9),
                "eur": 6.5,
                "eur_24h_change": -0.4,
                "last_updated_at": rng.choice(timestamps),
            }
            for coin_id, *_ in rng.sample(ASSETS, 3)
        }
        return json.dumps(
            entries | dict(rng.sample(list(EDGE_CASE_ENTRIES.items()), 3)), indent=4
        )

    bodies = [make_body() for _ in range(24)] + [json.dumps(EDGE_CASE_ENTRIES)]
    bodies += [
        *CORRUPT_BODIES,
        make_body()[:-40],
        make_body() + "}",
        make_body() + make_body(),
        f"[{make_body()}]",
    ]
    return [
        {
            "fetched_at": _make_timestamp(17, rng.randrange(0, 60, 6)),
            "requested_ids": rng.choice(
                [[], ["alpha", "alpha", None, "ALPHA", *EDGE_CASE_ENTRIES]]
            ),
            "vs_currencies": rng.choice(["usd", "usd,eur,usd", "USD,jpy"]),
            "body": body,
        }
        for body in bodies
    ]


def _files(rng, titles):
    def make_records():
        source = rng.choice(["wire", "wire", "daily"])
        sampled_titles = (
            rng.sample(titles[:20], 3)
            + rng.sample(EDGE_CASE_TITLES, 3)
            + ["An advert"] * 2
        )
        return [
            {
                "source": source,
                "title": title,
                "scraped_at": rng.choice(EDGE_CASE_TIMESTAMPS),
                "rank": 1,
            }
            for title in sampled_titles
        ] + [
            {},
            {"title": "No source for this one", "scraped_at": "2024-02-21T08:00:00"},
        ]

    bodies = [
        json.dumps(make_records(), indent=4, ensure_ascii=n % 2) for n in range(24)
    ]
    bodies += [
        *CORRUPT_BODIES,
        bodies[0][:-30],
        bodies[0] + "]",
        json.dumps(make_records()[0]),
    ]
    bodies += [
        json.dumps([*make_records(), invalid_record])
        for invalid_record in (None, 1, [])
    ]
    return [
        {"landed_at": _make_timestamp(rng.randrange(8)), "body": body}
        for body in bodies
    ]


def _generate_pages(rng, titles):
    def make_page():
        headings = [f"<h3>{escape(title)}</h3>" for title in rng.sample(titles[:15], 4)]
        parts = headings + headings[:1] + rng.sample(EDGE_CASE_HEADINGS, 4)
        return "<!DOCTYPE html><body>" + "<p>Text</p>".join(
            rng.sample(parts, len(parts))
        )

    responses = [(200, make_page()) for _ in range(20)]
    responses += [
        (200, None),
        (200, ""),
        (200, "<p>No headings</p>"),
        (399, "".join(EDGE_CASE_HEADINGS)),
    ]
    responses += [(200, make_page() + "<h3>Cut off in the middle of a <b>head")]
    responses += [
        (status, "<h3>Too many requests, try again</h3>") for status in (400, 503, None)
    ]
    microseconds = count(step=250_000)
    return [
        {
            "source": rng.choice(["wire", "daily"]),
            "url": "https://outlet.example/",
            "fetched_at": _make_timestamp(17, rng.randrange(0, 60, 12)).replace(
                microsecond=next(microseconds) % 500_000
            ),
            "http_status": status,
            "html": html,
        }
        for status, html in responses
    ]


def _generate_labels(rng):
    polarity = {word: value for word, value, _ in LEXICON if value}
    rows = []
    for title in [_generate_title(rng) for _ in range(400)] + EDGE_CASE_TITLES * 2:
        sentiment = sum(polarity.get(word, 0) for word in (title or "").split())
        label = (sentiment > 0.3) - (sentiment < -0.3)
        noisy_label = rng.choice([None, 2, 0]) if rng.random() < 0.05 else label
        labelled_at = _make_timestamp(rng.randrange(24))
        rows.append({"title": title, "label": noisy_label, "labelled_at": labelled_at})
    return rows
