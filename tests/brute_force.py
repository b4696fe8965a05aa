"""Brute-force reference implementations for job logic that SQL cannot express."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from itertools import groupby
from statistics import fmean

import numpy as np

from tests.support import parse_utc, read_records


def tokenize(title):
    runs = groupby((title or "").lower(), str.isalpha)
    return ["".join(run) for is_word, run in runs if is_word]


def read_deduplicated_records(data_dir, table_name):
    """Read a raw table, deduplicating redelivered rows on the first column."""
    return list(
        {
            next(iter(row.values())): row for row in read_records(data_dir, table_name)
        }.values()
    )


def load_polarities(data_dir):
    entries = read_records(data_dir, "lexicon")
    return {
        entry["word"]: entry["polarity"]
        for entry in entries
        if entry["polarity"] is not None
    }


def score_title(title, polarities):
    return float(
        np.float32(
            fmean([polarities[w] for w in tokenize(title) if w in polarities] or [0])
        )
    )


def parse_timestamp_or_none(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{6})?", text or ""):
        return None
    try:
        return parse_utc(text)
    except ValueError:
        return None


class HeadingParser(HTMLParser):
    """Collect the text fragments of each heading on a page, with ``None`` marking a line break."""

    def __init__(self, tag, html):
        super().__init__()
        self.tag, self.found, self.pieces = tag, [], None
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == self.tag:
            self.pieces = [""]
            self.found.append(self.pieces)
        elif self.pieces:
            self.pieces += [None, ""] if tag == "br" else [""]

    def handle_endtag(self, tag):
        if tag == self.tag:
            self.pieces = None
        elif self.pieces:
            self.pieces.append("")

    def handle_comment(self, text):
        if self.pieces:
            self.pieces.append("")

    def handle_data(self, text):
        if self.pieces and self.cdata_elem not in ("script", "style"):
            self.pieces[-1] += text


def extract_long_headings(tag, html, keep_spaces):
    """Yield the 1-based position and text of each heading longer than 15 characters."""
    for position, parts in enumerate(HeadingParser(tag, html).found, start=1):
        if keep_spaces:
            title = " ".join(
                "".join(" " if part is None else part for part in parts).split()
            )
        else:
            title = "".join(part.strip() for part in parts if part)
        if len(title) > 15:
            yield position, title


def was_downloaded(page):
    return page["html"] is not None and (page["http_status"] or 400) < 400


def extract_page_headlines(data_dir):
    """Return ``(page, position, title)`` for each headline on the downloaded front pages."""
    return [
        (page, position, title)
        for page in filter(
            was_downloaded, read_deduplicated_records(data_dir, "news_pages")
        )
        for position, title in extract_long_headings(
            "h3", page["html"], keep_spaces=False
        )
    ]


def build_headline_registry(data_dir):
    occurrences = defaultdict(list)
    for page, _, title in extract_page_headlines(data_dir):
        occurrences[title].append((page["fetched_at"], page["page_id"], page["source"]))
    return [
        (title, *min(fetches), max(fetches)[0])
        for title, fetches in occurrences.items()
    ]


def compute_price_alerts(quotes):
    """Compute price alerts from ``(coin_id, time, price)`` quotes in arrival order."""
    alerts = []
    latest_times = {}
    reference_prices = {}
    for coin_id, time, price in quotes:
        if coin_id not in latest_times or time > latest_times[coin_id]:
            latest_times[coin_id] = time
            history = reference_prices.setdefault(coin_id, [price])
            if (ratio := price / history[-1]) >= 1.1 or ratio <= 0.9:
                direction = "up" if ratio > 1 else "down"
                alerts.append(
                    (coin_id, len(history), time, direction, price, history[-1])
                )
                history.append(price)
    return alerts


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def group_by_similarity(items, threshold, max_gap_seconds):
    """Assign each ``(id, time, tokens)`` item to a group by pairwise Jaccard similarity."""
    items = sorted(
        (time, item_id, frozenset(tokens)) for item_id, time, tokens in items
    )
    edges = []
    for index, (time, item_id, tokens) in enumerate(items):
        for other_time, other_id, other_tokens in items[index + 1 :]:
            if (other_time - time).total_seconds() > max_gap_seconds:
                break
            intersection_size = len(tokens & other_tokens)
            union_size = len(tokens | other_tokens)
            if (
                intersection_size * threshold.denominator
                >= union_size * threshold.numerator
            ):
                edges.append((item_id, other_id))
    return find_connected_components([item_id for _, item_id, _ in items], edges)
