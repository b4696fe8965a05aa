"""Tests for similarity grouping and connected components against a brute-force reference."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest

from tests import brute_force
from tests.support import assert_same_rows, parse_utc, make_df, read_records
from tickertone.operators.components import connected_components
from tickertone.session import default_settings


def expected_stories(data_dir):
    """Map each story ID to its titles as ``(title_id, title, first_seen)`` tuples."""
    occurrences_by_title = defaultdict(list)
    for row in read_records(data_dir, "headlines"):
        if (
            ts := brute_force.parse_timestamp_or_none(row["scraped_at"])
        ) and brute_force.tokenize(row["title"]):
            occurrences_by_title[row["title"]].append((row["headline_id"], ts))
    titles = [
        (min(records)[0], title, min(ts for _, ts in records))
        for title, records in occurrences_by_title.items()
    ]
    items = [
        (title_id, ts, brute_force.tokenize(title)) for title_id, title, ts in titles
    ]
    story_by_title_id = brute_force.group_by_similarity(
        items, Fraction(4, 5), 48 * 3600
    )
    stories = defaultdict(list)
    for title in titles:
        stories[story_by_title_id[title[0]]].append(title)
    return stories


def test_long_chains_across_partitions_form_one_component_each(spark):
    rng = random.Random(9)
    chains = [
        [rng.getrandbits(62) - 2**61 for _ in range(length)] for length in (400, 30, 2)
    ]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [(5, 5)]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = connected_components(
            make_df(spark, "a bigint, b bigint", edges)
        )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
