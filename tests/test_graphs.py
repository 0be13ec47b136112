"""Test the iterative graph jobs against in-memory reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from starloom.reports import audience, journeys
from starloom.schema import FACTS
from tests import awkward
from tests.support import assert_same_rows, at, collect_dicts, make_df, read_rows


def compute_expected_clusters(rows):
    addresses_by_user = defaultdict(set)
    users_by_address = defaultdict(set)
    for row in rows:
        if row["user_sk"] is not None:
            addresses_by_user[row["user_sk"]] |= {row["location_sk"]} - {None}
            users_by_address[row["location_sk"]].add(row["user_sk"])
    unvisited = set(addresses_by_user)
    while unvisited:
        component = [unvisited.pop()]
        for user in component:
            neighbours = unvisited & set().union(
                *(users_by_address[address] for address in addresses_by_user[user])
            )
            unvisited -= neighbours
            component += neighbours
        addresses = set().union(*(addresses_by_user[user] for user in component))
        yield from (
            (user, min(component), len(component), len(addresses)) for user in component
        )


def assert_page_ranks_correct(spark, rows):
    events = {
        tuple(
            row[name]
            for name in ("user_sk", "event_timestamp", "event_id", "content_sk")
        )
        for row in rows
    }
    events = sorted(event for event in events if None not in event)
    index_by_page = {page: i for i, page in enumerate({event[3] for event in events})}
    transition_counts = np.zeros((len(index_by_page), len(index_by_page)))
    for prev, curr in pairwise(events):
        if (
            prev[0] == curr[0]
            and prev[3] != curr[3]
            and curr[1] - prev[1] <= timedelta(minutes=30)
        ):
            transition_counts[index_by_page[prev[3]], index_by_page[curr[3]]] += 1
    out_weights = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0,
        0.85 * transition_counts / np.maximum(out_weights, 1)
        + 0.15 / len(index_by_page),
        1 / len(index_by_page),
    )
    expected_scores = np.linalg.matrix_power(transition_matrix, 512)[0]

    ranked_pages = collect_dicts(
        journeys.compute_page_centrality(make_df(spark, FACTS, rows))
    )
    assert sorted(row["content_sk"] for row in ranked_pages) == sorted(index_by_page)
    for row in ranked_pages:
        page = index_by_page[row["content_sk"]]
        assert (row["moves_in"], row["moves_out"]) == (
            transition_counts[:, page].sum(),
            transition_counts[page].sum(),
        )
        assert row["score"] == pytest.approx(expected_scores[page], rel=1e-7)


def test_clusters_on_sample_tables(spark, data_dir):
    rows = read_rows(data_dir / "sf0.01", FACTS)
    assert_same_rows(
        audience.cluster_users_by_address(make_df(spark, FACTS, rows)),
        compute_expected_clusters(rows),
    )


def test_clusters_with_long_chain_and_high_degree_address(spark, as_if_large):
    users = random.Random(1).sample(range(-5000, 5000), 700)
    edges = [
        (user, 1000 + i + offset)
        for i, user in enumerate(users[:300])
        for offset in (0, 1)
    ]
    edges += [(user, -1) for user in users[300:600]] + [
        (user, i // 2) for i, user in enumerate(users[600:])
    ]
    edges += [
        (awkward.LEAST, None),
        (awkward.GREATEST, None),
        (None, -1),
        (None, 1000),
        (users[0], None),
        edges[0],
    ]
    rows = [
        {"event_id": 1, "user_sk": user, "location_sk": address}
        for user, address in edges
    ]
    assert_same_rows(
        audience.cluster_users_by_address(make_df(spark, FACTS, rows)),
        compute_expected_clusters(rows),
    )


def test_pagerank_on_sample_tables(spark, data_dir):
    assert_page_ranks_correct(spark, read_rows(data_dir / "sf0.01", FACTS))


def test_pagerank_on_edge_case_tables(spark, as_if_large):
    assert_page_ranks_correct(spark, awkward.generate_tables()[FACTS])


def test_pagerank_converges_with_cycles_dangling_nodes_and_isolated_pages(spark):
    journeys_by_user = [[1, 2, 3, 2, 3], [4, 5, 6, 7, 8, 5], [1, 9], [10]]
    rows = [
        {
            "event_id": 1,
            "user_sk": user,
            "content_sk": page,
            "event_timestamp": at(30 * step),
        }
        for user, pages in enumerate(journeys_by_user)
        for step, page in enumerate(pages)
    ]
    assert_page_ranks_correct(spark, rows)
