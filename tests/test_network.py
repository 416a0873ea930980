"""Tests for co-star groups and centrality against exact single-machine implementations."""

import random

import pytest

from reelstream.operators.centrality import membership_centrality
from reelstream.operators.components import connected_components
from reelstream.plans.catalogue import network
from tests import brute_force
from tests.building import make_df, write_tables
from tests.comparing import assert_rows, data_folder, collect_rows, run_sql

CHAIN = [[n, n + 1] for n in range(1000, 1300)]
STAR = [[-7, n, n] for n in range(2000, 2200)]
EDGE_CASE_CASTS = [*CHAIN, *STAR, [2**62], [5, None], [None], [], None]


@pytest.fixture(scope="module", params=["odd", "shared"])
def folder(request, tmp_path_factory):
    if request.param == "shared":
        return data_folder("sf0.01")
    casts = [
        cast and [*({"id": actor_id} for actor_id in cast), None]
        for cast in EDGE_CASE_CASTS
    ]
    return write_tables(
        tmp_path_factory.mktemp("casts"), credits=list(enumerate(casts))
    )


def read_casts(folder):
    rows = collect_rows(
        run_sql("SELECT [member.id FOR member IN cast_members] FROM credits", folder)
    )
    return [set(cast or []) - {None} for (cast,) in rows]


def test_costar_groups(spark, folder):
    assert_rows(
        network.costar_groups(spark, folder),
        brute_force.costar_groups(read_casts(folder)),
    )


def test_actor_influence(spark, folder):
    expected = brute_force.actor_influence(read_casts(folder))
    assert_rows(network.actor_influence(spark, folder), expected, tolerance=5e-7)


def test_connected_components_when_graph_exceeds_edges_per_task(spark):
    edges = [tuple(cast[:2]) for cast in CHAIN + STAR] + [(9, 9)]
    random.Random(1).shuffle(edges)
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), edges_per_task=40
    )
    nodes_by_component = {}
    for node, component in collect_rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    star, singleton, chain = sorted(map(sorted, nodes_by_component.values()))
    assert (star, singleton, chain) == (
        [-7, *range(2000, 2200)],
        [9],
        [*range(1000, 1301)],
    )


def test_centrality_with_too_many_members_to_broadcast(spark):
    casts = [set(cast) for cast in CHAIN[:20] + STAR[:30]]
    rows = [(group, member) for group, cast in enumerate(casts) for member in cast]
    scores_df = membership_centrality(
        make_df(spark, "group bigint, member bigint", rows),
        tolerance=5e-7,
        max_broadcast_members=0,
        groups_per_shard=4,
    )
    assert_rows(scores_df, brute_force.actor_influence(casts), tolerance=5e-7)
