"""Check that grouping without all-pairs comparison matches a brute-force reference."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from random import Random

import numpy as np
import pytest

from tests.support import index_by_key, make_df, run_sql, sorted_tuples
from wellmart.filings import COMPANY, LOCATION, WELL
from wellmart.functions.geo import EARTH_RADIUS_METRES
from wellmart.jobs import analytics, sql
from wellmart.operators.components import with_connected_components
from wellmart.operators.proximity import with_proximity_groups
from wellmart.operators.spelling import with_fuzzy_match_groups

DEGREES_PER_METRE = np.degrees(1 / EARTH_RADIUS_METRES)


def components_from_edges(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def components_from_labels(df, node_col: str) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in sorted_tuples(df, node_col, "component"):
        members[label].add(node)
    return set(map(frozenset, members.values()))


def one_edit_apart(a: str, b: str, min_length: int) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) < min_length:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force_neighbour_pairs(
    coords_degrees: np.ndarray, radius_metres: float
) -> list[list[int]]:
    lat, lon = np.radians(coords_degrees).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    distance = 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
    return np.argwhere(np.triu(distance <= radius_metres, 1)).tolist()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_connected_components_of_chain_star_and_sparse_graph_in_small_chunks(spark):
    rng = Random(5)
    chain = rng.sample(range(1_000), 1_000)
    edges = [
        *itertools.pairwise(chain),
        *((1_000, spoke) for spoke in range(1_000, 2_000)),
        *(rng.choices(range(2_000, 3_000), k=2) for _ in range(450)),
    ]
    edges_df = make_df(spark, "a bigint, b bigint", edges)
    result_df = with_connected_components(
        spark.range(3_000), "id", edges_df, chunk_edges=200
    )
    assert components_from_labels(result_df, "id") == components_from_edges(
        range(3_000), edges
    )


def test_fuzzy_matching_links_all_single_edits_but_not_transpositions(spark):
    rng = Random(6)
    names = {
        "".join(rng.choices("ABé\U0001f6e2", k=rng.randint(4, 7))) for _ in range(500)
    }
    names |= {"XYZWV", "YXZWV"}
    edges = [
        pair for pair in itertools.combinations(names, 2) if one_edit_apart(*pair, 5)
    ]
    result_df = with_fuzzy_match_groups(
        make_df(spark, "name string", zip(names)), "name", min_length=5
    )
    assert len(edges) > 100
    assert components_from_labels(result_df, "name") == components_from_edges(
        names, edges
    )


def test_proximity_groups_handle_pole_date_line_and_dense_clusters(spark):
    rng = np.random.default_rng(7)
    diagonal = np.linspace(0, 300, 150)[:, None] * [1, 1]
    unit_normal = np.array([1, -1]) / np.sqrt(2)
    offsets_metres = [
        rng.uniform(5_000, 7_000, (400, 2)),
        rng.uniform(9_000, 9_030, (200, 2)),
        np.full((50, 2), 12_000),
        # Dense diagonal lines: all bounding boxes are within the radius, but only two of the lines are.
        *(diagonal + unit_normal * gap for gap in (0, 100.2, 200.1)),
    ]
    date_line = rng.uniform(-400, 400, (60, 2)) * DEGREES_PER_METRE
    date_line[:, 1] -= 180 * np.sign(date_line[:, 1])
    pole = rng.uniform([90 - 500 * DEGREES_PER_METRE, -180], [90, 180], (60, 2))
    points = np.vstack([np.vstack(offsets_metres) * DEGREES_PER_METRE, date_line, pole])
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    points_df = make_df(spark, "id int, lat double, lon double", rows)
    result_df = with_proximity_groups(points_df, "lat", "lon", 100)
    expected = components_from_edges(
        range(len(points)), brute_force_neighbour_pairs(points, 100)
    )
    assert components_from_labels(result_df, "id") == expected


def test_operator_name_groups_match_brute_force(spark, data_dir):
    names = run_sql(data_dir, f"SELECT {COMPANY} FROM annual_production")[0].drop_null()
    filing_counts = Counter(names.to_pylist())

    def normalize_name(name: str) -> str:
        chars = (c for c in name if c.isalnum() or not (c.isascii() or c.isspace()))
        return "".join(c.upper() if c.isascii() else c for c in chars)

    match_keys = {
        name: normalize_name(name) for name in filing_counts if normalize_name(name)
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(match_keys, 2)
        if match_keys[a] == match_keys[b]
        or one_edit_apart(match_keys[a], match_keys[b], 8)
    ]
    assert sorted_tuples(analytics.operator_name_groups(spark, data_dir)) == sorted(
        (
            name,
            filing_counts[name],
            min(group, key=lambda n: (-filing_counts[n], n)),
            len(group),
        )
        for group in components_from_edges(match_keys, edges)
        for name in group
    )


def test_operator_shared_well_groups_match_brute_force(spark, data_dir):
    wells = defaultdict(set)
    staged = run_sql(data_dir, sql.build_statement("stage_annual_production"))
    for company, well in sorted_tuples(staged, COMPANY, WELL):
        if company and well is not None:
            wells[company].add(well)
    edges = [(a, b) for a, b in itertools.combinations(wells, 2) if wells[a] & wells[b]]
    assert sorted_tuples(
        analytics.operator_shared_well_groups(spark, data_dir)
    ) == sorted(
        (
            name,
            len(wells[name]),
            min(group),
            len(group),
            len(set().union(*map(wells.get, group))),
        )
        for group in components_from_edges(wells, edges)
        for name in group
    )


def test_well_site_clusters_match_brute_force(spark, data_dir):
    positions, oil_by_well = {}, {}
    dim_well = run_sql(data_dir, sql.build_statement("build_dim_well"))
    for well, location, lifetime_oil in sorted_tuples(
        dim_well, WELL, LOCATION, "lifetime_oil_bbl"
    ):
        match = re.search(r"\((-?\d+\.\d+), (-?\d+\.\d+)\)", location or "", re.ASCII)
        if match and abs(float(match[1])) <= 90 and abs(float(match[2])) <= 180:
            positions[well], oil_by_well[well] = (
                float(match[1]),
                float(match[2]),
            ), lifetime_oil
    wells = list(positions)
    edges = [
        (wells[a], wells[b])
        for a, b in brute_force_neighbour_pairs(np.array([*positions.values()]), 100)
    ]
    sites = index_by_key(analytics.well_site_clusters(spark, data_dir), WELL)
    assert {well: tuple(row.values())[1:] for well, row in sites.items()} == {
        well: (
            *positions[well],
            min(site),
            len(site),
            pytest.approx(sum(map(oil_by_well.get, site))),
        )
        for site in components_from_edges(wells, edges)
        for well in site
    }
