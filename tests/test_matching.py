"""Test components, hierarchies, fuzzy and spatial matching against brute force on synthetic data."""

import itertools
import math
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from chargelake.functions.geo import EARTH_RADIUS_M
from chargelake.matching.stations import cluster_posts_into_sites
from chargelake.operators.components import label_components
from chargelake.operators.hierarchy import subtree_sums, trace_roots
from chargelake.operators.similarity import similar_pairs
from tests.support import assert_rows_equal, frame

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def reference_connected_components(nodes, edges) -> list[tuple]:
    """Return ``(node, smallest node in its component, component size)`` using set unions."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return [(node, min(members), len(members)) for node, members in components.items()]


def test_labels_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(700)] + [(1500, n) for n in range(1000, 1600)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges += edges[::9]
    nodes = frame(spark, "id int", [(n,) for n in range(2500)])
    labelled = label_components(
        nodes, "id", frame(spark, "a int, b int", edges), "group", "size"
    )
    assert_rows_equal(labelled, reference_connected_components(range(2500), edges))


def test_isolated_nodes_are_singleton_components(spark):
    nodes = frame(spark, "id string", [("a",), ("",)])
    self_loop = frame(spark, "a string, b string", [("a", "a")])
    assert_rows_equal(
        label_components(nodes, "id", self_loop, "group", "size"),
        [("a", "a", 1), ("", "", 1)],
    )


def build_edge_case_parent_map() -> dict[int, int | None]:
    """Build a deep chain, wide fan-out, 1/2/8/37-node cycles with tails, and dangling parents."""
    rng = random.Random(2)
    parents = {0: None, 150: 9999} | {n: n - 1 for n in range(1, 150)}
    for start, length in ((200, 1), (210, 2), (220, 8), (230, 37)):
        parents |= {start + n: start + (n + 1) % length for n in range(length)}
    parents |= (
        {300: 221}
        | {n: n - 1 for n in range(301, 370)}
        | dict.fromkeys(range(400, 600), 150)
    )
    for node in range(600, 800):
        parents[node] = rng.choice([None, *parents])
    return parents


PARENT_MAPS = [
    build_edge_case_parent_map(),
    {1: None, 2: 7},
    {1: 2, 2: 3, 3: 4, 4: 5, 5: 1},
    {1: 1},
    {},
]


def get_ancestor_chain(node: int, parents: dict) -> list[int]:
    chain = [node]
    while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


@pytest.mark.parametrize("parents", PARENT_MAPS)
def test_trace_roots_finds_roots_and_detects_cycles(spark, parents):
    chains = [get_ancestor_chain(node, parents) for node in parents]
    expected = [
        (
            (c[0], None, None, True)
            if parents[c[-1]] in parents
            else (c[0], c[-1], len(c) - 1, False)
        )
        for c in chains
    ]
    assert_rows_equal(
        trace_roots(frame(spark, "id int, parent int", parents.items())), expected
    )


@pytest.mark.parametrize("parents", PARENT_MAPS)
def test_subtree_sums_count_each_descendant_once(spark, parents):
    sums = {node: [0, 0] for node in parents if node in parents.values()}
    for node in parents:
        for ancestor in filter(sums.__contains__, get_ancestor_chain(node, parents)):
            sums[ancestor] = [sums[ancestor][0] + 1, sums[ancestor][1] + node]
    rows = [(node, parent, 1, node) for node, parent in parents.items()]
    nodes = frame(spark, "id int, parent int, n bigint, total bigint", rows)
    assert_rows_equal(
        subtree_sums(nodes, ["n", "total"]), [(node, *s) for node, s in sums.items()]
    )


@cache
def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_similar_pairs_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def generate_word(max_length: int, alphabet: str = "abé😀") -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    texts = [("short", generate_word(7)) for _ in range(150)] + [
        ("long", "x" * 40 + generate_word(3)) for _ in range(20)
    ]
    texts += [
        ("same ending", generate_word(5, "abcdefgé") + " sa") for _ in range(250)
    ] + [("lone", "ab")]
    rows = [(n, block, text) for n, (block, text) in enumerate(texts)]
    expected = [
        (a[0], b[0], a[1], edit_distance(a[2], b[2]))
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) <= max_edits
    ]
    df = frame(
        spark,
        "id int, block string, text string",
        [*rows, (-1, None, "a"), (-2, None, "a")],
    )
    assert_rows_equal(similar_pairs(df, max_edits), expected)


def haversine_distance_m(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_scattered_points() -> list[tuple]:
    rng = random.Random(3)
    local_points = [
        (
            38.7 + rng.uniform(0, 450) * DEGREES_PER_METRE,
            -9.1 + rng.uniform(0, 580) * DEGREES_PER_METRE,
        )
        for _ in range(300)
    ]
    polar_points = [
        (90 - rng.uniform(0, 80) * DEGREES_PER_METRE, rng.uniform(-180, 180))
        for _ in range(20)
    ]
    antimeridian_points = [
        (0.0, 180 - 10 * DEGREES_PER_METRE),
        (0.0, -180 + 10 * DEGREES_PER_METRE),
        (0.0, -180 + 40.1 * DEGREES_PER_METRE),
    ]
    return local_points + polar_points + antimeridian_points + [local_points[0]] * 150


def generate_radius_boundary_points() -> list[tuple]:
    """Generate three dense diagonal lines, spaced just inside and just outside the 30 m radius."""
    positions = []
    for offset_m in (0.0, 29.999, 60.01):
        for step in range(200):
            north = (step / 5 + offset_m) / math.sqrt(2)
            east = (step / 5 - offset_m) / math.sqrt(2)
            positions.append((north * DEGREES_PER_METRE, 20 + east * DEGREES_PER_METRE))
    return positions


@pytest.mark.parametrize(
    "positions",
    [generate_scattered_points(), generate_radius_boundary_points()],
    ids=["scattered", "crowded"],
)
def test_site_clustering_matches_brute_force(spark, positions):
    posts = dict(enumerate(random.Random(4).sample(positions, len(positions))))
    edges = [
        (a, b)
        for a, b in itertools.combinations(posts, 2)
        if haversine_distance_m(posts[a], posts[b]) <= 30
    ]
    df = frame(
        spark,
        "eq_id int, latitude double, longitude double",
        [(n, *p) for n, p in posts.items()],
    )
    assert_rows_equal(
        cluster_posts_into_sites(df, 30.0), reference_connected_components(posts, edges)
    )


def test_similar_pairs_spreads_skewed_name_across_partitions(spark):
    names = spark.range(2003).selectExpr(
        "id", "'x' AS block", "if(id < 3, 'anna', 'ana') AS text"
    )
    pairs = (
        similar_pairs(names, 2).withColumn("task", F.spark_partition_id()).toPandas()
    )
    assert (
        len(pairs) == len(pairs.drop_duplicates(["id_a", "id_b"])) == 2003 * 2002 // 2
    )
    assert (pairs.id_a < pairs.id_b).all()
    assert (pairs.n_edits == ((pairs.id_a < 3) & (pairs.id_b >= 3))).all()
    assert pairs.task.value_counts(normalize=True).max() < 0.3
