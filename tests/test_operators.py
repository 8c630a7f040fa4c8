"""Test the generic operators against plain Python across segment, bucket and salting settings."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from bedpulse.operators.graph import connected_components, traverse_chains
from bedpulse.operators.joins import salted_join
from bedpulse.operators.latest import get_latest_rows, filter_latest_candidates
from bedpulse.operators.ordered import (
    Ordering,
    compare_with_previous,
    with_running_aggregate,
    with_next_within,
)
from bedpulse.operators.proximity import cluster_by_distance, find_k_nearest
from bedpulse.operators.quantiles import exact_quantiles
from bedpulse.operators.runs import collapse_runs
from bedpulse.scratch import materialize, measure_size
from tests.brute_force import group_by
from tests.odd_rows import at_minute

GAP = timedelta(minutes=3)


def make_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema), "test").rows


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def brute_force_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def components_from_labels(labels_df):
    groups = group_by(labels_df.collect(), lambda row: row[1]).values()
    return {frozenset(node for node, _ in group) for group in groups}


@pytest.fixture(scope="module")
def series():
    """Return time-ordered (key, time, value) rows for each key, skewed toward one hot key."""
    rng = random.Random(3)

    def make_rows(key, n):
        times = sorted(rng.sample(range(600), n))
        return [
            (key, at_minute(time), rng.choice([1, 1, 1, 1, 2, None])) for time in times
        ]

    return [
        make_rows("busy", 400),
        make_rows("sparse", 25),
        make_rows("single", 1),
        make_rows(None, 60),
    ]


@pytest.fixture(scope="module")
def timeline(spark, series):
    return make_materialized_df(
        spark, sum(series, []), "key string, at timestamp_ntz, value int"
    )


@pytest.fixture(
    params=[3, 17, 10_000], ids=lambda minutes: f"{minutes}-minute segments"
)
def ordering(request):
    return Ordering(("key",), "at", timedelta(minutes=request.param))


def test_compare_with_previous_detects_changes(timeline, series, ordering):
    is_changed = ~F.col("value").eqNullSafe(F.col("previous.value")) & F.isnotnull(
        "previous"
    )
    changes_df = compare_with_previous(timeline, ordering, ["at", "value"], is_changed)
    expected = [
        (*b, a[1]) for rows in series for a, b in pairwise(rows) if a[2] != b[2]
    ]
    assert collect_row_counts(
        changes_df.select(*timeline.columns, "previous.at")
    ) == Counter(expected)


def test_with_next_within_respects_max_gap(timeline, series, ordering):
    result_df = with_next_within(timeline, ordering, ["value"], GAP)
    expected = [
        (*a, b[1:] if b and b[1] - a[1] <= GAP else None)
        for rows in series
        for a, b in pairwise([*rows, None])
    ]
    assert collect_row_counts(result_df) == Counter(expected)


@pytest.mark.parametrize("backwards", [False, True])
def test_running_sums(timeline, series, ordering, backwards):
    expected = []
    for rows in series:
        total = None
        for key, time, value in reversed(rows) if backwards else rows:
            total = total if value is None else (total or 0) + value
            expected.append((key, time, total))
    assert collect_row_counts(
        with_running_aggregate(timeline, ordering, "value", F.sum, backwards)
    ) == Counter(expected)


@pytest.mark.parametrize(
    "values, max_gap, min_minutes",
    [([1, 2, None], None, 0), ([2], GAP, 0), ([1, None], GAP, 4)],
)
def test_collapse_runs(timeline, series, ordering, values, max_gap, min_minutes):
    min_duration = timedelta(minutes=min_minutes)
    runs = []
    for rows in series:
        for prev_row, row, next_row in zip([None, *rows], rows, [*rows[1:], None]):
            key, time, value = row
            if (
                not prev_row
                or prev_row[2] != value
                or (max_gap and time - prev_row[1] > max_gap)
            ):
                runs.append({"key": key, "value": value, "first_at": time, "size": 0})
            runs[-1] |= {"last_at": time, "next_at": next_row and next_row[1]}
            runs[-1]["size"] += 1
    long_runs = [
        run for run in runs if run["last_at"] - run["first_at"] >= min_duration
    ]
    expected = [tuple(run.values()) for run in long_runs if run["value"] in values]

    value_filter = F.exists(F.lit(values), lambda x: x.eqNullSafe(F.col("value")))
    input_df = timeline.withColumn("size", F.lit(1))
    aggregations = {"size": F.sum}
    result_df = collapse_runs(
        input_df, ordering, ["value"], aggregations, value_filter, max_gap, min_duration
    )
    assert expected and collect_row_counts(result_df.select(*runs[0])) == Counter(
        expected
    )


@pytest.mark.parametrize("slots", [1, 2, 1000])
def test_candidate_filter_keeps_latest_rows_despite_hash_collisions(
    timeline, series, slots
):
    candidates_df = filter_latest_candidates(timeline, timeline, "key", "at", slots)
    assert collect_row_counts(
        get_latest_rows(candidates_df, ["key"], ["at"])
    ) == Counter(rows[-1] for rows in series)
    if slots == 1000:
        assert candidates_df.count() == len(series)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, nothing_is_small, timeline, how
):
    lookup_df = spark.sql(
        "VALUES ('busy', 1), ('busy', 2), ('single', 3), (NULL, 4) AS t(key, n)"
    )
    joined_df = salted_join(timeline, lookup_df, ["key"], how).select(
        *timeline.columns, "n"
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        timeline.join(lookup_df, "key", how)
    )
    partition_counts = collect_row_counts(joined_df.select(F.spark_partition_id()))
    assert max(partition_counts.values()) < 0.5 * partition_counts.total()


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_quantiles_are_exact_for_any_bucket_width(spark, width):
    rng = random.Random(5)
    values = {
        n: sorted(rng.randrange(-50, 50) for _ in range(n)) for n in (1, 2, 20, 333)
    }
    df = make_materialized_df(
        spark, [(n, v) for n in values for v in [*values[n], None]], "n int, value int"
    )
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    bucket = F.floor(F.col("value") / width)
    result_df = exact_quantiles(df, ["n"], "value", bucket, percentiles)
    for n, *quantiles in result_df.collect():
        sorted_values = values.pop(n)
        assert quantiles == [
            sorted_values[math.ceil(n * pct / 100) - 1] for pct in percentiles.values()
        ]
    assert not values


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(7)
    edges = [
        *pairwise(range(300)),
        *[(1000, 1000 + n) for n in range(200)],
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    components = connected_components(
        measure_size(make_materialized_df(spark, edges, "a int, b int"))
    )
    assert components_from_labels(components.rows) == brute_force_components(
        set(sum(edges, ())), edges
    )


def test_traverse_chains_visits_only_nodes_reachable_from_start(spark):
    edges_df = spark.range(100).selectExpr("id AS node", "id + 3 AS successor")
    visited_df = traverse_chains(spark.range(4, 5).toDF("node"), edges_df)
    assert collect_row_counts(visited_df) == Counter(
        (node, step) for step, node in enumerate(range(4, 103, 3))
    )


def haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(
        12_742_000 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.fixture(scope="module")
def places():
    """Return coordinates by ID, either identical or spread at building, city or country scale."""
    rng = random.Random(11)

    def add_jitter(degrees, max_offset):
        return round(degrees + rng.uniform(-max_offset, max_offset), 7)

    max_offsets = [0, 1e-5, 1e-3, 0.05, 0.3, 2] * 150
    return {
        n: (add_jitter(36, max_offset), add_jitter(128, max_offset))
        for n, max_offset in enumerate(max_offsets)
    }


@pytest.fixture(scope="module")
def points(spark, places):
    return make_materialized_df(
        spark, list(places.items()), "id int, point struct<lat: double, lon: double>"
    )


def test_find_k_nearest_on_dense_and_sparse_points(points, places):
    result_df = find_k_nearest(points.where("id < 200"), points.where("id >= 200"), 3)
    expected = []
    for query_id in range(200):
        ranked = sorted(
            (haversine_metres(places[query_id], places[n]), n)
            for n in places
            if n >= 200
        )
        expected += [
            (query_id, rank, *target) for rank, target in enumerate(ranked[:3], 1)
        ]
    assert collect_row_counts(
        result_df.select("id", "place", "metres", "target.id")
    ) == Counter(expected)


@pytest.mark.parametrize("reach", [12, 3000])
def test_cluster_by_distance_groups_transitive_neighbours(points, places, reach):
    edges = [
        (a, b)
        for a, b in combinations(places, 2)
        if haversine_metres(places[a], places[b]) <= reach
    ]
    result_df = cluster_by_distance(
        measure_size(points), reach, max_latitude=39
    ).select("id", "group")
    assert components_from_labels(result_df) == brute_force_components(places, edges)
