"""Test the generic operators against brute force, on inputs that a naive plan handles poorly."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tallyhouse.operators import graph, joins
from tallyhouse.operators.graph import (
    connected_components,
    sum_path_weights,
    find_shortest_cycles,
)
from tallyhouse.operators.loads import split_into_loads
from tallyhouse.operators.ordered import (
    Ordering,
    assign_ids,
    last_non_null,
    previous_non_null,
    row_number,
    running_sum,
)
from tallyhouse.operators.similarity import find_similar_sets
from tallyhouse.sources.scratch import materialize
from tests.support import make_df, settings, values


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_scan_matches_sequential_loop(spark, tiny_slices, descending):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"]),
            rng.choice([None, 0, 0, rng.randrange(50)]),
            row_id,
            rng.choice([None, None, None, rng.randint(-9, 9)]),
        )
        for row_id in range(400)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group = sorted(
            group, key=lambda row: (row[1] is not None, *row[1:3]), reverse=descending
        )
        total, latest = 0, None
        for rank, (*_, row_id, value) in enumerate(group, start=1):
            total = total + (value or 0)
            previous = latest
            latest = latest if value is None else value
            expected.append((row_id, rank, total, previous, latest))

    df = make_df(spark, "key string, at int, id int, value int", rows)
    value = col("value")
    ordering = replace(Ordering.fit(df, ["key"], ["at", "id"]), descending=descending)
    assert ordering.slices > 20
    scanned = ordering.scan(
        df,
        rank=row_number(),
        total=running_sum(value),
        before=previous_non_null(value),
        seen=last_non_null(value),
    )
    assert values(scanned, "id", "rank", "total", "before", "seen") == sorted(expected)


def test_scan_deduplicates_hot_and_cold_keys(spark, tiny_slices):
    rows = [("hot", n) for n in range(60)] + [
        (f"cold {n // 2}", n) for n in range(60, 80)
    ]
    df = make_df(spark, "key string, id int", [*rows, *rows[::3], *[rows[7]] * 50])
    ordering = Ordering.fit(df, ["key"], [col("id") % 2, "id"]).once_per("id")
    expected_ranks = [
        (n, 1 + n % 2 if n >= 60 else 1 + n // 2 + n % 2 * 30) for _, n in rows
    ]
    assert ordering.slices > 20
    assert values(ordering.scan(df, rank=row_number()), "id", "rank") == expected_ranks


def test_only_hot_keys_are_sliced_and_slices_are_balanced(spark):
    df = spark.range(600_000).withColumn("key", expr("if(id % 3 = 0, -1, id % 1000)"))
    ordering = Ordering.fit(df, ["key"], ["id"])
    slice_counts = ordering.sliced(df).dropna().groupBy("key", ordering.slice).count()
    sizes = values(slice_counts, "key", "count")
    assert {key for key, _ in sizes} == {-1}
    assert (
        sum(size for _, size in sizes) == 200_000
        and max(size for _, size in sizes) < 90_000
    )


def test_assign_ids_continues_each_id_sequence(spark, tiny_slices):
    df = spark.range(50).select((-col("id")).alias("turn")).repartition(3)
    with_ids = assign_ids(df, ["turn"], a=2**40, b=0)
    assert values(with_ids) == [(n - 50, 2**40 + n, n) for n in range(1, 51)]


def test_loads_cover_every_row_once_in_id_order(spark):
    ids = [2**60 + n for n in (1, 2, 2, 2, 2, 2, 3, 4, 5)]
    df = make_df(spark, "id bigint", [[i] for i in ids])
    loads = [
        [i for (i,) in values(load_df)] for _, load_df in split_into_loads(df, "id", 4)
    ]
    assert sum(loads, []) == ids
    assert all(first[-1] < second[0] for first, second in pairwise(filter(None, loads)))
    assert split_into_loads(df, "id", 4, after=ids[-1]) == []


def test_fan_out_join_spreads_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    left = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id AS a"
    )
    right = left.withColumnRenamed("a", "b")
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        joined = joins.fan_out_join(left, right, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        rows = values(joined)
    assert [row[:3] for row in rows] == values(left.join(right, "key"))
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 5


def test_fan_out_join_adds_tasks_to_bound_task_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 1000)
    left = spark.range(200).selectExpr("id DIV 200 AS key", "id AS a")
    joined = joins.fan_out_join(left, left.withColumnRenamed("a", "b"), ["key"])
    rows = values(joined.withColumn("task", spark_partition_id()))
    assert [row[1:3] for row in rows] == [
        (a, b) for a in range(200) for b in range(200)
    ]
    assert max(Counter(row[3] for row in rows).values()) < 4000


def test_tiled_join_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    rows = [(1, 30, n) for n in range(30)] + [(2, 1, 0)]
    left, right = (
        make_df(spark, f"key int, size int, {side} int", rows) for side in "ab"
    )
    tiled = joins.tiled_join(
        left, right, ["key"], right_rows="size", spread_by=col("b")
    )
    assert values(tiled, "key", "a", "b") == values(
        left.join(right, "key"), "key", "a", "b"
    )


EDGE_SCHEMA = "source bigint, target bigint"


def test_sum_path_weights_handles_long_chain_hub_and_overflow(spark):
    chain = [(n, n + 1, 2 if n % 50 == 0 else 1) for n in range(200)]
    hub = [
        (1000, 1001, 3),
        *[e for n in range(2000, 2100) for e in ((1001, n, 1), (n, 200, 2))],
    ]
    overflow = [(n, n + 1, 2**30) for n in range(3000, 3003)]
    with_cycle = [(4000, 4001, 1), (4001, 4002, 9), (4002, 4001, 9), (4000, 0, 1)]
    edges = make_df(
        spark, f"{EDGE_SCHEMA}, weight int", chain + hub + overflow + with_cycle
    )
    paths, cyclic = sum_path_weights(edges)
    by_source = {row[0]: row[1:] for row in values(paths)}
    assert len(by_source) == 305
    assert (by_source[0], by_source[199], by_source[1000]) == (
        (200, 16, 200),
        (200, 1, 1),
        (200, 600, 3),
    )
    assert (by_source[3001], by_source[3000]) == ((3003, 2**60, 2), (3003, None, 3))
    assert values(cyclic) == [(4000,), (4001,), (4002,)]


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("doubling_passes", [(), (1, 2, 3)])
def test_shortest_cycles_match_floyd_warshall(
    spark, monkeypatch, seed, doubling_passes
):
    monkeypatch.setattr(graph, "_DOUBLING_PASSES", doubling_passes)
    rng, nodes = random.Random(seed), range(30)
    edges = {(rng.choice(nodes), rng.choice(nodes)) for _ in range(48)}
    dist = {(a, b): 1 if (a, b) in edges else 99 for a in nodes for b in nodes}
    for via in nodes:
        dist = {
            (a, b): min(hops, dist[a, via] + dist[via, b])
            for (a, b), hops in dist.items()
        }
    expected = [
        (a, dist[a, a], min(b for b in nodes if max(dist[a, b], dist[b, a]) < 99))
        for a in nodes
        if dist[a, a] < 99
    ]
    assert len({length for _, length, _ in expected}) > 2
    cycles = find_shortest_cycles(make_df(spark, EDGE_SCHEMA, edges))
    assert values(cycles, "node", "length", "component") == expected


def test_long_cycles_converge_in_few_passes(spark, monkeypatch):
    materialize_calls = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialize_calls.append(1) or materialize(df)
    )
    ring = [(n, (n + 1) % 200) for n in range(200)]
    cycles = find_shortest_cycles(
        make_df(spark, EDGE_SCHEMA, [*ring, (120, 50), (7, 7)])
    )
    lengths = {7: 1} | dict.fromkeys(range(50, 121), 71)
    assert values(cycles) == [(n, lengths.get(n, 200), 0) for n in range(200)]
    assert len(materialize_calls) < 40


def test_connected_components_of_long_path_and_star(spark):
    path = random.Random(4).sample(range(100, 164), 64)
    edges = [*pairwise(path), *[(50, n) for n in range(1, 50)], (999, 999)]
    expected = [(n, 1) for n in range(2, 51)] + [(n, 100) for n in range(101, 164)]
    assert values(connected_components(make_df(spark, EDGE_SCHEMA, edges))) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.8, 0.95])
def test_similar_sets_match_brute_force_jaccard_across_sizes(spark, threshold):
    rng, sets = random.Random(5), set()
    for size in [*range(1, 30), 60, 120]:
        base = rng.sample(range(size + 8), size)
        for _ in range(10):
            subset = rng.sample(base, size - rng.randint(0, size // 4))
            sets.add(frozenset(subset + rng.sample(range(150), rng.randint(0, 2))))
    sets = sorted(sets, key=sorted)
    expected = {
        frozenset((a, b))
        for (a, first), (b, second) in combinations(enumerate(sets), 2)
        if Fraction(len(first & second), len(first | second))
        >= Fraction(str(threshold))
    }
    rows = [(1, set_id, sorted(elements)) for set_id, elements in enumerate(sets)]
    df = make_df(spark, "tenant int, id int, elements array<int>", rows)
    actual = values(find_similar_sets(df, ["tenant"], threshold), "id_a", "id_b")
    assert len(actual) == len(expected) > 0 and set(map(frozenset, actual)) == expected


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    keys = [(None, 1), (None, None), (-7, 2), (30, 0)]
    df = make_df(
        spark, "a int, b bigint", [(n, n % 3) for n in range(-99, 99)] + keys * 2
    )
    unmatched, candidates = joins.split_by_bloom_filter(
        df, make_df(spark, "a bigint, b bigint", keys), ["a", "b"]
    )
    assert values(unmatched.union(candidates)) == values(df)
    assert not set(values(unmatched)) & set(keys)
    assert candidates.count() < 40
