"""Compare the generic operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count, islice, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from shopmart.operators import absorption, ranking, skew
from shopmart.operators.components import find_connected_components
from shopmart.operators.pairs import find_frequent_pairs
from shopmart.operators.sampling import uniform_sample
from shopmart.operators.successors import count_transitions
from shopmart.session import setting
from shopmart.sources.scratch import IterationCheckpointer
from tests.support import assert_rows_equal, sort_records, rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and another third are null."""
    key_expr = "case id % 3 when 0 then 0 when 1 then id div 9 + 1 end as key"
    return spark.range(0, 900, 1, 6).selectExpr("id", key_expr)


def test_sampling_detects_only_hot_keys(spark):
    df = spark.range(3_000_000).selectExpr("id", "if(id % 3 = 0, 7, id) as key")
    assert skew.find_hot_keys(df, "key") == [7]
    assert skew.find_hot_keys(df, "id") == []


@pytest.fixture
def partners(spark):
    return spark.createDataFrame(
        enumerate([0, 0, None, 5000, *[5] * 9]), "partner long, key long"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, partners, as_if_large, how):
    assert set(skew.find_hot_keys(lopsided, "key")) == {0, None}
    joined = skew.salted_join(lopsided, partners, "key", how)
    assert rows(joined) == rows(lopsided.join(partners, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("key", ["key", ["key", "part"]])
def test_salted_join_with_hot_keys_on_both_sides(
    lopsided, partners, as_if_large, how, key
):
    left, right = (df.withColumn("part", lit(1)) for df in (partners, lopsided))
    joined = skew.salted_join(
        left, right, key, how, hot_in_other=skew.find_hot_keys(right, key)
    )
    assert rows(joined) == rows(left.join(right, key, how))


def test_salted_join_spreads_hot_key_across_partitions(spark, lopsided, as_if_large):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = skew.salted_join(lopsided, spark.range(200).toDF("key"), "key", "left")
        key_partitions = joined.select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) >= 3


def test_salting_limits_row_replication_with_many_hot_keys(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "1024"):
        salted = skew._add_salt(
            spark.range(2000), "id", spread=[], repeated=list(range(1024))
        )
    replicas_per_key = dict(salted.groupBy("id").count().collect())
    assert all(replicas_per_key[rank] >= 1024 / (rank + 1) for rank in range(1024))
    assert sum(replicas_per_key.values()) < 13 * 1024


def test_group_aggregates_match_window_aggregates(lopsided, as_if_large):
    expected = lopsided.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert rows(
        skew.with_group_aggregates(lopsided, "key", {"total": F.sum("id")})
    ) == rows(expected)


def test_tied_values_get_same_quantile_score(spark):
    rng = random.Random(3)
    values = [0] * 60 + [rng.randint(-(10**6), 10**6) for _ in range(100)] + [10**15]
    df = spark.createDataFrame([(value,) for value in values], "value long")
    expected = [(v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values]
    scored = ranking.with_quantile_scores(df, {"score": col("value")}, 5)
    assert rows(scored) == sorted(expected)


def test_weighted_quantiles_are_within_rank_error(spark):
    rng = random.Random(4)
    records = [(None, rng.gauss(0, 1), rng.choice([1, 1, 2, 7])) for _ in range(4000)]
    records += [
        ("huge", 1.0, 10**11),
        ("huge", 2.0, 3),
        ("huge", 3.0, 10**10),
        ("one", 5.0, 1),
    ]
    df = spark.createDataFrame(records, "name string, value double, weight long")
    quantiles = {"low": 0.5, "high": 0.99}
    actual = ranking.approx_weighted_quantiles(
        df, "name", "value", "weight", quantiles, 200
    ).collect()
    assert len(actual) == 3
    for row in actual:
        group_rows = [
            (value, weight) for name, value, weight in records if name == row.name
        ]
        assert row.total_weight == sum(weight for _, weight in group_rows)
        for column, quantile in quantiles.items():
            min_rank = sum(
                weight for value, weight in group_rows if value < row[column]
            )
            max_rank = sum(
                weight for value, weight in group_rows if value <= row[column]
            )
            assert (
                min_rank / row.total_weight - 1 / 200
                <= quantile
                <= max_rank / row.total_weight + 1 / 200
            )


@pytest.mark.parametrize("wanted", [10, 150])
def test_finds_first_unused_positions(spark, wanted):
    used_positions = {
        "none": [None],
        "few": [0, 2, 2, 63, 64, 10**12],
        "dense": [pos for pos in range(2000) if pos % 127],
        "full words": list(range(256)),
    }
    records = [
        (name, pos) for name, positions in used_positions.items() for pos in positions
    ]
    df = spark.createDataFrame(records, "name string, place long")
    expected = [
        (name, pos)
        for name, positions in used_positions.items()
        for pos in islice((i for i in count() if i not in positions), wanted)
    ]
    assert rows(ranking.find_first_unused_positions(df, ["name"], wanted)) == sorted(
        expected
    )


def test_connected_components_of_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(300), 300)
    hub = [(1500, leaf) for leaf in range(1000, 1200)]
    edges = spark.createDataFrame(
        [*pairwise(chain), *hub, *hub, (2000, 2000)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in (*range(1001, 1200), 1500)]
    assert rows(find_connected_components(edges)) == expected


@pytest.mark.parametrize("small_basket", [2, 256])
def test_frequent_pairs_are_independent_of_basket_size_threshold(spark, small_basket):
    rng = random.Random(6)
    baskets = [
        rng.choices(range(60), k=size) for size in [1, 2, 3, 4] * 25 + [30, 50, 90, 200]
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    support = Counter(item for items in baskets for item in set(items))
    pair_support = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    expected = [
        (a, b, n, support[a], support[b], n * len(baskets) / support[a] / support[b])
        for (a, b), n in pair_support.items()
        if n >= 2
    ]
    df = spark.createDataFrame(basket_items, "basket long, item long")
    assert_rows_equal(find_frequent_pairs(df, small_basket).collect(), expected)


def test_single_large_basket_does_not_cause_pair_explosion(spark):
    large_df = spark.range(200_000).selectExpr("0L as basket", "id as item")
    small_df = spark.createDataFrame([(1, 5), (1, 9)], large_df.schema)
    assert rows(find_frequent_pairs(large_df.union(small_df)), "a", "b", "baskets") == [
        (5, 9, 2)
    ]


def test_counts_transitions_in_regular_and_skewed_groups(spark, either_size):
    rng = random.Random(8)
    groups = [rng.choice(["hot", "warm", str(rng.randrange(40))]) for _ in range(600)]
    records = [(group, rng.randrange(30), rng.randrange(4)) for group in groups]
    sequences = defaultdict(list)
    for group, _, value in sorted(records):
        sequences[group].append(value)
    expected = Counter(
        transition
        for seq in sequences.values()
        for transition in pairwise([*seq, None])
    )
    df = spark.createDataFrame(records, "walk string, place int, value int")
    transition_counts = count_transitions(df, "walk", ["place", "value"], "value")
    totals = transition_counts.groupBy("value", "successor").agg(F.sum("count"))
    assert rows(totals) == sort_records(
        (*transition, n) for transition, n in expected.items()
    )


def solve_exact_probabilities(transitions: Counter) -> dict[str, float]:
    state_index = {
        state: i for i, state in enumerate({state for state, _ in transitions})
    }
    coefficients = np.zeros((len(state_index), len(state_index)))
    rhs = np.zeros(len(state_index))
    for (state, target), n in transitions.items():
        coefficients[state_index[state], state_index[state]] += n
        if target in state_index:
            coefficients[state_index[state], state_index[target]] -= n
        rhs[state_index[state]] += n * (target == "win")
    return dict(zip(state_index, np.linalg.solve(coefficients, rhs), strict=True))


@pytest.mark.parametrize("oddity", ["none", "endless loop", "crawler", "pagination"])
def test_absorption_probabilities_match_exact_solution(spark, oddity):
    rng, transitions = random.Random(9), Counter()
    for _ in range(200):
        path = [f"page {rng.randrange(25)}" for _ in range(rng.randint(1, 6))]
        transitions.update(pairwise([*path, rng.choice(["win", "quit", "quit"])]))
    if oddity == "endless loop":
        transitions.update(
            {("a", "b"): 10**5, ("b", "a"): 10**5 - 2, ("b", "b"): 10**9}
        )
        transitions.update([("b", "win"), ("b", "page 1")])
    if oddity == "crawler":
        transitions.update(
            pairwise(["page 2", *(f"deep {n}" for n in range(300)), "win"])
        )
    if oddity == "pagination":
        pages = [f"list {n}" for n in range(300)]
        transitions.update(pairwise(["page 2", *(pages + pages[::-1]) * 400, "quit"]))
        transitions.update(pairwise(["page 3", *pages, "win"]))
    df = spark.createDataFrame(
        [
            (state, None if target in ("win", "quit") else target, target == "win", n)
            for (state, target), n in transitions.items()
        ],
        "state string, target string, wins boolean, count long",
    )
    with patch.object(
        IterationCheckpointer,
        "store",
        autospec=True,
        side_effect=IterationCheckpointer.store,
    ) as store_spy:
        probabilities = dict(
            rows(absorption.compute_absorption_probabilities(df, 1e-4))
        )
    assert store_spy.call_count <= 30
    assert probabilities == pytest.approx(
        solve_exact_probabilities(transitions), abs=1e-4
    )


def test_uniform_sample_treats_duplicate_rows_as_separate_candidates(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) as value")
    sample = rows(uniform_sample(df, 900, seed=1))
    assert len(sample) == 900
    assert 250 <= sample.count((-1,)) <= 350
    assert len(set(sample)) == 901 - sample.count((-1,))
    assert rows(uniform_sample(df.repartition(5), 900, seed=1)) == sample
    assert rows(uniform_sample(df, 900, seed=2)) != sample
