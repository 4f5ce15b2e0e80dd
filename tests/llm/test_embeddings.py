import numpy as np
import pytest

from shopmart.llm import embedding_duplicates, neighbours, pruned_graph
from shopmart.llm.vectors import l2_normalize
from tests.llm.corpus import (
    cosine_matrix,
    make_embeddings_df,
    reference_connected_components,
    make_invalid_vectors,
    with_clashing_columns,
)


def make_random_vectors(count, dim=16, seed=0):
    return np.random.default_rng(seed).normal(size=(count, dim)).astype(np.float32)


def test_graph_partitions_are_balanced_and_preserve_locality():
    sample = l2_normalize(make_random_vectors(2000, 8))
    graph = neighbours._build_knn_graph(sample)
    partition_ids = neighbours.partition_graph(sample, graph, 20)
    assert np.bincount(partition_ids).max() <= 111
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.55


def test_recall_on_unaudited_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 200)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 60)
    vectors = make_random_vectors(3000) * np.arange(1, 3001, dtype=np.float32)[:, None]
    vectors[2000:] = vectors[2000]
    df = make_embeddings_df(spark, enumerate(vectors))
    index = neighbours.build_index(df, sample_rows=1500)
    result = neighbours.search(
        index, df.filter("vec_id % 10 = 0"), audit_queries=80
    ).collect()

    exact_scores = cosine_matrix(vectors)
    np.fill_diagonal(exact_scores, -2)
    assert index.sizes.sum() == 3000 and result[0].probes < len(index.sizes)
    assert len(result) == 300 * 5
    assert [r.score for r in result] == pytest.approx(
        [exact_scores[r[0], r[2]] for r in result], abs=1e-14
    )
    top5_cutoff = np.sort(exact_scores)[:, -5]
    assert (
        np.mean(
            [
                r.score > top5_cutoff[r.query_id] - 1e-12
                for r in result
                if r.query_id < 2000
            ]
        )
        >= 0.9
    )
    tied = sorted((row.rank, row.vec_id) for row in result if row.query_id == 2990)
    assert tied == list(enumerate(range(2000, 2005), 1))


def test_search_handles_small_input_with_duplicate_and_invalid_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (3, [0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_clashing_columns(
        make_embeddings_df(spark, [*rows, *enumerate(make_invalid_vectors(2), 10)])
    )
    result = neighbours.search(
        neighbours.build_index(df), df.filter("vec_id != 3")
    ).collect()
    assert sorted(row[:4] for row in result) == [
        (1, 1, 2, 0),
        (1, 2, 3, 0),
        (2, 1, 3, 1),
        (2, 2, 1, 0),
    ]


def test_greedy_search_from_the_medoid_reaches_every_node():
    vectors = l2_normalize(make_random_vectors(600, 32))
    source, target = pruned_graph.robust_prune(vectors)
    adjacency = np.tile(np.arange(600)[:, None], np.bincount(source).max())
    for node in range(600):
        adjacency[node, : sum(source == node)] = target[source == node]
    beams = pruned_graph.greedy_search(
        vectors, adjacency, pruned_graph.medoid(vectors), vectors
    )
    assert adjacency.shape[1] <= sum(
        degree for _, degree in pruned_graph.PRUNING_PASSES
    )
    assert list(beams[:, 0]) == list(range(600))


def test_edges_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "SHARD_ROWS", 150)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 250)
    vectors = make_random_vectors(1200)
    noise = make_random_vectors(1200, seed=1)
    vectors[:100] = 3 * (vectors[100:200] + 0.2 * noise[:100])
    vectors[200:600] = vectors[200] + 0.1 * noise[200:600]
    vectors[600:700] = vectors[0]
    for i in range(701, 730):
        vectors[i] = vectors[i - 1] + 0.2 * noise[i]
    adjacency = (cosine_matrix(vectors) >= 0.95) & ~np.eye(1200, dtype=bool)
    expected = reference_connected_components(
        range(1200), np.argwhere(np.triu(adjacency)).tolist()
    )

    result = embedding_duplicates.find_duplicate_components(
        make_embeddings_df(spark, enumerate(vectors))
    ).collect()
    assert sorted(row[:4] for row in result) == [
        (n, adjacency[n].sum(), expected[n], expected[n] == n) for n in range(1200)
    ]


def test_near_duplicates_of_one_vector_are_fully_connected(spark):
    original = make_random_vectors(1, 64)
    vectors = np.vstack(
        [original + 0.1 * make_random_vectors(400, 64, seed=1), original]
    )
    result = embedding_duplicates.find_duplicate_components(
        make_embeddings_df(spark, enumerate(vectors))
    ).collect()
    assert {(row.n_links, row.component_id) for row in result} == {(400, 0)}


def test_low_audited_recall_increases_shard_overlap(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "SHARD_ROWS", 30)
    vectors = np.vstack(
        [
            make_random_vectors(200),
            make_random_vectors(200) + 0.25 * make_random_vectors(200, seed=1),
        ]
    )
    df = make_embeddings_df(spark, enumerate(vectors))
    baseline = embedding_duplicates.find_duplicate_components(
        df, overlap=1, recall=0
    ).first()
    result = embedding_duplicates.find_duplicate_components(
        df, overlap=1, recall=0.9
    ).first()
    assert baseline.audited_recall < 0.9 <= result.audited_recall


def test_deduplication_handles_duplicate_ids_and_invalid_rows(spark):
    rows = [
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [5.0, 0.1]),
        (None, [1.0, 0.0]),
        (4, [0.0, 1.0]),
    ]
    invalid_rows = list(enumerate(make_invalid_vectors(2) * 2, 10))
    df = with_clashing_columns(make_embeddings_df(spark, rows + invalid_rows))
    result = (
        embedding_duplicates.find_duplicate_components(df).orderBy("vec_id").collect()
    )
    assert [row[:4] for row in result] == [
        (None, 3, 2, False),
        (2, 3, 2, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (4, 0, 4, True),
        *[(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows],
    ]


def test_empty_input(spark):
    df = make_embeddings_df(spark, [])
    assert embedding_duplicates.find_duplicate_components(df).collect() == []
    assert neighbours.search(neighbours.build_index(df), df).collect() == []
