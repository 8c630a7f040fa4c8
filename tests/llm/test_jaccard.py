import random
from itertools import combinations

import pytest

from bedpulse.llm import tasks
from bedpulse.llm.components import label_components
from bedpulse.llm.jaccard import (
    JaccardRule,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from bedpulse.llm.queries import near_copy_components
from bedpulse.llm.statements import NEAR_DEDUP_SQL
from bedpulse.scratch import measure_size
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    ascii_words,
    collect_by_id,
    make_documents,
    documents_from_texts,
    run_reference_sql,
    normalize_rows,
    words,
)


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + 1] = words(rng.randrange(3), rng.random())
    return edited


def make_near_duplicate_texts() -> list[str]:
    """Generate edited variants near the similarity threshold, plus templated and very short texts."""
    rng, texts = random.Random(1), []
    for seed in range(6):
        variants = [words(rng.choice([30, 60, 120]), seed)]
        for _ in range(rng.choice([3, 40])):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randrange(4), rng)
            )
        texts += variants
    texts += [
        words(60, "template") + words(rng.randrange(4, 12), -n) for n in range(1, 120)
    ]
    texts += [words(count, "steps") for count in (2, 2, 4, 5, 8, 9, 44, 54, 55)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def brute_force_clusters(
    texts: list[str], rule: JaccardRule
) -> tuple[list[frozenset], dict, list[int]]:
    """Return the shingle sets, each matching pair's similarity, and each text's component ID."""
    shingle_size = rule.shingle_words
    shingle_sets = [
        frozenset(
            tuple(tokens[n : n + shingle_size])
            for n in range(max(len(tokens) - shingle_size + 1, 1))
        )
        for tokens in map(ascii_words, texts)
    ]
    edges, components = {}, list(range(len(texts)))
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if 100 * len(x & y) >= rule.percent * len(x | y):
            edges[a, b] = len(x & y) / len(x | y)
            low, high = sorted([components[a], components[b]])
            components = [low if label == high else label for label in components]
    return shingle_sets, edges, components


@pytest.mark.parametrize("rule", [JaccardRule(), JaccardRule(2, 90, orders=1)], ids=str)
def test_components_match_brute_force(spark, rule):
    texts = make_near_duplicate_texts()
    shingle_sets, _, components = brute_force_clusters(texts, rule)
    rows_by_id = collect_by_id(
        find_near_duplicates(documents_from_texts(spark, texts), rule)
    )
    assert len(rows_by_id) == len(texts) and 10 < len(set(components)) < len(
        set(shingle_sets)
    )
    for n, row in rows_by_id.items():
        assert (row.n_shingles, row.class_id) == (
            len(shingle_sets[n]),
            shingle_sets.index(shingle_sets[n]),
        )
        assert (row.component_id, row.kept) == (components[n], components[n] == n)
        assert row.component_size == components.count(components[n])


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, nothing_is_small):
    texts = make_near_duplicate_texts()
    shingle_sets, edges, _ = brute_force_clusters(texts, JaccardRule())
    class_ids = {shingle_sets.index(shingles) for shingles in shingle_sets}
    expected = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if set(pair) <= class_ids
    ]
    assert 0.8 in edges.values()
    assert normalize_rows(
        find_similar_pairs(documents_from_texts(spark, texts))
    ) == normalize_rows(expected)


def test_components_match_reference_sql(spark, sample_dir):
    components_df = near_copy_components(spark, sample_dir)
    assert normalize_rows(components_df) == run_reference_sql(
        NEAR_DEDUP_SQL, sample_dir
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(2)
    base_words = words(150, "group")
    verified_counts = []
    original_store = tasks.store

    def store_and_count(rows, purpose, **kwargs):
        table = original_store(rows, purpose, **kwargs)
        verified_counts.append(table.size if purpose == "verified" else 0)
        return table

    monkeypatch.setattr(tasks, "store", store_and_count)
    texts = [" ".join(apply_random_edits(base_words, 1, rng)) for _ in range(1500)]
    assert list(
        collect_by_id(drop_near_duplicates(documents_from_texts(spark, texts)))
    ) == [0]
    assert 1000 < sum(verified_counts) < 5 * len(texts)


def test_edge_case_rows(spark, odd):
    rows = find_near_duplicates(
        odd.union(make_documents(spark, [(10, f"{LONG_TEXT} and more")]))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert {row.doc_id for row in rows if not row.n_shingles} == {1, 2, 3}
    assert all(
        row.kept and row.component_id == row.doc_id for row in rows if row[5] == 1
    )
    clustered = [(row.doc_id, row.component_id, row.kept) for row in rows if row[5] > 1]
    expected = [
        (4, 4, True),
        (10, 4, False),
        (7, 5, False),
        (None, 5, False),
        *[(5, 5, True)] * 2,
    ]
    assert normalize_rows(clustered) == normalize_rows(expected)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(odd, empty):
    expected = {
        tuple(row)
        for row in odd.collect()
        if row[:2] not in {(7, DUPLICATE_TEXT), (None, DUPLICATE_TEXT)}
    }
    assert normalize_rows(drop_near_duplicates(odd)) == normalize_rows(expected)
    assert drop_near_duplicates(empty).collect() == []


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_long_chains_form_components_regardless_of_partitioning(spark, links_per_task):
    nodes = random.Random(3).sample(range(1000), 120)
    edges_df = spark.createDataFrame(list(zip(nodes, nodes[3:])), "a bigint, b bigint")
    labels = dict(
        label_components(measure_size(edges_df), links_per_task).rows.collect()
    )
    assert [len({labels[node] for node in nodes[chain::3]}) for chain in range(3)] == [
        1,
        1,
        1,
    ]
    assert len(set(labels.values())) == 3
