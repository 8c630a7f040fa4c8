from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bedpulse.llm import documents as document_tables
from bedpulse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from bedpulse.llm.queries import exact_copy_owners
from bedpulse.llm.statements import EXACT_DEDUP_SQL
from bedpulse.llm.trie import Entry, PatriciaTrie
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    collect_by_id,
    documents_from_texts,
    prose,
    run_reference_sql,
    normalize_rows,
)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.text("ab", max_size=6), st.integers(), st.booleans())))
def test_keys_are_never_split_between_trie_and_spill(operations):
    trie, spilled = PatriciaTrie(), []
    for text, doc_id, should_spill in operations:
        if not trie.insert(entry := Entry(text.encode(), (doc_id,), 1)):
            spilled.append(entry)
        if should_spill and trie.keys > 1:
            spilled += trie.spill()

    in_memory = list(trie.entries())
    assert len(in_memory) == trie.keys and bool(in_memory) == bool(operations)
    assert not {entry.key for entry in in_memory} & {entry.key for entry in spilled}
    for text, count in Counter(text for text, _, _ in operations).items():
        key_entries = [
            entry for entry in in_memory + spilled if entry.key == text.encode()
        ]
        assert sum(entry.copies for entry in key_entries) == count
        assert min(entry.owner for entry in key_entries) == min(
            (n,) for t, n, _ in operations if t == text
        )


def test_canonical_ids_match_reference_sql(spark, sample_dir):
    assert normalize_rows(exact_copy_owners(spark, sample_dir)) == run_reference_sql(
        EXACT_DEDUP_SQL, sample_dir
    )


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\r\n\v\fb",
        "a  b",
        " a b",
        "\na\nb",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        "ab",
    ]
    rows_by_id = collect_by_id(
        find_exact_duplicates(documents_from_texts(spark, texts))
    )
    assert [rows_by_id[n].keep_id for n in range(8)] == [0, 0, 0, 3, 3, 5, 6, 7]


def test_spilling_and_key_skew_do_not_affect_results(spark, nothing_is_small):
    texts = ["hot text" if n % 3 == 0 else prose(12, n % 200) for n in range(600)]
    rows_by_id = collect_by_id(
        find_exact_duplicates(documents_from_texts(spark, texts), trie_bytes=30_000)
    )
    for n, text in enumerate(texts):
        expected = (texts.index(text), texts.count(text), texts.index(text) == n)
        assert (
            rows_by_id[n].keep_id,
            rows_by_id[n].group_size,
            rows_by_id[n].kept,
        ) == expected


def test_edge_case_rows(odd):
    rows = (
        find_exact_duplicates(odd)
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.kept and row.keep_id == row.doc_id for row in rows if row.group_size == 1
    )
    expected = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (7, 5, 4, False),
        (None, 5, 4, False),
    ]
    expected += [(5, 5, 4, True)] * 2
    assert normalize_rows(row for row in rows if row.group_size > 1) == normalize_rows(
        expected
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_dedup_keeps_one_row_per_text_and_preserves_columns(
    odd, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(document_tables, "BROADCAST_KEYS", broadcast_keys)
    duplicates = {(2, ""), (7, DUPLICATE_TEXT), (None, DUPLICATE_TEXT)}
    expected = {tuple(row) for row in odd.collect() if row[:2] not in duplicates}
    assert normalize_rows(drop_exact_duplicates(odd)) == normalize_rows(expected)


def test_invalid_utf8_and_empty_table(spark, empty):
    invalid_df = spark.range(2).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF') AS text")
    )
    assert list(collect_by_id(drop_exact_duplicates(invalid_df).drop("text"))) == [0]
    assert drop_exact_duplicates(empty).collect() == []
