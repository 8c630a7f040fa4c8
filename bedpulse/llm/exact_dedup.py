"""Exact deduplication with Patricia tries.

Texts are partitioned by length and content hash, and each task inserts its full byte strings into
a trie whose terminal nodes keep the smallest id. A trie that exceeds its memory budget spills whole
subtrees to the shared scratch table, and the next pass repartitions them across more tasks.

The corpus is read once. Duplicates are combined map-side within each batch, so even a text that
makes up a third of the corpus reaches its trie only once per batch. Each input row is also emitted
without its text as a *member* row, which is joined to its canonical document on the text's SHA-256.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedpulse.llm.documents import document_key, apply_dedup_decisions, sanitize_text
from bedpulse.llm.tasks import MEGABYTE, Columns, Workspace, map_partitions, store
from bedpulse.llm.trie import Entry, PatriciaTrie
from bedpulse.operators.joins import lookup_join
from bedpulse.scratch import Counted, ScratchTable

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_MEMBER = "member"
_UNSETTLED = "unsettled"
_OWNER = "owner"
_ROW_SCHEMA = "kind string, doc_id bigint, text_key bigint, copies bigint, text binary, digest binary"


def find_exact_duplicates(
    documents: DataFrame, trie_bytes: int = 256 * MEGABYTE
) -> DataFrame:
    """Map each row to the canonical document among those with the same text.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null equals
    empty. Returns `doc_id`, `text_key`, `keep_id`, `group_size`, `kept` and the `digest` of the
    normalised text. Duplicate rows each count towards `group_size` and share the same `kept` value.
    Each task's trie is limited to about `trie_bytes`, or a single text if that is larger.
    """
    text = F.regexp_replace(sanitize_text(), _IRREGULAR_WHITESPACE_PATTERN, " ").cast(
        "binary"
    )
    normalized_df = documents.select(
        *document_key(), F.lit(1).alias("copies"), text.alias("text")
    )
    with Workspace() as workspace:
        combined_df = map_partitions(
            _with_digest(normalized_df), _emit_members_and_combine, _ROW_SCHEMA
        )
        passes = [_run_trie_pass(workspace, combined_df, trie_bytes, seed=0)]
        for seed in count(1):
            spilled_bytes = passes[-1].figures["spilled_bytes"]
            if spilled_bytes is None:
                break
            combined_df = map_partitions(
                _filter_by_kind(passes[-1], _UNSETTLED),
                _combine_duplicates,
                _ROW_SCHEMA,
            )
            num_tasks = math.ceil(4 * spilled_bytes / trie_bytes)
            passes.append(
                _run_trie_pass(workspace, combined_df, trie_bytes, seed, num_tasks)
            )

        members_df = _filter_by_kind(passes[0], _MEMBER).select(
            "doc_id", "text_key", "digest"
        )
        joined_df = lookup_join(
            passes[0].reshaped(members_df), _union_canonical_rows(passes), ["digest"]
        )
        is_kept = F.expr("doc_id <=> keep_id AND text_key = keep_text_key").alias(
            "kept"
        )
        result_df = joined_df.select(
            "doc_id", "text_key", "keep_id", "group_size", is_kept, "digest"
        )
        return store(result_df, "exact-copies").rows


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the row with the smallest id for each text, as compared by `find_exact_duplicates`."""
    return apply_dedup_decisions(
        documents, find_exact_duplicates(documents).where("group_size > 1")
    )


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _filter_by_kind(table: ScratchTable, kind: str) -> DataFrame:
    return table.rows.where(F.col("kind") == kind)


def _run_trie_pass(
    workspace: Workspace,
    df: DataFrame,
    trie_bytes: int,
    seed: int,
    num_tasks: int | None = None,
) -> ScratchTable:
    """Deduplicate as many texts as fit in the tries. Only spilled rows retain their text."""
    # Member rows only pass through, so salt their partition key to avoid skew from frequent texts.
    salted_key = F.xxhash64(F.spark_partition_id(), "doc_id", "text_key")
    partition_key = F.when(F.col("kind") == _MEMBER, salted_key)
    keyed_df = df.withColumns(
        {
            "length": F.octet_length("text"),
            "content": partition_key.otherwise(F.xxhash64(F.lit(seed), "text")),
        }
    )
    partitioned_df = keyed_df.repartition(
        *([num_tasks] if num_tasks else []), "length", "content"
    )
    result_df = map_partitions(
        partitioned_df, partial(_deduplicate_partition, trie_bytes), _ROW_SCHEMA
    ).withColumns(
        {
            "digest": F.coalesce("digest", F.unhex(F.sha2("text", 256))),
            "text": F.when(F.col("kind") == _UNSETTLED, F.col("text")),
        }
    )
    return workspace.store(
        result_df, "tries", spilled_bytes=F.sum(F.octet_length("text"))
    )


def _union_canonical_rows(passes: list[ScratchTable]) -> Counted:
    canonical_df = reduce(
        DataFrame.union, (_filter_by_kind(table, _OWNER) for table in passes)
    ).selectExpr(
        "digest",
        "doc_id AS keep_id",
        "text_key AS keep_text_key",
        "copies AS group_size",
    )
    return Counted(canonical_df, passes[0].size, sum(table.bytes for table in passes))


def _emit_members_and_combine(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield _build_member_rows(batch)
        yield from _combine_duplicates([batch])


def _build_member_rows(batch: pa.RecordBatch) -> Columns:
    columns = {name: batch[name] for name in ("doc_id", "text_key", "copies", "digest")}
    return {
        "kind": [_MEMBER] * len(batch),
        "text": pa.nulls(len(batch), pa.binary()),
        **columns,
    }


def _combine_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        entries_by_text: dict[bytes, Entry] = {}
        for entry in _batch_to_entries(batch):
            if existing := entries_by_text.get(entry.key):
                canonical_key = min(entry.owner, existing.owner)
                entry = Entry(entry.key, canonical_key, entry.copies + existing.copies)
            entries_by_text[entry.key] = entry
        yield from _entries_to_batches(_UNSETTLED, entries_by_text.values())


def _deduplicate_partition(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    trie = PatriciaTrie()
    for batch in batches:
        is_member = pc.equal(batch["kind"], _MEMBER)
        yield _build_member_rows(batch.filter(is_member))
        entries = _batch_to_entries(batch.filter(pc.invert(is_member)))
        yield from _entries_to_batches(
            _UNSETTLED, [entry for entry in entries if not trie.insert(entry)]
        )
        while trie.weight > trie_bytes and trie.keys > 1:
            yield from _entries_to_batches(_UNSETTLED, trie.spill())
    yield from _entries_to_batches(_OWNER, trie.entries())


def _batch_to_entries(batch: pa.RecordBatch) -> Iterator[Entry]:
    columns = (batch[name].to_pylist() for name in ("doc_id", "text_key", "copies"))
    for text, doc_id, text_key, copies in zip(batch["text"], *columns):
        yield Entry(text.as_py(), (doc_id is None, doc_id, text_key), copies)


def _entries_to_batches(kind: str, entries: Iterable[Entry]) -> Iterator[Columns]:
    """Yield entries as columnar batches of a few megabytes each."""
    remaining = iter(entries)
    while batch := _take_entries(remaining, 4 * MEGABYTE):
        texts, canonical_keys, copies = zip(*batch)
        _, doc_ids, text_keys = zip(*canonical_keys)
        yield {
            "kind": [kind] * len(batch),
            "doc_id": doc_ids,
            "text_key": text_keys,
            "copies": copies,
            "text": texts,
            "digest": [None] * len(batch),
        }


def _take_entries(entries: Iterator[Entry], byte_budget: int) -> list[Entry]:
    batch = []
    while byte_budget > 0 and (entry := next(entries, None)):
        batch.append(entry)
        byte_budget -= len(entry.key)
    return batch
