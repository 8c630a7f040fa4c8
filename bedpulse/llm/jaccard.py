"""Exact Jaccard similarity join on word shingles, using prefix filtering with multiple orderings.

Given a global ordering of shingles, two similar sets must overlap in their first few shingles,
their *prefixes*. This holds for any ordering, so a candidate pair must pass several prefix filters
(Rong et al.: Efficient and scalable processing of string similarity join, 2013). Every ordering
starts with the shingles unique to one set. The first sorts the rest by exact frequency and feeds
the inverted index; the others permute increasingly wide frequency bands and filter its candidates.

1. Documents with identical shingle sets form an *equivalence class*, a node in the graph.
2. A class whose prefix contains only unique shingles cannot match another. Sampling a fixed
   fraction of the shingles is enough to prune most of a corpus this way; the remaining classes
   are processed with their full sets.
3. In each index bucket, a few members, the *probes*, are compared with all members outside their
   connected component: first a single hub, then growing samples of the members still unconnected.
   A near-duplicate cluster therefore costs about one comparison per member, without missing any
   edge that would merge two components.

Shingles are compared by 64-bit hashes and sets by 128-bit hashes. Buckets are never collected into
a single task: comparisons are plain joins of materialized tables, so adaptive query execution can
split skewed partitions.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedpulse.llm.arrays import Ragged, mix64, struct_array
from bedpulse.llm.components import label_components
from bedpulse.llm.documents import (
    document_key,
    join_on_document_key,
    apply_dedup_decisions,
    dedup_sort_key,
    sanitize_text,
)
from bedpulse.llm.tasks import Columns, Workspace, map_groups, map_texts, store
from bedpulse.llm.text import Words, lower_ascii, shingles, text_bytes
from bedpulse.operators.joins import lookup_join
from bedpulse.scratch import Counted, ScratchTable

# Ratio of the shingle sampling rate to the fraction of a set that its prefix covers.
_COUNT_MARGIN = 1.25
# Factor by which the number of probes per bucket grows in each iteration.
_PROBE_GROWTH = 64
_SAMPLE_BUCKETS = 1 << 30

_SUMMARY_SCHEMA = (
    "struct<size: bigint, hash: bigint, more_hash: bigint, counted: array<bigint>>"
)
_PREFIX_SCHEMA = "node bigint, size bigint, own bigint, indexed array<bigint>, others array<array<int>>"


@dataclass(frozen=True)
class JaccardRule:
    """Sets of `shingle_words`-word shingles match at a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def links(self, shared: Column, size: Column, other_size: Column) -> Column:
        return 100 * shared >= self.percent * (size + other_size - shared)

    def prefix_length(self, size: int) -> int:
        return size * (100 - self.percent) // 100 + 1


@dataclass(frozen=True)
class _PrefixIndex:
    """The full shingle `sets` and the `prefixes` of the classes that may have a match."""

    sets: DataFrame
    prefixes: DataFrame
    rule: JaccardRule

    def postings(self) -> DataFrame:
        """Return one row per `node` and indexed `shingle`; `rest` is the inclusive suffix length."""
        scaled_unique_ratio = (F.col("own") * _SAMPLE_BUCKETS / F.col("size")).cast(
            "bigint"
        )
        hub_rank = scaled_unique_ratio * _SAMPLE_BUCKETS + F.pmod(
            F.xxhash64("node"), F.lit(_SAMPLE_BUCKETS)
        )
        return self.prefixes.select(
            "node", "size", "own", hub_rank.alias("oddity"), F.posexplode("indexed")
        ).selectExpr(
            "col AS shingle", "node", "size", "size - own - pos AS rest", "oddity"
        )

    def links(self, workspace: Workspace, postings: DataFrame) -> DataFrame:
        """Return verified matches between probes and other components in the same bucket."""
        probes = postings.where("probing").alias("x")
        targets = postings.alias("y")
        # A similar pair always passes the positional filter at its first shared shingle.
        positional_filter = self.rule.links(
            F.least("x.rest", "y.rest"), F.col("x.size"), F.col("y.size")
        )
        candidates = (
            probes.join(targets, "shingle")
            .where((F.col("x.component") != F.col("y.component")) & positional_filter)
            .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b")
            .distinct()
        )
        prefix_matches = _join_pair_values(candidates, self.prefixes, "others").where(
            "forall(zip_with(of_a, of_b, (x, y) -> arrays_overlap(x, y)), shares -> shares)"
        )
        filtered = workspace.store(prefix_matches.select("a", "b"), "candidates")
        overlaps = _join_pair_values(filtered.rows, self.sets, "shingles").selectExpr(
            "a",
            "b",
            "CAST(size(array_intersect(of_a, of_b)) AS bigint) AS shared",
            "CAST(size(of_a) AS bigint) AS a_size",
            "CAST(size(of_b) AS bigint) AS b_size",
        )
        verified = workspace.store(overlaps, "verified").rows
        return verified.where(
            self.rule.links(F.col("shared"), F.col("a_size"), F.col("b_size"))
        )


def find_near_duplicates(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle yields a single shingle; a null or wordless text yields none and forms its own component.
    Returns `doc_id`, `text_key`, `n_shingles`, the smallest id among identical sets (`class_id`) and
    in the component (`component_id`), the `component_size` in rows, and a `kept` flag marking the
    document to retain. Duplicate input rows all get the same result.
    """
    with Workspace() as workspace:
        summaries, classes = _build_equivalence_classes(workspace, documents, rule)
        labels = _find_components(
            workspace, _index(workspace, documents, classes, rule)
        )

        component = F.coalesce("component", "node")
        labeled_classes = classes.rows.join(labels.rows, "node", "left").withColumn(
            "component", component
        )
        members = workspace.store(labeled_classes.drop("node", "open"), "members")
        representatives = members.rows.groupBy("component").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("component_size")
        )
        assignments = lookup_join(
            members, workspace.store(representatives, "leaders"), ["component"]
        )
        fingerprints = summaries.reshaped(summaries.rows.drop("counted"))
        result = lookup_join(
            fingerprints,
            workspace.store(assignments, "led"),
            ["hash", "more_hash"],
            "left",
        )
        return store(
            result.selectExpr(
                "doc_id",
                "text_key",
                "size AS n_shingles",
                "if(size = 0, doc_id, first.doc_id) AS class_id",
                "if(size = 0, doc_id, leader.doc_id) AS component_id",
                "coalesce(component_size, 1) AS component_size",
                "size = 0 OR (doc_id <=> leader.doc_id AND text_key = leader.text_key) AS kept",
            ),
            "near-copies",
        ).rows


def drop_near_duplicates(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep one row, with the smallest id, for each component from `find_near_duplicates`."""
    return apply_dedup_decisions(documents, find_near_duplicates(documents, rule))


def find_similar_pairs(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Return all pairs of similar classes as `class_id`, `other_class_id` and `similarity`.

    The number of pairs is quadratic in the size of a near-duplicate cluster. If only the clusters
    are needed, `find_near_duplicates` finds them without enumerating every pair.
    """
    with Workspace() as workspace:
        _, classes = _build_equivalence_classes(workspace, documents, rule)
        index = _index(workspace, documents, classes, rule)
        postings = index.postings().selectExpr(
            "*", "node AS component", "true AS probing"
        )
        class_ids = classes.rows.select("node", "first.doc_id")
        pairs = _join_pair_values(
            index.links(workspace, postings), class_ids, "doc_id"
        ).selectExpr(
            "if(of_b < of_a, of_b, of_a) AS class_id",
            "if(of_b < of_a, of_a, of_b) AS other_class_id",
            "shared / (a_size + b_size - shared) AS similarity",
        )
        return store(pairs, "similar-pairs").rows


def _build_equivalence_classes(
    workspace: Workspace, documents: DataFrame, rule: JaccardRule
) -> tuple[ScratchTable, ScratchTable]:
    """Return per-row set summaries and classes with node ids; `open` classes may have a match."""
    summary = map_texts(
        sanitize_text(), partial(_summarize_sets, rule), _SUMMARY_SCHEMA
    ).alias("set")
    summaries = documents.select(*document_key(), summary).select(
        "doc_id", "text_key", "set.*"
    )
    summary_table = workspace.store(summaries, "summaries")
    unique_shingle_counts = (
        summary_table.rows.select("hash", F.explode("counted").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("hash").alias("hash"), F.max("hash").alias("last_hash"))
        .where("hash = last_hash")
        .groupBy("hash")
        .agg(F.count("*").alias("own"))
    )
    # If two classes collide on this half of the hash, their combined count is unsafe for pruning.
    unique_count = F.when(
        F.count("*").over(Window.partitionBy("hash")) == 1, F.col("own")
    )
    max_overlap = F.col("size") - F.coalesce(unique_count, F.lit(0))
    classes = (
        summary_table.rows.where("size > 0")
        .groupBy("hash", "more_hash", "size")
        .agg(F.min(dedup_sort_key()).alias("first"), F.count("*").alias("copies"))
        .join(unique_shingle_counts, "hash", "left")
        .withColumn("open", rule.links(max_overlap, F.col("size"), max_overlap))
        .withColumn("node", F.monotonically_increasing_id())
    )
    return summary_table, workspace.store(
        classes.drop("own", "size"), "classes", open=F.count_if("open")
    )


def _index(
    workspace: Workspace, documents: DataFrame, classes: ScratchTable, rule: JaccardRule
) -> _PrefixIndex:
    keys = classes.rows.where("open").select("first.doc_id", "first.text_key", "node")
    counted_keys = Counted(keys, classes.figures["open"], classes.bytes)
    texts = join_on_document_key(
        documents.select("doc_id", "text"), counted_keys, "inner"
    ).select("node", "text")
    shingle_set = map_texts(
        sanitize_text(),
        lambda batch: _build_shingle_sets(rule, batch).to_lists(),
        "array<bigint>",
    )
    distinct_texts = texts.dropDuplicates(["node"])
    sets = workspace.store(
        distinct_texts.select("node", shingle_set.alias("shingles")), "sets"
    ).rows

    node_shingles = sets.select(
        "node", F.size("shingles").alias("size"), "shingles"
    ).select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = workspace.store(
        node_shingles.groupBy("shingle").count().where("count > 1"), "frequencies"
    )
    shared = node_shingles.join(frequencies.rows, "shingle")
    prefixes = map_groups(
        shared, "node", partial(_build_prefixes, rule), _PREFIX_SCHEMA
    )
    index = _PrefixIndex(
        sets,
        workspace.store(prefixes.where("size(indexed) > 0"), "prefixes").rows,
        rule,
    )
    frequencies.release()
    return index


def _find_components(workspace: Workspace, index: _PrefixIndex) -> ScratchTable:
    """Return the connected `component` of every `node` with at least one edge."""
    postings = _select_hub_probes(workspace, index)
    edge_dfs = []
    for iteration in count(1):
        edge_dfs.append(index.links(workspace, postings.rows).select("a", "b"))
        edges = workspace.store(reduce(DataFrame.union, edge_dfs), "links")
        labels = workspace.adopt(label_components(edges))
        if postings.figures["waiting"]:
            postings = _select_cross_component_probes(
                workspace, postings, labels, _PROBE_GROWTH**iteration
            )
            if postings.size:
                continue
        return labels


def _select_hub_probes(workspace: Workspace, index: _PrefixIndex) -> ScratchTable:
    """Return the postings that can yield a match, with each bucket's hub marked as its probe.

    The hub is the member with the lowest fraction of unique shingles.
    """
    buckets = (
        index.postings()
        .groupBy("shingle")
        .agg(
            F.count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.min_by("node", "oddity").alias("hub"),
        )
        .where("members > 1")
    )
    postings = (
        index.postings()
        .join(workspace.store(buckets, "hubs").rows, "shingle")
        .where(
            index.rule.links(
                F.col("rest"), F.col("size"), F.greatest("rest", "smallest")
            )
        )
        .selectExpr(
            "shingle",
            "node",
            "size",
            "rest",
            "node AS component",
            "node = hub AS probing",
        )
    )
    return workspace.store(postings, "postings", waiting=F.count_if(~F.col("probing")))


def _select_cross_component_probes(
    workspace: Workspace, postings: ScratchTable, labels: ScratchTable, num_probes: int
) -> ScratchTable:
    """Drop the previous probes and sample new ones in buckets that still span multiple components.

    About `num_probes` of the members outside each bucket's largest component are marked `probing`;
    the other members outside it are counted as `waiting`.
    """
    relabeled = (
        postings.rows.where("NOT probing")
        .drop("component", "probing")
        .join(labels.rows, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    remaining = workspace.store(relabeled, "remaining").rows
    multi_component_buckets = (
        remaining.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max_by("component", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .where("outsiders > 0")
    )
    is_outside_largest = F.col("component") != F.col("largest")
    sample_value = (
        F.pmod(F.xxhash64("node", F.lit(num_probes)), F.lit(_SAMPLE_BUCKETS))
        / _SAMPLE_BUCKETS
    )
    flagged = remaining.join(
        workspace.store(multi_component_buckets, "mixed").rows, "shingle"
    ).withColumn(
        "probing", is_outside_largest & (sample_value * F.col("outsiders") < num_probes)
    )
    next_postings = flagged.withColumn("outside", is_outside_largest).drop(
        "largest", "outsiders"
    )
    return workspace.store(
        next_postings, "postings", waiting=F.expr("count_if(outside AND NOT probing)")
    )


def _join_pair_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join `column` from `nodes` onto endpoints `a` and `b`, as `of_a` and `of_b`."""
    for endpoint in "ab":
        pairs = pairs.join(
            nodes.select("node", column).toDF(endpoint, f"of_{endpoint}"), endpoint
        )
    return pairs


def _build_shingle_sets(rule: JaccardRule, texts: pa.Array) -> Ragged:
    words = Words.of(lower_ascii(text_bytes(texts)))
    return shingles(words.hashes(), rule.shingle_words).distinct()[0]


def _summarize_sets(rule: JaccardRule, texts: pa.Array) -> pa.Array:
    sets = _build_shingle_sets(rule, texts)
    sample_rate = _COUNT_MARGIN * (100 - rule.percent) / 100
    return struct_array(
        size=sets.sizes,
        hash=sets.sums().view(np.int64),
        more_hash=sets.holding(mix64(sets.values)).sums().view(np.int64),
        counted=sets.where(sets.values < sample_rate * 2.0**64).to_lists(),
    )


def _build_prefixes(rule: JaccardRule, shared: pa.Table) -> Columns:
    """Build one set's prefixes from the shingles it shares with other sets, omitting unique ones."""
    shingle_hashes = shared["shingle"].to_numpy()
    frequencies = shared["count"].to_numpy()
    size = shared["size"][0].as_py()
    unique_count = size - len(shingle_hashes)
    length = max(rule.prefix_length(size) - unique_count, 0)

    def build_prefix(ordering: int) -> np.ndarray:
        bands = np.frexp(frequencies)[1] // ordering if ordering else frequencies
        return shingle_hashes[
            np.lexsort(
                [mix64(shingle_hashes.view(np.uint64) + np.uint64(ordering)), bands]
            )[:length]
        ]

    return {
        "node": shared["node"][:1],
        "size": [size],
        "own": [unique_count],
        "indexed": [build_prefix(0)],
        "others": [
            [
                build_prefix(ordering).astype(np.int32)
                for ordering in range(1, rule.orders)
            ]
        ],
    }
