"""Near-duplicate detection using bottom-k MinHash sketches.

Texts with identical shingle sets are first merged into one *node*. An inverted index over the sketch values
generates candidate pairs; the sketch of each pair's union estimates its similarity; the remaining pairs are
verified against the full shingle sets. Verified pairs are then clustered into connected components.

Two techniques keep the cost near linear when many texts are similar or share a passage:

- Prefix filtering: a node is indexed only under its rarest values, one more than the number it could fail to share
  with a near duplicate. Two near duplicates then still co-occur in the posting list of their rarest shared value.
- A long posting list pairs its nodes only with its most representative node. If that puts them in one component,
  no other pair in the list can affect the result. Nodes in the remaining long lists are reindexed by their full
  shingle sets, where exact bounds prune most pairs. One edge is enough to merge two components, so the closest
  pair between them is verified first, and the remaining pairs only if the components are still disconnected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.columns import make_struct
from tripdemand.llm.batches import limit_arrow_batch_size, sanitize_text
from tripdemand.llm.components import connected_components, merge_components
from tripdemand.llm.joins import salted_join, prefiltered_join, broadcast_if_small
from tripdemand.llm.rows import apply_dedup_decisions, row_key
from tripdemand.llm.shingles import (
    Similarity,
    symmetric_difference_lower_bound,
    parity_bitmap,
)
from tripdemand.llm.storage import (
    Store,
    compact_partitions,
    scratch_tables,
    materialize,
)

# A posting list is considered long if more than this many nodes contain its value.
SHORT_POSTING_LIST_SIZE = 6


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents transitively, and mark the smallest id in each cluster as kept.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (that smallest id) and ``kept``.

    Texts are compared in full, regardless of length. A text that is null or has no words matches nothing. Null ids
    sort last. Duplicate rows match each other, and exactly one row per component is kept even if several share
    its smallest id. Other columns are ignored, and an empty input produces an empty result.
    """
    return _compute_dedup_decisions(docs, similarity, id_column, text_column).drop(
        "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates` with all their columns. Duplicates appear at most once."""
    return apply_dedup_decisions(
        docs,
        row_key(id_column, text_column),
        _compute_dedup_decisions(docs, similarity, id_column, text_column),
    )


def _compute_dedup_decisions(
    docs: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        row_key(id_column, text_column), sanitize_text(text_column).alias("text")
    )
    doc_id = F.col("row_key.id")
    sort_key = make_struct(
        unnamed=doc_id.isNull(), row_key=F.col("row_key"), serial=F.col("serial")
    )

    with scratch_tables(docs.sparkSession) as scratch:
        sketches = texts.select(
            "row_key", similarity.sketch(F.col("text")).alias("set")
        )
        rows = scratch(
            sketches.withColumn("serial", F.monotonically_increasing_id())
        ).select("*", "set.*")
        row_count = rows.count()

        def checkpoint(df: DataFrame) -> DataFrame:
            return scratch(compact_partitions(df, row_count))

        distinct_sets = rows.groupBy("digest", "size").agg(
            F.min(sort_key).alias("first"),
            F.any_value("sketch").alias("sketch"),
            F.count("*").alias("copies"),
        )
        nodes = checkpoint(distinct_sets.withColumn("node", F.col("first.serial")))

        components = _cluster_similar_nodes(
            nodes.filter(F.col("size") > 0), texts, similarity, checkpoint
        )
        sizes = nodes.select("digest", "copies")
        joined_df = salted_join(
            rows,
            _select_representatives(nodes, components, checkpoint),
            "digest",
            sizes=sizes,
            spread_by="serial",
        )
        representative = F.when(F.col("size") > 0, F.col("head")).otherwise(sort_key)
        decisions = joined_df.select(
            doc_id.alias("doc_id"),
            F.col("size").alias("n_shingles"),
            representative["row_key"]["id"].alias("component_id"),
            (representative["serial"] == F.col("serial")).alias("kept"),
            "row_key",
        )
        return materialize(compact_partitions(decisions, row_count), "near-duplicates")


def _select_representatives(
    nodes: DataFrame, components: DataFrame, checkpoint: Store
) -> DataFrame:
    """Map each ``digest`` to its component's representative (``head``), the row with the smallest sort key."""
    members = checkpoint(
        _with_component(nodes.select("node", "digest", "first"), components)
    )
    groups = members.groupBy("component").agg(
        F.min("first").alias("head"), F.count("*").alias("count")
    )
    representatives = checkpoint(groups.filter(F.col("count") > 1))
    joined_df = salted_join(
        members,
        representatives,
        "component",
        sizes=representatives.drop("head"),
        spread_by="node",
        how="left",
    )
    return joined_df.select("digest", F.coalesce("head", "first").alias("head"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _cluster_similar_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, checkpoint: Store
) -> DataFrame:
    """Return the connected components of the node similarity graph."""
    sketch_length = F.least("size", F.lit(similarity.sketch_size))
    min_overlap = F.ceil(sketch_length * similarity.min_hits / similarity.sketch_size)
    sketch_index = _InvertedIndex.of(
        nodes.select("node", "size", F.col("sketch").alias("values")),
        min_overlap,
        checkpoint,
    )
    candidates = _Candidates.of(
        nodes, sketch_index.entries, texts, similarity, checkpoint
    )
    components = connected_components(
        candidates.confirm(sketch_index.first_pairs(sketch_length)), checkpoint
    )

    unresolved_nodes = sketch_index.unsettled_nodes(components)
    if unresolved_nodes.isEmpty():
        return components
    min_overlap = F.ceil(F.col("size") * similarity.percent / 100)
    shingle_sets = candidates.whole_sets(unresolved_nodes)
    shingle_index = _InvertedIndex.of(shingle_sets, min_overlap, checkpoint)
    bitmaps = checkpoint(
        shingle_sets.select("node", parity_bitmap(F.col("values")).alias("bitmap"))
    )
    for select_pairs in (_closest_between_components, _deduplicate_pairs):
        pairs = checkpoint(
            select_pairs(
                shingle_index.pairs_across(components, bitmaps, similarity.percent)
            )
        )
        if pairs.isEmpty():
            break
        components = merge_components(
            components,
            candidates.confirm(pairs).select("component", "other_component"),
            checkpoint,
        )
    return components


def _closest_between_components(pairs: DataFrame) -> DataFrame:
    closest = F.min(F.struct("difference", "node", "other")).alias("closest")
    group_keys = ("component", "other_component")
    return pairs.groupBy(*group_keys).agg(closest).select(*group_keys, "closest.*")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.distinct()


@dataclass(frozen=True)
class _InvertedIndex:
    """A prefix-filtered inverted index from values to the nodes that contain them.

    ``entries`` has one posting per ``node`` and ``value``. ``holders``, also stored in ``sizes``, is the number of
    nodes that contain the value. ``reach`` counts the node's values from this one on, ordered rarest first. It is
    an upper bound on the overlap with any node that it first co-occurs with in this posting list.
    """

    entries: DataFrame
    sizes: DataFrame
    keep: Store

    @classmethod
    def of(
        cls, sets: DataFrame, min_overlap: Column, checkpoint: Store
    ) -> _InvertedIndex:
        """Index nodes by their ``values``, of which a near duplicate must share at least ``min_overlap``."""
        postings = sets.select("node", "size", F.explode("values").alias("value"))
        sizes = checkpoint(
            postings.groupBy("value")
            .agg(F.count("*").alias("holders"))
            .filter(F.col("holders") > 1)
        )
        shared_df = salted_join(postings, sizes, "value", sizes=sizes, spread_by="node")
        max_overlap = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("holders"), "value")
        )
        return cls(
            checkpoint(
                shared_df.withColumn("reach", max_overlap).filter(
                    F.col("reach") >= min_overlap
                )
            ),
            sizes,
            checkpoint,
        )

    def first_pairs(self, sketch_length: Column) -> DataFrame:
        """Generate the initial candidate pairs.

        Short posting lists produce all pairs. Long lists pair each node only with a representative: the node with
        the highest ``reach`` relative to its sketch length.
        """
        is_short = F.col("holders") <= SHORT_POSTING_LIST_SIZE
        representative = F.max_by(
            "node",
            F.struct(F.col("reach") / sketch_length, -F.col("size"), -F.col("node")),
        )
        candidates = F.when(
            F.max(is_short), F.collect_list(F.when(is_short, F.col("node")))
        ).otherwise(F.array(representative))
        candidate_lists = self.keep(
            self.entries.groupBy("value").agg(candidates.alias("partners"))
        )
        exploded_df = self._joined(self.entries, candidate_lists).select(
            "node", F.explode("partners").alias("other")
        )
        pairs = exploded_df.select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        return self.keep(pairs.filter(F.col("node") < F.col("other")).distinct())

    def unsettled_nodes(self, components: DataFrame) -> DataFrame:
        """Return the nodes in long posting lists that span multiple components."""
        long_lists = self.entries.filter(F.col("holders") > SHORT_POSTING_LIST_SIZE)
        is_mixed = F.min("component") < F.max("component")
        mixed_lists = (
            _with_component(long_lists, components)
            .groupBy("value")
            .agg(is_mixed.alias("mixed"))
            .filter("mixed")
        )
        return self.keep(
            self._joined(long_lists, self.keep(mixed_lists)).select("node").distinct()
        )

    def pairs_across(
        self, components: DataFrame, bitmaps: DataFrame, percent: int
    ) -> DataFrame:
        """Return cross-component pairs that satisfy the overlap and bitmap bounds, from an index of full shingle sets.

        Only nodes outside a posting list's largest component probe for matches, and only if they satisfy the
        overlap bound for the list's smallest set.
        """

        def can_meet_threshold(max_overlap: Column, other_size: Column) -> Column:
            return (100 + percent) * max_overlap >= percent * (
                F.col("size") + other_size
            )

        entries = self.keep(_with_component(self.entries, components))
        component_stats = entries.groupBy("value", "component").agg(
            F.count("*").alias("count"), F.min("size").alias("size")
        )
        list_stats = component_stats.groupBy("value").agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.min("size").alias("smallest_size"),
            F.count("*").alias("components"),
        )
        members = self._joined(
            entries, self.keep(list_stats.filter(F.col("components") > 1))
        )
        members = self.keep(
            members.filter(
                can_meet_threshold(F.col("reach"), F.col("smallest_size"))
            ).join(bitmaps, "node")
        )

        probe_df = members.filter(F.col("component") != F.col("largest"))
        joined_df = self._joined(
            members,
            probe_df.select(
                "value", F.struct(*entries.columns, "bitmap").alias("outsider")
            ),
        )
        min_difference = symmetric_difference_lower_bound(
            F.col("bitmap"), F.col("outsider.bitmap")
        )
        candidates = joined_df.filter(
            (F.col("component") != F.col("outsider.component"))
            & (
                (F.col("component") == F.col("largest"))
                | (F.col("node") < F.col("outsider.node"))
            )
            & can_meet_threshold(
                F.least("reach", "outsider.reach"), F.col("outsider.size")
            )
            & (
                (100 + percent) * min_difference
                <= (100 - percent) * (F.col("size") + F.col("outsider.size"))
            )
        )
        pairs = candidates.select(
            "node", "component", "outsider.node", "outsider.component", min_difference
        )
        return pairs.toDF("node", "component", "other", "other_component", "difference")

    def _joined(self, entries: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return salted_join(
            entries, lookup_df, "value", sizes=self.sizes, spread_by="node"
        )


@dataclass(frozen=True)
class _Candidates:
    """The ``sketch`` and ``text`` of each indexed ``node``. No other texts are shuffled for pairwise comparison."""

    table: DataFrame
    similarity: Similarity
    keep: Store

    @classmethod
    def of(
        cls,
        nodes: DataFrame,
        entries: DataFrame,
        texts: DataFrame,
        similarity: Similarity,
        checkpoint: Store,
    ) -> _Candidates:
        indexed_nodes = nodes.join(
            broadcast_if_small(checkpoint(entries.select("node").distinct())), "node"
        )
        matched_texts = prefiltered_join(
            texts, indexed_nodes.select("first.row_key", "node"), "row_key"
        )
        table = (
            matched_texts.dropDuplicates(["node"])
            .join(indexed_nodes, "node")
            .select("node", "sketch", "text")
        )
        return cls(checkpoint(table), similarity, checkpoint)

    def whole_sets(self, nodes: DataFrame) -> DataFrame:
        hashes = self.similarity.all_hashes(F.col("text"))
        shingle_sets = self.table.join(broadcast_if_small(nodes), "node").select(
            "node", hashes.alias("values")
        )
        return self.keep(shingle_sets.withColumn("size", F.size("values").cast("long")))

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the (``node``, ``other``) pairs that pass the sketch estimate and then the exact similarity check."""
        degrees = self.keep(
            pairs.select(F.explode(F.array("node", "other")).alias("end"))
            .groupBy("end")
            .count()
        )
        for column, predicate in (
            ("sketch", self.similarity.may_be_alike),
            ("text", self.similarity.are_alike),
        ):
            joined_df = pairs
            for key, salt_column in (("other", "node"), ("node", "other")):
                values = self.table.select("node", column).toDF(key, f"of_{key}")
                joined_df = salted_join(
                    joined_df,
                    values,
                    key,
                    sizes=degrees.toDF(key, "count"),
                    spread_by=salt_column,
                )
            pairs = self.keep(
                joined_df.filter(predicate(F.col("of_node"), F.col("of_other"))).select(
                    *pairs.columns
                )
            )
        return pairs
