"""Cluster near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are first collapsed into one node. Buckets are never expanded into all pairs.
Instead, members are compared with the bucket's most central member (its hub), which resolves a cluster of near
duplicates in linear time. A large bucket that still spans several components is split by prefix filtering on rare
shingles. In the remaining buckets, members outside the largest component serve as pivots over successive rounds and
are compared only with other components. The resulting components match an all-pairs comparison within every bucket.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from patchmine.llm.documents import doc_id, compute_text_metrics, text_hash
from patchmine.llm.joins import broadcast_if_small, skew_aware_join, join_verdicts
from patchmine.llm.minhash import CirculantMinHash, required_bands, shingle_sets
from patchmine.operators.components import connected_components
from patchmine.sources.scratch import Scratch

# Approximate number of pivots per bucket in the first round, and the growth factor for each later round.
_NUM_PIVOTS = 32
_MEMBERS_PER_BLOCK = 256

# Unresolved buckets of at least this size are split with an exact prefix filter.
_LARGE_BUCKET_SIZE = 9

# ``reach`` is an upper bound on a node's shingle overlap with any node it is first paired with in this bucket.
_MEMBER_COLUMNS = ["bucket", "node", "n_shingles", "reach"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity_percent: int = 80,
    band_rows: int = 6,
    miss_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, with A to Z lowercased. Two documents are linked if their shingle sets have a
    Jaccard similarity of at least ``similarity_percent``. Links are transitive, and ``component_id`` is the smallest
    id in the connected component. There are no false positives, and a pair exactly at the threshold is missed with
    probability ``miss_rate``. Increasing ``band_rows`` requires more bands but yields fewer false candidates.

    A text that is null or has no words is never linked. Exactly one row per component is kept, even if ids repeat:
    the one with the smallest id, nulls last. Returns one row per input row. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < similarity_percent <= 100:
        raise ValueError("shingles need a word, and similarity is a percentage above 0")
    spark = documents.sparkSession
    bands = required_bands(similarity_percent / 100, band_rows, miss_rate)
    texts = documents.select(doc_id(), text_hash(), "text")
    minhash = CirculantMinHash(shingle_words, bands, band_rows, seed)
    with Scratch(spark) as scratch:
        signatures = compute_text_metrics(
            texts, minhash.sign, "n_shingles long, digest binary, buckets array<long>"
        )
        signatures = scratch.stage(
            signatures.withColumn("node", monotonically_increasing_id())
        )
        non_empty = signatures.filter(col("n_shingles") > 0)
        nodes = scratch.stage(_deduplicate_shingle_sets(non_empty))

        members = _find_candidate_buckets(
            scratch, _drop_exact_duplicates(scratch, non_empty, nodes)
        )
        sets = scratch.stage(
            _recompute_shingle_sets(
                scratch, texts, nodes.join(members, "node", "left_semi"), shingle_words
            )
        )
        components = _BucketMatcher(scratch, sets, similarity_percent).components(
            members
        )

        clustered = _with_representatives(scratch, signatures, nodes, components)
        result_columns = [
            col("head.doc_id").alias("component_id"),
            (col("node") == col("head.node")).alias("kept"),
        ]
        return Scratch(spark).stage(
            clustered.select("doc_id", "text_hash", "n_shingles", *result_columns)
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps from each cluster, unchanged."""
    by_document = find_near_duplicates(documents, **options).groupBy(
        "doc_id", "text_hash"
    )
    duplicates = by_document.agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")
    ).filter(~col("all_stay"))
    duplicates, metrics = Scratch(documents.sparkSession).stage_and_measure(
        duplicates, rows=count("*"), repeated=count_if("one_stays")
    )
    unique_docs = join_verdicts(
        documents, broadcast_if_small(duplicates, metrics["rows"]), "left_anti"
    )
    if not metrics["repeated"]:
        return unique_docs
    repeated_docs = join_verdicts(
        documents,
        broadcast_if_small(duplicates.filter("one_stays"), metrics["repeated"]),
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _keep_priority() -> Column:
    """Return the sort key for choosing which row to keep. The smallest value takes priority."""
    return struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash", "node"
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return the highest-priority row for each distinct shingle set.

    ``copies`` counts all rows with that set, and ``repeats`` counts those with the selected row's id and text hash.
    """
    rows = signatures.groupBy("digest", "n_shingles", "doc_id", "text_hash")
    rows = rows.agg(F.min("node").alias("node"), count("*").alias("repeats"))
    first_row = F.min(struct(_keep_priority().alias("row"), "repeats")).alias("first")
    sets = rows.groupBy("digest", "n_shingles").agg(
        first_row, F.sum("repeats").alias("copies")
    )
    return sets.select(
        "digest", "n_shingles", "copies", "first.row.*", "first.repeats"
    ).drop("nameless")


def _drop_exact_duplicates(
    scratch: Scratch, signatures: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Keep only the rows in ``nodes``. Duplicates are found by node id alone, so signatures are rarely shuffled."""
    duplicates = scratch.stage_and_count(
        signatures.select("node").join(nodes, "node", "left_anti")
    )
    return signatures.join(broadcast_if_small(*duplicates), "node", "left_anti")


def _with_representatives(
    scratch: Scratch, signatures: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each row's representative, ``head``: the highest-priority row with the same shingle set or component."""
    by_component = nodes.join(components, "node").groupBy("component")
    representatives = scratch.stage_and_count(
        by_component.agg(
            F.min(_keep_priority()).alias("head"), count("*").alias("nodes")
        )
    )
    labelled_nodes = nodes.join(
        skew_aware_join(components, *representatives, "component", "nodes"),
        "node",
        "left",
    )
    representative = coalesce("head", _keep_priority()).alias("head")
    non_singletons = labelled_nodes.filter(
        col("head").isNotNull() | (col("copies") > 1)
    ).select("digest", "copies", representative)
    has_words = col("n_shingles") > 0
    non_empty = skew_aware_join(
        signatures.filter(has_words),
        *scratch.stage_and_count(non_singletons),
        "digest",
        "copies",
        "left"
    )
    return non_empty.unionByName(
        signatures.filter(~has_words), allowMissingColumns=True
    ).withColumn("head", representative)


def _find_candidate_buckets(scratch: Scratch, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-member ``bucket``, with its ``n_shingles`` and the bucket's ``hub``.

    The hub is the member whose shared buckets have the largest total size. Among edited copies, this is the one
    closest to the original, so the others are similar to it even when they are not similar to each other.
    """
    entries = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    shared_buckets = scratch.stage_and_count(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = scratch.stage(
        skew_aware_join(entries, *shared_buckets, "bucket", "count").withColumn(
            "company", centrality
        )
    )
    hubs = members.groupBy("bucket", "count").agg(
        F.max(struct("company", "node"))["node"].alias("hub")
    )
    return skew_aware_join(
        members.drop("count"), *scratch.stage_and_count(hubs), "bucket", "count"
    )


def _recompute_shingle_sets(
    scratch: Scratch, texts: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Recompute ``shingles`` for the given nodes. Storing them for every document would exceed the corpus size."""
    node_keys = nodes.select("doc_id", "text_hash", "node", "repeats")
    node_keys, metrics = scratch.stage_and_measure(
        node_keys, rows=count("*"), repeated=count_if(col("repeats") > 1)
    )
    node_texts = join_verdicts(
        texts, broadcast_if_small(node_keys, metrics["rows"]), "inner"
    ).select("node", "repeats", "text")
    if metrics["repeated"]:
        node_texts = node_texts.filter("repeats = 1").union(
            node_texts.filter("repeats > 1").dropDuplicates(["node"])
        )

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        return [pa.array(shingle_sets(batch, width), pa.list_(pa.int64()))]

    return compute_text_metrics(
        node_texts.drop("repeats"), compute_shingles, "shingles array<long>"
    )


@dataclass(frozen=True)
class _BucketMatcher:
    """Links bucket members whose shingle ``sets`` have a Jaccard similarity of at least ``percent``."""

    scratch: Scratch
    sets: DataFrame
    percent: int

    def components(self, members: DataFrame) -> DataFrame:
        """Return the connected ``component`` of every ``node`` that has at least one edge."""
        spokes = members.filter(col("node") != col("hub")).withColumn(
            "reach", col("n_shingles")
        )
        edges, _ = self._verified(
            spokes.select(col("hub").alias("a"), col("node").alias("b"))
        )
        components = connected_components(edges)
        num_pivots = _NUM_PIVOTS
        unresolved, metrics = self._contested(spokes, components)
        if metrics["buckets"] and metrics["members"] >= _LARGE_BUCKET_SIZE:
            is_large = col("members") >= _LARGE_BUCKET_SIZE
            rebucketed = self._by_rare_shingles(unresolved.filter(is_large))
            unresolved, metrics = self._contested(
                unresolved.filter(~is_large).select(_MEMBER_COLUMNS).union(rebucketed),
                components,
            )

        while metrics["buckets"]:
            uniform_hash = pmod(xxhash64("node"), lit(2**40)) / 2**40
            is_pivot = (col("component") != col("largest")) & (
                uniform_hash * col("outsiders") < num_pivots
            )
            new_edges, num_new_edges = self._verified(
                self._pivot_pairs(unresolved, is_pivot)
            )
            if num_new_edges:
                edges = edges.union(new_edges)
                components = connected_components(edges)
            if metrics["outsiders"] <= num_pivots:
                break
            unresolved, metrics = self._contested(
                unresolved.filter(~is_pivot), components
            )
            num_pivots *= _NUM_PIVOTS
        return components

    def _similar(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent

    def _verified(self, pairs: DataFrame) -> tuple[DataFrame, int]:
        """Return the candidate pairs ``a``, ``b`` that meet the similarity threshold, and their count.

        A hub in ``a`` is a hot key. Its set is joined last, when the rows are large enough for Spark to detect the skew.
        """
        joined = (
            pairs.distinct()
            .join(self.sets.toDF("b", "b_set"), "b")
            .join(self.sets.toDF("a", "a_set"), "a")
        )
        sizes = (
            F.size(column).cast("long")
            for column in (array_intersect("a_set", "b_set"), "a_set", "b_set")
        )
        return self.scratch.stage_and_count(
            joined.filter(self._similar(*sizes)).select("a", "b")
        )

    def _contested(
        self, members: DataFrame, components: DataFrame
    ) -> tuple[DataFrame, dict]:
        """Return the members of buckets that span several components, plus those buckets' count and maximum sizes.

        ``outsiders`` counts the members outside the bucket's ``largest`` component.
        """
        labelled = members.select(_MEMBER_COLUMNS).join(components, "node", "left")
        members = self.scratch.stage(
            labelled.withColumn("component", coalesce("component", "node"))
        )
        component_sizes = members.groupBy("bucket", "component").agg(
            count("*").alias("part"), F.min("n_shingles").alias("least")
        )
        buckets = component_sizes.groupBy("bucket").agg(
            F.max(struct("part", "component"))["component"].alias("largest"),
            (F.sum("part") - F.max("part")).alias("outsiders"),
            F.sum("part").alias("members"),
            F.min("least").alias("fewest_shingles"),
        )
        metric_exprs = {
            "buckets": count("*"),
            "members": F.max("members"),
            "outsiders": F.max("outsiders"),
        }
        unresolved_buckets, metrics = self.scratch.stage_and_measure(
            buckets.filter(col("outsiders") > 0), **metric_exprs
        )
        return (
            skew_aware_join(
                members, unresolved_buckets, metrics["buckets"], "bucket", "members"
            ),
            metrics,
        )

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Rebucket nodes by shingle using prefix filtering. Every similar pair is guaranteed to share a bucket.

        With shingles ordered rarest first, two similar sets must share a shingle in their prefixes, and their overlap
        is bounded by the ``reach`` remaining at the first shared shingle. Documents that only quote the same passage,
        or that are too heavily edited copies, have disjoint prefixes and are pruned without generating a pair.
        """
        nodes = self.sets.join(members, "node", "left_semi")
        postings = nodes.select(
            "node",
            F.size("shingles").alias("n_shingles"),
            explode("shingles").alias("bucket"),
        )
        shared_shingles = self.scratch.stage_and_count(
            postings.groupBy("bucket").count().filter(col("count") > 1)
        )
        max_overlap = (
            row_number()
            .over(Window.partitionBy("node").orderBy(desc("count"), "bucket"))
            .cast("long")
        )
        ranked = skew_aware_join(
            postings, *shared_shingles, "bucket", "count"
        ).withColumn("reach", max_overlap)
        return ranked.filter(
            self._similar(col("reach"), col("n_shingles"), col("reach"))
        ).select(_MEMBER_COLUMNS)

    def _pivot_pairs(self, members: DataFrame, is_pivot: Column) -> DataFrame:
        """Pair each pivot with its bucket's members from other components, salting the join by block to limit skew."""
        num_blocks = ceil(col("members") / _MEMBERS_PER_BLOCK)
        salted = members.withColumn("block", pmod(xxhash64("node"), num_blocks))
        all_blocks = explode(sequence(lit(0), num_blocks - 1)).alias("block")
        pivot = struct("node", "n_shingles", "reach", "component").alias("pivot")
        pairs = salted.join(
            members.filter(is_pivot).select("bucket", all_blocks, pivot),
            ["bucket", "block"],
        )
        can_match = self._similar(
            least("reach", "pivot.reach"), col("n_shingles"), col("pivot.n_shingles")
        )
        candidates = pairs.filter(
            (col("component") != col("pivot.component")) & can_match
        )
        return candidates.select(
            least("node", "pivot.node").alias("a"),
            greatest("node", "pivot.node").alias("b"),
        )
