"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Two texts are joined by an edge if their signatures share a band and the probability Jaccard
similarity of their weighted shingles meets the threshold. A duplicate class is a connected
component of that graph. Candidate pairs are never materialized:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with the most central node in its buckets. This resolves a large group of
   duplicates with one comparison per member.
3. Buckets that still span multiple components are searched exhaustively, in tiles of bounded size.
   Each tile skips pairs that are already connected and returns only a spanning forest. If a group
   needs many tiles, texts with too much unique content to match any other are pruned first.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import to_list_array, make_text_udf
from pitwall.llm.prob_minhash import (
    SimilarityVerifier,
    compute_band_keys,
    may_reach_threshold,
    compute_signatures,
    build_weighted_shingles,
)
from pitwall.llm.tables import DOCUMENT_KEY, pack_rows, matching, unpack_rows
from pitwall.operators.components import with_component
from pitwall.operators.relational import skew_join, first_per_key, split_by_bloom_filter
from pitwall.runtime.scratch import stage, stage_and_clean_up

_NODE_BYTES = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With 32 bands of 5 rows, the false negative rate at similarity 0.8 is 3 in a million.
    `block_bytes` limits the text size on each side of a tile and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 1 << 22


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the lowest id in the class) and `class_size` for every row.

    Words are compared without normalization; only whitespace between them is ignored. A text with
    fewer than five words matches only texts with the same words, so null, empty and blank texts
    form one class. Long texts are not truncated. Duplicate rows are each returned and counted.
    `class_id` is null if all ids in the class are null. Other columns are ignored, and empty input
    gives empty output.
    """

    def assign_classes() -> DataFrame:
        members, classes = _assign_components(pack_rows(documents), similarity)
        return skew_join(members, classes, ["component"]).select(
            "doc_id", "class_id", "class_size"
        )

    return stage_and_clean_up(documents.sparkSession, assign_classes)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per class, keeping the lowest `doc_id` and all columns."""
    packed = pack_rows(documents)

    def flag_duplicates() -> DataFrame:
        members, classes = _assign_components(packed, similarity)
        return (
            skew_join(members, classes.filter("class_size > 1"), ["component"])
            .select(
                *DOCUMENT_KEY,
                (F.struct(*DOCUMENT_KEY) == F.col("first")).alias("stays"),
            )
            .distinct()
        )

    keep_flags = stage_and_clean_up(documents.sparkSession, flag_duplicates)
    possible_duplicates, unique_rows = split_by_bloom_filter(
        packed, keep_flags, DOCUMENT_KEY
    )
    deduplicated = first_per_key(
        possible_duplicates, DOCUMENT_KEY, [F.xxhash64(F.col("row").cast("string"))]
    )
    representatives = deduplicated.join(
        keep_flags.filter("NOT stays"), list(DOCUMENT_KEY), "left_anti"
    )
    return unpack_rows(representatives.unionByName(unique_rows))


def _assign_components(
    packed: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `component` assignment and a summary of each component."""
    sketches = stage(
        packed.select(
            *DOCUMENT_KEY,
            "row.doc_id",
            (F.coalesce(F.octet_length("row.text"), F.lit(0)) + _NODE_BYTES).alias(
                "bytes"
            ),
            _make_lsh_bands_udf(similarity)("row.text").alias("bands"),
        ).withColumns(
            {"serial": F.monotonically_increasing_id(), "sketch": F.xxhash64("bands")}
        )
    )
    text_key = ["doc_digest", "sketch"]
    node_ids = sketches.groupBy(*text_key).agg(F.min("serial").alias("node"))
    rows_with_node = skew_join(sketches, node_ids, text_key)
    edges = _find_verified_edges(
        rows_with_node.filter("serial = node"), packed, similarity
    )
    members = with_component(
        rows_with_node.select(*DOCUMENT_KEY, "doc_id", "node"),
        "node",
        edges,
        "component",
    )
    members = stage(members)
    classes = members.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
        F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
    )
    return members, classes


def _make_lsh_bands_udf(similarity: SimilarityConfig):
    def compute_bands(texts: pa.Array) -> pa.Array:
        shingles = build_weighted_shingles(texts, similarity.shingle_words)
        signature = compute_signatures(
            shingles, similarity.bands * similarity.band_rows
        )
        keys = compute_band_keys(signature, similarity.bands)
        return to_list_array(np.arange(len(texts) + 1) * similarity.bands, keys.ravel())

    return make_text_udf(compute_bands, "array<bigint>", limit=1 << 19)


def _find_verified_edges(
    nodes: DataFrame, packed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges (node, other) to recover the similarity graph's components."""
    nodes = stage(nodes.select(*DOCUMENT_KEY, "node", "bytes", "bands"))
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = stage(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    candidates = (
        matching(node_buckets, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(
            F.sum("size").alias("centrality"), F.collect_list("bucket").alias("buckets")
        )
        .join(nodes, "node")
    )
    candidates = stage(candidates)
    texts = split_by_bloom_filter(
        packed.select(*DOCUMENT_KEY, "row.text"), candidates, DOCUMENT_KEY
    )[0].dropDuplicates(list(DOCUMENT_KEY))
    candidates = stage(texts.join(candidates, list(DOCUMENT_KEY)).drop(*DOCUMENT_KEY))

    node_buckets = candidates.selectExpr(
        "node", "(centrality, node) AS rank", "explode(buckets) AS bucket"
    )
    pivots = node_buckets.groupBy("bucket").agg(F.max("rank").alias("pivot"))
    pivot_groups = (
        skew_join(node_buckets, pivots, ["bucket"])
        .groupBy("node")
        .agg(F.max("pivot")["node"].alias("site"))
        .filter("node != site")
        .selectExpr("site", "explode(array(node, site)) AS node")
        .distinct()
        .selectExpr("site", "node", "node AS component", "node = site AS probes")
    )
    pivot_edges = stage(_verify(pivot_groups, candidates, similarity))

    node_components = with_component(
        candidates.drop("text", "bands"), "node", pivot_edges, "component"
    )
    node_buckets = stage(node_components).withColumn("bucket", F.explode("buckets"))
    unresolved_buckets = (
        node_buckets.groupBy("bucket")
        .agg(
            F.max(F.struct("centrality", "component"))["component"].alias("site"),
            (F.min("component") < F.max("component")).alias("divided"),
        )
        .filter("divided")
    )
    unresolved_groups = (
        skew_join(node_buckets, unresolved_buckets, ["bucket"])
        .selectExpr("site", "node", "component", "component != site AS probes")
        .distinct()
    )
    unresolved_groups = _prune_candidates(unresolved_groups, candidates, similarity)
    return pivot_edges.unionByName(_verify(unresolved_groups, candidates, similarity))


def _prune_candidates(
    guests: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop nodes that provably match no other node in their comparison group (`site`).

    `guests` assigns nodes to groups, and `suspects` holds each candidate node's text and size. Only
    groups larger than one block are pruned.

    Shingles that are unique within a group cannot contribute to any overlap. Templated pages with
    too much unique text can therefore be ruled out by counting shingles, without any comparisons.
    """
    guests = stage(guests.join(suspects.select("node", "bytes"), "node"))
    group_sizes = guests.groupBy("site").agg(F.sum("bytes").alias("all"))
    large_groups = group_sizes.filter(F.col("all") > similarity.block_bytes)
    large_group_nodes = stage(
        skew_join(guests, large_groups, ["site"], "left_semi").select("site", "node")
    )

    def extract_shingles(texts: pa.Array) -> pa.Array:
        offsets, hashes, weights = build_weighted_shingles(
            texts, similarity.shingle_words
        )
        pairs = pa.StructArray.from_arrays(
            [hashes.view(np.int64), weights], ["hash", "weight"]
        )
        return to_list_array(offsets, pairs)

    shingles_udf = make_text_udf(
        extract_shingles, "array<struct<hash: bigint, weight: double>>", limit=1 << 19
    )
    unique_shingles = (
        matching(suspects.select("node", "text"), large_group_nodes, ["node"])
        .select("site", "node", shingles_udf("text").alias("shingles"))
        .select("site", "node", F.inline("shingles"))
        .groupBy("site", "hash")
        .agg(
            F.count("*").alias("holders"),
            *(F.max(x).alias(x) for x in ("node", "weight")),
        )
        .filter("holders = 1")
    )
    shared_weights = stage(
        large_group_nodes.unionByName(unique_shingles, allowMissingColumns=True)
        .groupBy("site", "node")
        .agg((1 - F.zeroifnull(F.sum("weight"))).alias("shared"))
    )
    max_shared_weights = shared_weights.groupBy("site").agg(
        F.max("shared").alias("best")
    )
    may_match = may_reach_threshold(
        F.col("shared"), F.col("best"), similarity.threshold
    )
    nodes_to_prune = skew_join(shared_weights, max_shared_weights, ["site"]).filter(
        ~may_match
    )
    return guests.join(nodes_to_prune, ["site", "node"], "left_anti").drop("bytes")


def _verify(
    guests: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare probe nodes with all other nodes in their group (`site`) and return verified edges.

    `guests` assigns nodes to groups, and `suspects` holds each candidate's text, size and bands.

    Probes and non-probes are hashed into separate blocks, with the block count based on total size.
    Probe blocks are numbered from 0 up and the others from -1 down. A tile pairs one probe block
    with itself or with a lower-numbered block.
    """
    guests = stage(guests.join(suspects.select("node", "bytes"), "node"))
    block_counts = guests.groupBy("site").agg(
        *(
            F.ceil(
                F.expr(f"sum(if({predicate}, bytes, 0))") / similarity.block_bytes
            ).alias(name)
            for name, predicate in (("up", "probes"), ("down", "NOT probes"))
        )
    )
    return (
        skew_join(guests, block_counts.filter("up > 0"), ["site"])
        .join(suspects.select("node", "text", "bands"), "node")
        .withColumn(
            "block", F.expr("if(probes, pmod(hash(node), up), ~pmod(hash(node), down))")
        )
        .withColumn(
            "partner", F.expr("explode(sequence(if(probes, -down, 0), up - 1))")
        )
        .selectExpr(
            "site",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block",
            "node",
            "component",
            "text",
            "bands",
        )
        .groupBy("site", "low", "high")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, similarity), "node bigint, other bigint"
        )
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the verified edges between a tile's high and low blocks that merge two components."""
    nodes = tile["node"].to_numpy()
    block = tile["block"].to_numpy()
    component = tile["component"].to_numpy().copy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    verifier = SimilarityVerifier(
        tile["text"].combine_chunks(), similarity.shingle_words, similarity.threshold
    )
    targets = np.flatnonzero(verifier.hopeful & (block == tile["low"][0].as_py()))
    edges = {"node": [], "other": []}
    for probe in np.flatnonzero(verifier.hopeful & (block == tile["high"][0].as_py())):
        targets = targets[targets != probe]
        candidates = verifier.within_reach(
            probe, targets[component[targets] != component[probe]]
        )
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        while len(candidates):
            target, candidates = candidates[0], candidates[1:]
            if verifier.are_similar(probe, target):
                component[component == component[target]] = component[probe]
                candidates = candidates[component[candidates] != component[probe]]
                edges["node"].append(nodes[probe])
                edges["other"].append(nodes[target])
    return pa.table(
        {name: pa.array(node_ids, pa.int64()) for name, node_ids in edges.items()}
    )
