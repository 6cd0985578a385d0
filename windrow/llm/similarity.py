"""Cluster similar texts into connected components without materializing candidate pairs.

1. Sketch every text and deduplicate texts with identical shingle sets into a single *node*.
2. Split the sketches into LSH bands. Assign the nodes of each bucket to one *group*, with
   overlapping buckets usually sharing a group, so any two colliding nodes have a group in common.
3. Partition the groups into bounded-size blocks, where tasks verify edges on the full shingle sets.
   Multi-block groups are partitioned in two independent ways, which connects a large cluster of
   near-duplicates with work linear in its size.
4. In multi-block groups, prune nodes with too many unique shingles to match any other node, such as
   the many texts that only share a passage. Compare the remaining nodes outside the largest
   component against every block. Comparisons are not capped, so this step loses no edges.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from windrow.llm.arrays import to_binary_array
from windrow.llm.runtime import Columns, map_text_chunks, stage
from windrow.llm.sketches import Banding, Sketcher
from windrow.llm.tiles import link_tiles
from windrow.llm.words import WordBatch
from windrow.operators.components import connected_components
from windrow.operators.skew import HotKeys, detect_hot_keys, salted_join

BLOCK_SHINGLES = 500_000
# Fixed per-node overhead, measured in shingles. Bounds the number of short texts in a block.
_NODE_WEIGHT = 200

_SKETCHED = (
    "doc_id long, text_hash long, n_shingles long, fingerprint binary, sketch binary"
)


def text_key(text_hash: Column) -> Column:
    """Build the key that identifies and orders texts: ``doc_id`` (nulls last), then text hash."""
    # Match the key's nullable type once persisted, so joins avoid a cast and the resulting shuffle.
    key = struct(isnull("doc_id"), "doc_id", text_hash)
    return key.cast("struct<unnamed: boolean, doc_id: long, text_hash: long>")


def similarity_classes(
    texts: DataFrame, sketcher: Sketcher, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``first`` for each input (``doc_id``, ``text``) row.

    ``key`` is the row's :func:`text_key`, and ``first`` is the minimum key in its connected
    component. Texts with no words never match another text.

    Args:
        block_shingles: Approximate number of shingles per block. A task compares two blocks at a
            time, so this bounds its memory usage. It does not affect the result.
    """
    hashed = texts.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    key = text_key(col("text_hash")).alias("key")
    sketched = map_text_chunks(
        hashed, functools.partial(_sketch_chunk, sketcher), _SKETCHED
    )
    sketched = stage(sketched, "sketches")
    nodes = stage(
        sketched.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min(struct(key, "n_shingles", "sketch")).alias("first"))
        .select(monotonically_increasing_id().alias("node"), "fingerprint", "first.*"),
        "nodes",
    )

    grouped_nodes = nodes.join(_find_candidate_groups(nodes, sketcher.banding), "node")
    weight = (col("n_shingles") + _NODE_WEIGHT) / block_shingles
    candidates = stage(
        hashed.select(key, "text")
        .join(grouped_nodes, "key")
        .select("node", "groups", "n_shingles", weight.alias("weight"), "text")
        .dropDuplicates(["node"]),
        "candidates",
    )
    components = _cluster_candidates(candidates, sketcher)

    labelled = nodes.select("node", "fingerprint", "key").join(
        components, "node", "left"
    )
    min_keys = labelled.groupBy("component").agg(F.min("key").alias("first"))
    classes = salted_join(
        labelled.withColumn("component", coalesce("component", "node")),
        min_keys,
        ["component"],
        "left",
        spread_by=["node"],
        counted_on=components,
    ).select("fingerprint", coalesce("first", "key").alias("first"))
    classified = salted_join(
        sketched, classes, ["fingerprint"], "left", spread_by=["doc_id", "text_hash"]
    )
    return classified.select(key, "n_shingles", coalesce("first", key).alias("first"))


def _sketch_chunk(sketcher: Sketcher, piece: pa.RecordBatch) -> Columns:
    sets = WordBatch(piece["text"]).shingle_sets(sketcher.shingle_words)
    signatures = to_binary_array(sets.fingerprints()), to_binary_array(
        sketcher.sketch(sets)
    )
    return piece["doc_id"], piece["text_hash"], sets.sizes, *signatures


def _find_candidate_groups(nodes: DataFrame, banding: Banding) -> DataFrame:
    """Return the ``groups`` of each ``node`` that shares an LSH bucket, at most one per band.

    Join inputs are materialized so adaptive query execution can split a skewed bucket or hub
    (a bucket's minimum node id).
    """
    band_bytes = 2 * banding.rows
    band_hashes = [
        xxhash64(lit(band), substring("sketch", band * band_bytes + 1, band_bytes))
        for band in range(banding.bands)
    ]
    banded = nodes.select("node", explode(array(*band_hashes)).alias("bucket"))
    bounds = banded.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    shared = stage(bounds.filter(col("hub") != col("last")).drop("last"), "buckets")
    hubs = (
        banded.join(shared, "bucket")
        .groupBy("node")
        .agg(collect_set("hub").alias("hubs"))
    )

    # Merge overlapping buckets: map each hub to the minimum hub of any node in its buckets.
    edges = stage(hubs, "hubs").select(
        "node", explode("hubs").alias("hub"), array_min("hubs").alias("least")
    )
    hub_groups = stage(
        edges.groupBy("hub").agg(F.min("least").alias("group")), "groups"
    )
    return (
        edges.join(hub_groups, "hub")
        .groupBy("node")
        .agg(collect_set("group").alias("groups"))
    )


def _cluster_candidates(candidates: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one verified edge."""
    members = candidates.withColumn("group", explode("groups")).drop("groups")
    hot = detect_hot_keys(members, ["group"])
    group_sizes = members.groupBy("group").agg(ceil(F.sum("weight")).alias("blocks"))
    large_groups = stage(group_sizes.filter(col("blocks") > 1), "large-groups")

    seeds = when(isnull("blocks"), lit([0])).otherwise(lit([0, 1]))
    blocks = (
        hot.join(members, large_groups, ["group"], "left", spread_by=["node"])
        .withColumn("cut", explode(seeds))
        .select(
            xxhash64("group", "cut", _block_id(col("blocks"), col("cut"))).alias(
                "tile"
            ),
            lit(0).alias("side"),
            col("node").alias("label"),
            "text",
        )
    )
    components = connected_components(link_tiles(blocks, sketcher))
    if large_groups.isEmpty():
        return components

    large_group_rows = hot.join(
        members, large_groups, ["group"], "left_semi", spread_by=["node"]
    )
    label = coalesce("component", "node").alias("label")
    labelled = large_group_rows.join(components, "node", "left").select(
        *members.columns, label
    )
    tiles = _build_cross_block_tiles(
        _filter_by_shingle_overlap(stage(labelled, "crowded"), sketcher), hot
    )
    merged = connected_components(link_tiles(tiles, sketcher))
    return components if merged.isEmpty() else _merge_components(components, merged)


def _filter_by_shingle_overlap(members: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Keep members whose shingle overlap with all other nodes combined can reach the threshold."""
    chunk_bounds = map_text_chunks(
        members.select("node", "text"),
        functools.partial(_shingle_node_bounds, sketcher.shingle_words),
        "shingle long, node long, last long",
    )
    bounds = chunk_bounds.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("last").alias("last")
    )
    unique_counts = (
        bounds.filter(col("node") == col("last"))
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    size = col("n_shingles")
    threshold = sketcher.exact_threshold
    can_match = (
        size - zeroifnull("own")
    ) * threshold.denominator >= size * threshold.numerator
    return (
        members.join(stage(unique_counts, "own-shingles"), "node", "left")
        .filter(can_match)
        .drop("own")
    )


def _shingle_node_bounds(shingle_words: int, piece: pa.RecordBatch) -> Columns:
    """Return each distinct shingle in a chunk with the min and max node id containing it."""
    sets = WordBatch(piece["text"]).shingle_sets(shingle_words)
    nodes = np.repeat(piece["node"].to_numpy(), sets.sizes)
    postings = pa.table({"shingle": sets.values.view(np.int64), "node": nodes})
    bounds = postings.group_by("shingle", use_threads=False).aggregate(
        [("node", "min"), ("node", "max")]
    )
    return [
        bounds[name].combine_chunks() for name in ("shingle", "node_min", "node_max")
    ]


def _build_cross_block_tiles(members: DataFrame, hot: HotKeys) -> DataFrame:
    """Pair each block of nodes outside a group's main component with every block in the group.

    The main component is the one with the highest total weight. Blocks outside it (``loose``) are
    numbered before the blocks inside it (``settled``).
    """
    component_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    layouts = (
        component_weights.groupBy("group")
        .agg(
            F.max(struct("weight", "label")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .select(
            "group",
            col("main.label").alias("main"),
            ceil(col("total") - col("main.weight")).alias("loose"),
            ceil("main.weight").alias("settled"),
        )
        .filter(col("loose") > 0)
    )
    n_other = col("loose")
    n_main = col("settled")
    is_main = col("label") == col("main")
    block_id = when(is_main, n_other + _block_id(n_main, lit(2))).otherwise(
        _block_id(n_other, lit(2))
    )
    n_partners = when(is_main, n_other).otherwise(n_other + n_main)
    block, partner = col("block"), col("partner")
    return (
        hot.join(members, layouts, ["group"], spread_by=["node"])
        .withColumns(
            {"block": block_id, "partner": explode(sequence(lit(0), n_partners - 1))}
        )
        .select(
            xxhash64("group", least(block, partner), greatest(block, partner)).alias(
                "tile"
            ),
            when(block == partner, 0)
            .when(block < partner, 1)
            .otherwise(2)
            .alias("side"),
            "label",
            "text",
        )
    )


def _block_id(n_blocks: Column, seed: Column) -> Column:
    return pmod(xxhash64("node", seed), n_blocks)


def _merge_components(components: DataFrame, merged: DataFrame) -> DataFrame:
    """Relabel the components that ``merged`` connects and add its previously isolated nodes."""
    relabelled = salted_join(
        components,
        merged.toDF("component", "merged"),
        ["component"],
        "left",
        spread_by=["node"],
    ).select("node", coalesce("merged", "component").alias("component"))
    return stage(
        relabelled.unionByName(merged.join(components, "node", "left_anti")),
        "components",
    )
