"""Near-duplicate detection with Order MinHash candidate generation and banded alignment verification.

1. Documents with identical word sequences are collapsed into one canonical document.
2. Canonical documents that share a bucket are grouped under its most central member, the hub. Buckets
   with the same hub form one candidate group, so a duplicate cluster is shuffled once, not once per bucket.
3. Each group is split into blocks of bounded size. A task clusters one block plus the hub and emits
   one edge per document. For a single-block group, this covers every pair.
4. In a larger group, documents not connected to the hub may have a match in another block.
   Those with too many shingles unique within the group cannot match and are pruned, which excludes
   texts that only share boilerplate. The rest are compared with every block.

A large duplicate cluster therefore costs about one alignment per member, without missing any pair that shares a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.alignment import SIMILARITY_TOLERANCE, merge_similar_classes
from hazeline.llm.arrays import lengths_to_offsets, pack, unpack
from hazeline.llm.order_minhash import OrderMinHash, hash_words, label_occurrences
from hazeline.llm.texts import make_text_udf, text_or_empty
from hazeline.llm.tiles import assign_block, explode_blocks
from hazeline.operators.components import connected_components
from hazeline.operators.joins import join_lookup
from hazeline.sources.scratch import materialize

# Fixed per-document cost added to its shingle count when sizing blocks. This bounds the pairs per block.
_DOCUMENT_OVERHEAD = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings and the approximate number of shingles compared per task."""

    threshold: float = 0.8
    sketch: OrderMinHash = OrderMinHash()
    block_load: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("a similarity threshold lies above 0 and at most at 1")


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text``, returning each row's ``class_id`` and a ``kept`` flag.

    A cluster is a connected component of near-duplicates, identified by its smallest ``doc_id``,
    which is the document kept. Words are split on ASCII whitespace and compared case-insensitively;
    texts are never truncated. A text shorter than one shingle only matches an identical word
    sequence, and null, empty and blank texts are duplicates of each other. Rows with a null id are
    excluded from matching and kept. Rows that share an id count as one document, but each gets an
    output row. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_or_empty("text").alias("text")
    )
    sketches = materialize(
        texts.select("id", likeness.sketch.of("text").alias("sketch")).select(
            "id", "sketch.*"
        )
    )

    exact_duplicates = sketches.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    exact_duplicates = materialize(
        exact_duplicates.filter("original < last").drop("last")
    )
    sketches = join_lookup(sketches, exact_duplicates, "digest", "left", spread_by="id")
    sketches = sketches.withColumn(
        "node", F.when(F.isnotnull("id"), F.coalesce("original", "id"))
    )

    groups = _build_candidate_groups(
        sketches.filter("id = node").select("id", F.explode("buckets").alias("bucket"))
    )
    components = connected_components(_find_verified_edges(groups, texts, likeness))
    clusters = join_lookup(
        sketches.select("id", "node"), components, "node", "left", spread_by="id"
    )
    class_id = F.coalesce("component", "node")
    return clusters.select(
        F.col("id").alias("doc_id"),
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`find_near_duplicates`.

    If the retained id has several rows, one is chosen deterministically.
    """
    clusters = find_near_duplicates(docs, likeness).filter(F.isnotnull("doc_id"))
    duplicates = clusters.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = materialize(
        duplicates.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    deduplicated = join_lookup(rows, duplicates.select("doc_id"), "doc_id", "anti")
    if not (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        chosen = (
            join_lookup(rows, repeated_ids, "doc_id", "semi")
            .groupBy("doc_id")
            .agg(F.min_by("row", F.to_json("row")))
        )
        deduplicated = deduplicated.union(chosen)
    return deduplicated.select("row.*")


def _build_candidate_groups(entries: DataFrame) -> DataFrame:
    """Given ``id`` and ``bucket`` rows, materialize the ``hubs`` of each document that shares a bucket."""
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    shared = join_lookup(
        entries, materialize(bucket_sizes.filter("size > 1")), "bucket", spread_by="id"
    )
    # Centrality favours the source text of a duplicate cluster, which appears in all of the cluster's large buckets.
    candidates = shared.groupBy("id").agg(
        F.collect_set("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )
    entries = materialize(candidates).select(
        "id", "centrality", F.explode("buckets").alias("bucket")
    )
    # Rank by centrality, then smallest id, in a single decimal. Unlike a struct, it avoids a sort-based aggregation.
    priority = F.col("centrality").cast("decimal(17, 0)") * F.lit(str(2**64)).cast(
        "decimal(20, 0)"
    ) - F.col("id")
    hubs = materialize(
        entries.groupBy("bucket").agg(F.max_by("id", priority).alias("hub"))
    )
    hub_assignments = join_lookup(entries, hubs, "bucket", spread_by="id")
    return materialize(
        hub_assignments.groupBy("id").agg(F.collect_set("hub").alias("hubs"))
    )


def _find_verified_edges(
    groups: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all near-duplicates within each candidate group."""
    hash_udf = make_text_udf(lambda batch: pack(*hash_words(batch)), "binary")
    documents = materialize(
        join_lookup(texts, groups, "id").select(
            "id", "hubs", hash_udf("text").alias("words")
        )
    )
    length = F.octet_length("words") / 4 - likeness.sketch.shingle_words + 1
    members = documents.filter(length > 0).select(
        "id", "words", length.alias("length"), F.explode("hubs").alias("hub")
    )

    size_aggs = _n_blocks(F.lit(True), likeness).alias("n_blocks"), F.min(
        "length"
    ).alias("shortest")
    large_groups = materialize(
        members.groupBy("hub").agg(*size_aggs).filter("n_blocks > 1")
    )
    edges = materialize(
        _connect_within_blocks(
            join_lookup(members, large_groups, "hub", "left", spread_by="id"), likeness
        )
    )
    if not large_groups.isEmpty():
        matched = edges.filter(F.col("root") == F.col("hub")).select(
            "hub", "id", F.lit(True).alias("reached")
        )
        members = join_lookup(members, large_groups, "hub", spread_by="id").join(
            matched.distinct(), ["hub", "id"], "left"
        )
        is_unmatched = F.isnull("reached") & (F.col("id") != F.col("hub"))
        members = materialize(
            members.withColumn("is_stray", is_unmatched).drop("reached")
        )
        edges = edges.unionByName(
            _connect_unmatched(_without_loners(members, likeness), likeness)
        )
    return edges.select(F.col("id").alias("a"), F.col("root").alias("b"))


def _n_blocks(condition: Column, likeness: SimilarityConfig) -> Column:
    """Return the number of blocks needed for the group members that satisfy ``condition``."""
    return F.ceil(
        F.sum(F.when(condition, F.col("length") + _DOCUMENT_OVERHEAD))
        / likeness.block_load
    )


def _connect_within_blocks(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Link near-duplicates within each block of each group. The hub is replicated to every block."""
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    hub_blocks = F.when(F.col("id") == F.col("hub"), F.sequence(F.lit(0), n_blocks - 1))
    tile = F.explode(hub_blocks.otherwise(F.array(assign_block("id", n_blocks))))
    tile_members = members.withColumns({"class": F.col("id"), "is_probe": F.lit(True)})
    return _connect_tiles(tile_members.withColumn("tile", tile), likeness)


def _connect_unmatched(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Link near-duplicates between each block of a group's unmatched members and every block of the full group."""
    row_blocks = _n_blocks(F.col("is_stray"), likeness)
    column_blocks = _n_blocks(F.lit(True), likeness)
    grids = members.groupBy("hub").agg(
        row_blocks.alias("n_rows"), column_blocks.alias("n_columns")
    )
    members = join_lookup(
        members, materialize(grids.filter("n_rows > 0")), "hub", spread_by="id"
    )
    members = members.withColumn(
        "class", F.when(F.col("is_stray"), F.col("id")).otherwise(F.col("hub"))
    )

    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    probes = members.filter("is_stray").withColumns(
        {"is_probe": F.lit(True), "row": assign_block("id", n_rows)}
    )
    targets = members.withColumns(
        {"is_probe": F.lit(False), "column": assign_block("id", n_columns)}
    )
    probes = probes.withColumn("column", explode_blocks(n_columns))
    targets = targets.withColumn("row", explode_blocks(n_rows))
    tile_members = probes.unionByName(targets).withColumn(
        "tile", F.col("row") * n_columns + F.col("column")
    )
    return _connect_tiles(tile_members, likeness)


def _connect_tiles(tile_members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the ``id`` and new ``root`` of every ``class`` merged within a tile, preferring the hub as root."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        hub = tile["hub"][0].as_py()
        labels = tile["class"].to_numpy()
        probes = np.flatnonzero(tile["is_probe"].to_numpy())
        hub_first_probes = probes[np.argsort(labels[probes] != hub, kind="stable")]
        sequences = likeness.sketch.shingles_of_each(*unpack(tile["words"], np.uint32))
        roots = merge_similar_classes(
            sequences, labels, hub_first_probes, likeness.threshold
        )
        merges = dict(
            zip(labels[roots != labels].tolist(), roots[roots != labels].tolist())
        )
        columns = {
            "hub": [hub] * len(merges),
            "id": list(merges),
            "root": list(merges.values()),
        }
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    tiles = tile_members.select("hub", "tile", "class", "is_probe", "words").groupBy(
        "hub", "tile"
    )
    return tiles.applyInArrow(cluster_tile, "hub long, id long, root long")


def _without_loners(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Drop unmatched members that share too few shingles with the rest of their group, and materialize the result.

    Each block emits its distinct shingles with their sole owners, and these are shuffled into as many
    shards as there are blocks. The hub id is the sentinel owner for shingles that need not be counted.
    """

    def shard_shingles(block: pa.Table) -> pa.Table:
        hub = block["hub"][0].as_py()
        n_shards = block["n_blocks"][0].as_py()
        sequences = likeness.sketch.shingles_of_each(*unpack(block["words"], np.uint32))
        owners = np.where(block["is_stray"].to_numpy(), block["id"].to_numpy(), hub)
        labelled = np.concatenate(
            [label_occurrences(sequence) for sequence in sequences]
        )
        shingles, owners = _find_unique_owners(
            labelled, np.repeat(owners, [len(sequence) for sequence in sequences]), hub
        )
        shards, sizes = np.unique((shingles >> 32) * n_shards >> 32, return_counts=True)
        packed = {
            "shingles": pack(shingles, lengths_to_offsets(sizes)),
            "owners": pack(owners, lengths_to_offsets(sizes)),
        }
        return pa.table(
            {
                "hub": np.full(len(shards), hub),
                "shard": shards.astype(np.int64),
                **packed,
            }
        )

    def count_unique_shingles(shard: pa.Table) -> pa.Table:
        hub = shard["hub"][0].as_py()
        _, owners = _find_unique_owners(
            unpack(shard["shingles"], np.uint64)[0],
            unpack(shard["owners"], np.int64)[0],
            hub,
        )
        ids, counts = np.unique(owners[owners != hub], return_counts=True)
        return pa.table({"hub": np.full(len(ids), hub), "id": ids, "own": counts})

    blocks = members.withColumn("block", assign_block("id", F.col("n_blocks"))).groupBy(
        "hub", "block"
    )
    shards = blocks.applyInArrow(
        shard_shingles, "hub long, shard long, shingles binary, owners binary"
    )
    unique_counts = shards.groupBy("hub", "shard").applyInArrow(
        count_unique_shingles, "hub long, id long, own long"
    )
    unique_counts = unique_counts.groupBy("hub", "id").agg(F.sum("own").alias("own"))

    # Similarity upper bound: the best match has exactly the shared shingles, but is no shorter than the shortest member.
    n_shared = F.col("length") - F.zeroifnull("own")
    alignment_length = F.col("length") + F.greatest(n_shared, "shortest") - n_shared
    candidates = members.join(unique_counts, ["hub", "id"], "left").filter(
        n_shared + 2 * SIMILARITY_TOLERANCE >= likeness.threshold * alignment_length
    )
    return materialize(candidates.select("hub", "id", "length", "is_stray", "words"))


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles in ascending order and their owners, using ``sentinel`` for repeated shingles."""
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], sentinel)
