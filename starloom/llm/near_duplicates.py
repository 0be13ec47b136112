"""Near-duplicate document detection using MinHash LSH.

Candidate pairs are never materialized as rows. Documents with identical shingle sets are deduplicated first. The
most central member of each shared bucket becomes its leader, and buckets with the same leader form a candidate
group, so a document is shuffled once per leader rather than once per band. Every candidate pair occurs in some
group, where a task compares it unless it is already connected, and emits one edge per member.

Oversized groups are split into chunks, with the leader replicated to each. Members connected to the leader are
connected to each other through it. The rest are replicated only to chunks where a member shares one of their
probes: prefix-filter shingles, preferably not the leader's, chosen so that matching sets always share one. This
avoids all-pairs comparison, both for large near-duplicate clusters and for passages shared by many otherwise
different documents, without losing any edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import mix64, row_sums, to_list_array
from starloom.llm.frames import (
    ROW_KEY_TYPE,
    IntermediateTables,
    restore_passthrough_columns,
    select_id_and_text,
    row_key,
    alias_passthrough_columns,
)
from starloom.llm.minhash import MinHash, build_bitsets
from starloom.llm.words import slice_batches
from starloom.operators.graph import connected_components
from starloom.storage import MaterializedTable

# Chunk capacity: this many shingles, this many members, or a weighted combination of the two.
_CHUNK_SHINGLES = 600_000
_CHUNK_MEMBERS = 256
_MAX_PROBES = 64
_CHUNK_KEY = ["leader", "chunk"]
_MEMBER_KEY = (*_CHUNK_KEY, "node")
_EDGE_SCHEMA = "leader long, chunk long, node long, load long, source long, target long, reached boolean, probes array<long>"


def _compute_sketches(rows: DataFrame, minhash: MinHash) -> DataFrame:
    """Replace each text with its shingle count, a 128-bit fingerprint of its shingle set, and its LSH buckets."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            buckets = minhash.buckets(minhash.signatures(shingles, offsets))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": np.diff(offsets),
                    "high": row_sums(shingles, offsets).view(np.int64),
                    "low": row_sums(mix64(shingles), offsets).view(np.int64),
                    "buckets": to_list_array(
                        buckets.ravel().view(np.int64),
                        np.arange(len(offsets)) * minhash.bands,
                    ),
                }
            )

    schema = (
        f"key {ROW_KEY_TYPE}, n_shingles long, high long, low long, buckets array<long>"
    )
    return rows.mapInArrow(sketch_batches, schema)


def _build_candidate_groups(
    unique_sketches: DataFrame, steps: IntermediateTables
) -> DataFrame:
    """Return ``leader, node, load, bands`` for every group member, including the leader.

    ``bands`` is a bitmask of the bands in which the member has that leader. Centrality is the total size of a
    member's shared buckets, which favours the original text that the others were derived from.
    """
    load = F.col("n_shingles") + _CHUNK_SHINGLES // _CHUNK_MEMBERS
    banded = unique_sketches.select(
        F.xxhash64("key").alias("node"), load.alias("load"), F.posexplode("buckets")
    )
    banded = banded.toDF("node", "load", "band", "bucket")
    shared_buckets = steps.table(banded.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    entries = steps.table(
        banded.join(shared_buckets, "bucket").withColumn("centrality", centrality)
    )
    leaders = steps.table(
        entries.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node"))["node"].alias("leader")
        )
    )
    members = entries.join(leaders, "bucket").groupBy("leader", "node", "load")
    return steps.table(
        members.agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("bands"))
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components joined by the given edges and return the smallest row index in each row's component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _connect_candidates(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Connect matching candidates within a chunk, comparing the leader first.

    If the tile has replicas from other chunks (``visiting``), compare only those against the chunk's members.
    """
    tile = tile.sort_by(
        [("visiting", "descending"), ("leading", "descending"), ("node", "ascending")]
    )
    shingles, offsets = minhash.shingle_sets(tile["text"])
    signatures = np.ascontiguousarray(minhash.signatures(shingles, offsets))
    bitsets = None
    bands = tile["bands"].to_numpy()
    n_replicas = int(tile["visiting"].to_numpy().sum())
    row_idx = np.arange(len(tile))
    roots = np.arange(len(tile))
    start = 0
    while len(
        query_idx := row_idx[: n_replicas or -1][
            start : start + min(start + 1, _MAX_PROBES), None
        ]
    ):
        is_candidate = (
            (bands[query_idx] & bands != 0)
            & (row_idx > query_idx)
            & (row_idx >= n_replicas)
        )
        left, right = np.nonzero(is_candidate & (roots[query_idx] != roots))
        left, right = minhash.survivors(signatures, start + left, right)
        if len(left):
            bitsets = build_bitsets(shingles, offsets) if bitsets is None else bitsets
            is_match = minhash.confirmed(bitsets, np.diff(offsets), left, right)
            roots = _union_components(roots, left[is_match], right[is_match])
        start += len(query_idx)
    edge_columns = {
        "source": tile["doc_id"],
        "target": tile["doc_id"].take(roots),
        "reached": roots == 0,
    }
    has_other_chunks = not n_replicas and tile["chunks"][0].as_py() > 1
    probes, probe_offsets = (
        minhash.probes(shingles, offsets)
        if has_other_chunks
        else (shingles[:0], np.zeros_like(offsets))
    )
    member_columns = {name: tile[name] for name in (*_MEMBER_KEY, "load")}
    return pa.table(
        member_columns
        | edge_columns
        | {"probes": to_list_array(probes.view(np.int64), probe_offsets)}
    )


def _find_edges_in_tiles(tiles: DataFrame, minhash: MinHash, *keys: str) -> DataFrame:
    # Repartition explicitly, or Spark would reuse a join's partitioning by leader and send a whole group to one task.
    grouped = (
        tiles.withColumn("leading", F.col("node") == F.col("leader"))
        .repartition(*keys)
        .groupBy(*keys)
    )
    return grouped.applyInArrow(
        lambda tile: _connect_candidates(minhash, tile), _EDGE_SCHEMA
    )


def _required_chunk_count() -> Column:
    return F.least(F.ceil(F.sum("load") / _CHUNK_SHINGLES), F.count("*"))


def _assigned_chunk(count: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(count)), F.col(count))


def _all_chunks(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _plan_cross_chunk_probes(
    edges: DataFrame, steps: IntermediateTables
) -> MaterializedTable:
    """Return ``leader, node, load, chunk`` for other chunks where a member not connected to its leader may match."""
    probes = edges.filter("node != leader").withColumn("shingle", F.explode("probes"))
    probes = probes.select(
        *_MEMBER_KEY, "load", "reached", F.xxhash64("leader", "shingle").alias("probe")
    )
    n_salts = F.ceil(F.count_if(~F.col("reached")) / _CHUNK_MEMBERS)
    spans_chunks = F.min("chunk") != F.max("chunk")
    salt_counts = steps.table(
        probes.groupBy("probe")
        .agg(F.when(spans_chunks, n_salts).alias("salts"))
        .filter("salts > 0")
    )
    shared = steps.table(probes.join(salt_counts, "probe"))
    queries = (
        shared.filter("NOT reached")
        .withColumn("salt", _assigned_chunk("salts"))
        .withColumnRenamed("chunk", "home")
    )
    probe_index = (
        shared.select("probe", "chunk", "salts")
        .distinct()
        .withColumn("salt", F.explode(_all_chunks("salts")))
    )
    matches = queries.join(probe_index, ["probe", "salt"]).filter("chunk != home")
    return steps.save(matches.select("leader", "node", "load", "chunk").distinct())


def _links_across(
    crowd: DataFrame, visits: DataFrame, minhash: MinHash, steps: IntermediateTables
) -> DataFrame:
    """Find cross-chunk edges by comparing each chunk with the members that probe it, in chunk-sized batches."""
    batch_counts = steps.table(
        visits.groupBy(_CHUNK_KEY).agg(_required_chunk_count().alias("parties"))
    )
    assignments = visits.join(batch_counts, _CHUNK_KEY).select(
        *_MEMBER_KEY, _assigned_chunk("parties").alias("party")
    )
    replicas = (
        crowd.drop("chunk")
        .join(assignments, ["leader", "node"])
        .withColumn("visiting", F.lit(True))
    )
    members = (
        crowd.join(batch_counts, _CHUNK_KEY)
        .withColumn("party", F.explode(_all_chunks("parties")))
        .drop("parties")
    )
    return steps.table(
        _find_edges_in_tiles(
            replicas.unionByName(members), minhash, *_CHUNK_KEY, "party"
        )
    )


def _find_similarity_edges(
    rows: DataFrame,
    unique_sketches: DataFrame,
    minhash: MinHash,
    steps: IntermediateTables,
) -> DataFrame:
    """Return enough verified ``source, target`` edges between distinct shingle sets to connect all similar sets."""
    members = _build_candidate_groups(unique_sketches, steps)
    oversized = steps.save(
        members.groupBy("leader")
        .agg(_required_chunk_count().alias("chunks"))
        .filter("chunks > 1")
    )
    chunks = F.when(F.col("node") == F.col("leader"), _all_chunks("chunks")).otherwise(
        F.array(_assigned_chunk("chunks"))
    )
    assignments = (
        members.join(oversized.rows, "leader", "left")
        .fillna({"chunks": 1})
        .withColumn("chunk", F.explode(chunks))
    )
    texts = rows.select(F.xxhash64("key").alias("node"), "key.doc_id", "text")
    with_texts = steps.table(assignments.join(texts, "node"))
    chunk_members = steps.table(
        with_texts.distinct().withColumn("visiting", F.lit(False))
    )
    edges = steps.table(_find_edges_in_tiles(chunk_members, minhash, *_CHUNK_KEY))
    if oversized.size and (probe_plan := _plan_cross_chunk_probes(edges, steps)).size:
        edges = edges.union(
            _links_across(
                chunk_members.filter("chunks > 1"), probe_plan.rows, minhash, steps
            )
        )
    return edges.select("source", "target")


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``key, n_shingles, component_id, kept`` for every row."""
    rows = select_id_and_text(docs).select(row_key().alias("key"), "text")
    with IntermediateTables(docs.sparkSession) as steps:
        sketches = steps.table(_compute_sketches(rows, minhash))
        eligible = sketches.filter("n_shingles > 0 AND key.doc_id IS NOT NULL")
        by_fingerprint = eligible.groupBy("high", "low", "n_shingles")
        unique_sketches = steps.table(
            by_fingerprint.agg(
                F.min("key").alias("key"), F.first("buckets").alias("buckets")
            )
        )
        exact_matches = eligible.select(
            "high", "low", F.col("key.doc_id").alias("source")
        ).join(unique_sketches, ["high", "low"])
        edges = _find_similarity_edges(rows, unique_sketches, minhash, steps).union(
            exact_matches.select("source", "key.doc_id")
        )

        labels = steps.table(connected_components(edges, steps))
        min_ids = steps.table(
            labels.groupBy("component").agg(F.min("node").alias("least"))
        )
        labelled = sketches.withColumn("node", F.col("key.doc_id")).join(
            labels.join(min_ids, "component"), "node", "left"
        )
        component = F.coalesce("least", "node")
        is_kept = component.eqNullSafe(F.col("node"))
        return steps.result(
            labelled.select(
                "key",
                "n_shingles",
                component.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def find_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Group near duplicates into connected components and return ``doc_id, n_shingles, component_id, kept``.

    The smallest id in a component is its ``component_id``, and that document is kept. Words are split on ASCII
    whitespace, with ASCII letters lowercased. A text shorter than one shingle is treated as a single shingle.
    The similarity threshold is inclusive.

    Returns one row per input row. Text that is null or has no words has no shingles and no edges. Rows with the same
    id count as one document with the union of their edges. Rows with a null id have no edges and no component, and
    are kept. Texts are never truncated. Other columns are ignored. Empty input returns no rows.
    """
    return _assign_components(docs, minhash or MinHash()).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicated by id and text but otherwise unchanged."""
    duplicates = _assign_components(docs, minhash or MinHash()).filter("NOT kept")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("doc_id"))
    unique_docs = (
        alias_passthrough_columns(docs)
        .withColumn("key", row_key())
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return restore_passthrough_columns(
        unique_docs.join(duplicates.select("key").distinct(), "key", "left_anti"), docs
    )
