"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Sketches are computed map-side, and exact duplicates are excluded from further comparison.
2. Texts that share a band form a bucket. Buckets with the same minimum ID (the *pivot*) are merged into one
   *candidate group*, so near-duplicates are compared once rather than once per band.
3. Each candidate group is verified exactly, in blocks of bounded size. Each block emits only spanning edges.
4. In multi-block groups, texts outside the largest connected component are then compared against every block,
   unless they share too few shingles with other components to reach the similarity threshold.

This covers every candidate without materializing pairs, and scales linearly with the size of a duplicate cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ratecast.llm.components import connected_components
from ratecast.llm.frames import (
    broadcast_if_small,
    clean_text,
    map_text_batches,
    materialize,
    with_text_columns,
)
from ratecast.llm.sketches import band_keys, similarity_sketches, spanning_links
from ratecast.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    hashed_shingles,
    numbered_shingles,
    slice_batch,
    split_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have at least ``percent`` Jaccard similarity.
    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle. The band width is the largest for which a pair exactly at the threshold shares no
    band with probability at most ``miss_chance``. ``block_bytes`` and ``block_texts`` are approximate limits on the
    bytes and number of texts per block; neither affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 256
    miss_chance: float = 1e-5
    block_bytes: int = 2 * 1024 * 1024
    block_texts: int = 512

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.sketch_size, self.block_texts) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and sizes must be positive"
            )

    @property
    def band_width(self) -> int:
        def miss_rate(width: int) -> float:
            return (1 - (self.percent / 100) ** width) ** (self.sketch_size // width)

        return max(
            (
                width
                for width in range(1, self.sketch_size + 1)
                if miss_rate(width) <= self.miss_chance
            ),
            default=1,
        )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def group_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum ID) and ``kept`` for each input
    row. Other input columns are dropped.

    Null texts and texts without words never match. Rows with the same ID are treated as one document, which matches
    anything that any of its texts matches. Rows with a null ID are not compared: they have no component and are kept.
    """
    texts = documents.select(col(doc_id).alias("id"), clean_text(text).alias("text"))
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    eligible = sketches.where(col("id").isNotNull() & (col("n_shingles") > 0))
    exact_dups = eligible.join(
        _get_min_id_per_key(eligible, "digest", "parent"), "digest"
    ).where(col("id") != col("parent"))
    exact_dups = materialize(exact_dups.select("id", "parent", "digest"), "copies")
    members = _build_candidate_groups(
        eligible.join(broadcast_if_small(exact_dups), ["id", "digest"], "left_anti"),
        config,
    )

    candidate_ids = broadcast_if_small(members.select("id"))
    candidates = materialize(
        texts.join(candidate_ids, "id", "left_semi").distinct(), "candidates"
    )
    large_groups = (
        members.groupBy("pivot")
        .agg(_block_count(col("load")).alias("blocks"))
        .where(col("blocks") > 1)
    )
    large_groups = materialize(large_groups, "crowds")
    edges = _compare_tiles(_assign_blocks(members, large_groups), candidates, config)
    components = connected_components(edges.unionByName(exact_dups.drop("digest")))
    if not large_groups.isEmpty():
        components = _merge_across_blocks(
            members.join(large_groups, "pivot", "left_semi"),
            components,
            candidates,
            config,
        )

    return sketches.join(components, "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        coalesce("parent", "id").alias("component_id"),
        col("parent").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping one row per near-duplicate group with all of its columns.

    The row with the minimum ID is kept, with ties broken by the lexicographically smallest text. Rows without words
    or with a null ID form their own groups.
    """
    groups = group_near_duplicates(documents, config, doc_id=doc_id, text=text).where(
        col("doc_id").isNotNull()
    )
    duplicates = (
        groups.groupBy("doc_id", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    duplicates = materialize(duplicates, "duplicates")
    deduped = documents.join(
        broadcast_if_small(duplicates.select(col("doc_id").alias(doc_id))),
        doc_id,
        "left_anti",
    )
    repeated_ids = duplicates.where("kept").select(col("doc_id").alias(doc_id))
    if not repeated_ids.isEmpty():
        repeated = documents.join(broadcast_if_small(repeated_ids), doc_id, "left_semi")
        first = repeated.groupBy(col(doc_id).alias("id")).agg(
            min_by(struct("*"), clean_text(text)).alias("row")
        )
        deduped = deduped.unionByName(first.select("row.*"))
    return deduped.select(*(f"`{name}`" for name in documents.columns))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_width = config.band_width

    def sketch_batch(batch: pa.Array) -> dict:
        shingles, offsets = hashed_shingles(
            split_words(batch, WHITESPACE_SPLIT_TABLE), config.shingle_words
        )
        keys = band_keys(
            similarity_sketches(shingles, offsets, config.sketch_size), band_width
        )
        return {
            "n_shingles": np.diff(offsets),
            "n_bytes": pc.binary_length(batch).cast(pa.int64()),
            "digest": [hashlib.sha256(value.as_buffer()).digest() for value in batch],
            "bands": pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * keys.shape[1], keys.reshape(-1)
            ),
        }

    schema = "n_shingles bigint, n_bytes bigint, digest binary, bands array<bigint>"
    return with_text_columns(texts, "text", schema, lambda: sketch_batch).drop("text")


def _get_min_id_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Return the minimum ID, as column ``name``, for each key that has more than one distinct ID."""
    id_ranges = df.groupBy(key).agg(
        F.min("id").alias(name), F.max("id").alias("largest")
    )
    return materialize(
        id_ranges.where(col(name) != col("largest")).drop("largest"), f"shared-{key}s"
    )


def _build_candidate_groups(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(pivot, id, load)`` for each text that shares a band; ``load`` is the fraction of a block it uses."""
    banded = sketches.select("id", "n_bytes", explode("bands").alias("band"))
    load = least(
        greatest(col("n_bytes") / config.block_bytes, lit(1 / config.block_texts)),
        lit(0.5),
    )
    members = banded.join(
        broadcast_if_small(_get_min_id_per_key(banded, "band", "pivot")), "band"
    )
    return materialize(
        members.groupBy("pivot", "id").agg(F.max(load).alias("load")), "neighbourhoods"
    )


def _block_count(load: Column) -> Column:
    return ceil(F.sum(load))


def _block_no(n_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "id"), n_blocks)


def _assign_blocks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into blocks.

    The pivot is replicated to every block so that its near-duplicates end up in the same component.
    """
    n_blocks = coalesce("blocks", lit(1))
    all_blocks = sequence(lit(0), n_blocks - 1)
    tiles = when(col("id") == col("pivot"), all_blocks).otherwise(
        array(_block_no(n_blocks))
    )
    joined = members.join(large_groups, "pivot", "left")
    return joined.select(
        "pivot", explode(tiles).alias("tile"), "id", col("id").alias("label")
    )


def _merge_across_blocks(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Merge components that are connected only by texts in different blocks of a candidate group."""
    labeled = (
        members.join(components, "id", "left")
        .withColumn("label", coalesce("parent", "id"))
        .drop("parent")
    )
    labeled = materialize(labeled, "crowd-members")
    grids = _plan_tile_grids(labeled)
    if grids.isEmpty():
        return components
    texts = materialize(
        texts.join(broadcast_if_small(labeled.select("id")), "id", "left_semi"),
        "crowd-texts",
    )
    unmatchable_ids = _find_unmatchable_ids(labeled.join(grids, "pivot"), texts, config)
    matchable = materialize(
        labeled.join(unmatchable_ids, "id", "left_anti"), "hopeful-members"
    )
    grids = _plan_tile_grids(matchable)
    if grids.isEmpty():
        return components

    # Replicate each text across one column of its group's grid. Texts outside the largest component are also
    # replicated across one row.
    height, width = col("height"), col("width")
    col_tiles = transform(
        sequence(lit(0), height - 1), lambda row_idx: row_idx * width + _block_no(width)
    )
    row_tiles = sequence(
        _block_no(height) * width, _block_no(height) * width + width - 1
    )
    tiles = when(col("label") == col("largest"), col_tiles).otherwise(
        array_union(col_tiles, row_tiles)
    )
    assignments = matchable.join(grids, "pivot").select(
        "pivot", explode(tiles).alias("tile"), "id", "label"
    )
    merges = connected_components(_compare_tiles(assignments, texts, config))
    remapped = components.join(merges.toDF("parent", "root"), "parent", "left")
    return remapped.select(
        "id", coalesce("root", "parent").alias("parent")
    ).unionByName(merges)


def _plan_tile_grids(members: DataFrame) -> DataFrame:
    """Compute the tile grid dimensions for each candidate group with multiple components.

    ``largest`` is the label of the largest component, ``height`` is the number of blocks needed for the other
    components, and ``width`` is the number needed for the whole group.
    """
    component_loads = members.groupBy("pivot", "label").agg(F.sum("load").alias("load"))
    grids = component_loads.groupBy("pivot").agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("height"),
        _block_count(col("load")).alias("width"),
    )
    return materialize(grids.where(col("height") > 0), "grids")


def _find_unmatchable_ids(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return IDs outside a group's largest component that share too few shingles with other components to match."""

    def compute_shingles(batch: pa.Array) -> dict:
        hashes, offsets = hashed_shingles(
            split_words(batch, WHITESPACE_SPLIT_TABLE), config.shingle_words
        )
        return {"shingles": pa.ListArray.from_arrays(offsets, hashes.view(np.int64))}

    def compute_label_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in slice_batch(full_batch["text"])
        ):
            shingles = compute_shingles(batch["text"])["shingles"]
            pairs = pa.table(
                {
                    "shingle": shingles.values,
                    "label": batch["label"].take(pc.list_parent_indices(shingles)),
                }
            )
            yield from pairs.group_by("shingle", False).aggregate(
                [("label", "min"), ("label", "max")]
            ).to_batches()

    dtype = members.schema["label"].dataType.simpleString()
    labeled = texts.join(members.select("id", "label").distinct(), "id").select(
        "label", "text"
    )
    ranges = map_text_batches(
        labeled,
        compute_label_ranges,
        f"shingle bigint, label_min {dtype}, label_max {dtype}",
    )
    shingle_flags = ranges.groupBy("shingle").agg(
        (F.min("label_min") != F.max("label_max")).alias("is_common")
    )
    common_shingles = broadcast_if_small(
        materialize(shingle_flags.where("is_common"), "common-shingles")
    )

    outside_largest = texts.join(
        members.where(col("label") != col("largest")), "id", "left_semi"
    )
    shingle_sets = with_text_columns(
        outside_largest, "text", "shingles array<bigint>", lambda: compute_shingles
    )
    sized = shingle_sets.selectExpr(
        "id", "xxhash64(text) AS version", "bigint(size(shingles)) AS size", "shingles"
    )
    flagged = sized.withColumn("shingle", explode("shingles")).join(
        common_shingles, "shingle", "left"
    )
    overlaps = flagged.groupBy("id", "version", "size").agg(
        count("is_common").alias("common")
    )
    can_match = overlaps.groupBy("id").agg(
        bool_or(100 * col("common") >= config.percent * col("size")).alias("hope")
    )
    return can_match.where(~col("hope")).select("id")


def _compare_tiles(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Repartition texts by ``(pivot, tile)`` and emit edges between labels that match by exact Jaccard similarity."""
    schema = assignments.select(
        col("label").alias("id"), col("label").alias("parent")
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile_rows in groupby(rows, itemgetter("pivot", "tile")):
            labels, tile_texts = zip(
                *map(itemgetter("label", "text"), tile_rows), strict=True
            )
            words = split_words(
                pa.array(tile_texts, pa.large_string()), WHITESPACE_SPLIT_TABLE
            )
            shingles, offsets = numbered_shingles(words, config.shingle_words)
            index_by_label = {label: idx for idx, label in enumerate(labels)}
            label_indices = np.array([index_by_label[label] for label in labels])
            for src, dst in spanning_links(
                shingles, offsets, label_indices, config.percent
            ):
                yield {"id": labels[src], "parent": labels[dst]}

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edge_batch in batched(generate_edges(batches), 10_000):
            yield pa.RecordBatch.from_pylist(list(edge_batch), arrow_schema)

    tiles = assignments.join(texts, "id").select("pivot", "tile", "label", "text")
    return map_text_batches(
        tiles.repartition("pivot", "tile").sortWithinPartitions("pivot", "tile"),
        compare_partition,
        schema,
    )
