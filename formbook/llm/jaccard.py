"""Exact n-gram Jaccard self-join, computed as a blocked product of the incidence matrix with its transpose.

Rows are sorted so that similar ones are adjacent, then split into blocks of bounded size. Each tile
multiplies one block with a few others, accumulates the overlap counts and drops pairs below the minimum
overlap for their sizes. The remaining pairs are links, the edges of the similarity graph. Prefix filtering
applies the same bounds to each block's rarest columns, which prunes nearly all tiles.

To find groups (connected components), neighbouring blocks are multiplied first, and tiles within an already
connected group are skipped. Rows on the boundary of a very large group are compared with growing samples of
it until a link is found, so the cost is roughly linear in the group's size. Only listing or counting links
requires enumerating all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    concat_ranges,
    splitmix64,
    select,
    unpack,
)
from formbook.llm.components import find_component_roots, find_local_roots
from formbook.llm.frames import (
    has_duplicates,
    deduplicate_by_id,
    releasing_shuffles,
    ticket,
)
from formbook.llm.incidence import (
    COUNT_SHIFT,
    MAX_COUNT,
    IncidenceMatrix,
    Similarity,
    build_incidence,
)
from formbook.llm.prefix_sums import add_prefix_sums
from formbook.llm.sparse_product import count_overlaps
from formbook.llm.tasks import map_chunks, sanitize_text
from formbook.operators.joins import lookup_join
from formbook.session import get_shuffle_partitions
from formbook.sources.folders import short_lived_folders, create_scratch_folder
from formbook.sources.tables import stage, write_table

# Maximum rows and entries per block; entries may exceed the limit by one row. A tile holds three blocks' worth.
BLOCK_ROWS = 128
BLOCK_ENTRIES = 2**18
# Blocks initially sampled from a large group, and the sample's growth factor. The final round uses all blocks.
TRIAL_BLOCKS = 16

_PREPARED = """
    id long, size long, members long, columns binary, prefix array<long>, anchor long, bridge long, neighbour long
"""


class _TileLinks(NamedTuple):
    """The links found in one tile. ``left`` and ``right`` are indices into ``rows``."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared self-join that computes connected components, link counts or similar pairs."""

    matrix: IncidenceMatrix
    blocks: DataFrame
    similarity: Similarity
    id_column: str

    def groups(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, the minimum id in its connected component."""
        rows = _split_blocks_by_group(
            self._connect(self.blocks, _pair_neighbouring_blocks(self.blocks))
        )
        draws = TRIAL_BLOCKS
        while (sampled := _downsample_large_sides(rows, draws)) is not None:
            rows = _split_blocks_by_group(
                self._connect(
                    rows, _find_candidate_block_pairs(sampled, "side", self.similarity)
                )
            )
            draws *= TRIAL_BLOCKS
        return self._documents(
            self._connect(
                rows, _find_candidate_block_pairs(rows, "side", self.similarity)
            )
        )

    def link_counts(self) -> DataFrame:
        """Like :meth:`groups`, but add ``n_links``, the number of other documents each document is linked to."""
        tile_counts = stage(
            self._multiply(
                self.blocks,
                self._all_tiles(),
                _count_links,
                "node long, root long, links long",
            )
        )
        roots = find_component_roots(
            tile_counts.filter(F.col("root") < F.col("node")).select("node", "root")
        )
        within_class = self.matrix.members.groupBy("representative").agg(
            (F.count("*") - 1).alias("links")
        )
        between_classes = tile_counts.select(
            F.col("node").alias("representative"), "links"
        )
        totals = (
            within_class.unionByName(between_classes)
            .groupBy("representative")
            .agg(F.sum("links").alias("n_links"))
        )
        member_counts = lookup_join(
            self.matrix.members, stage(totals), ["representative"], "id"
        )
        documents = self._documents(
            roots.select(F.col("node").alias("id"), F.col("root").alias("group"))
        )
        doc_counts = member_counts.select(F.col("id").alias(self.id_column), "n_links")
        return documents.join(doc_counts, self.id_column, "left").fillna(0, "n_links")

    def pairs(self) -> DataFrame:
        """Return all linked pairs of representatives and their ``similarity``, with ``left_id`` < ``right_id``."""
        schema = "left_id long, right_id long, similarity double"
        return self._multiply(self.blocks, self._all_tiles(), _links_to_pairs, schema)

    def membership(self) -> DataFrame:
        """Return each document's ``representative``.

        Documents with the same representative are linked to each other and inherit its links.
        """
        documents = self.matrix.sizes.join(self.matrix.members, "id", "left")
        return documents.select("id", F.coalesce("representative", "id")).toDF(
            self.id_column, "representative"
        )

    def _all_tiles(self) -> DataFrame:
        self_pairs = self.blocks.select(
            F.col("block").alias("one"), F.col("block").alias("other")
        ).distinct()
        return self_pairs.unionByName(
            _find_candidate_block_pairs(self.blocks, "block", self.similarity)
        )

    def _connect(self, blocks: DataFrame, tiles: DataFrame) -> DataFrame:
        """Merge the groups linked in ``tiles`` and return ``blocks`` with ``group`` updated."""
        edges = self._multiply(blocks, tiles, _spanning_edges, "node long, root long")
        roots = find_component_roots(edges).withColumnRenamed("node", "group")
        return (
            lookup_join(blocks, roots, ["group"], "id")
            .withColumn("group", F.coalesce("root", "group"))
            .drop("root")
        )

    def _multiply(
        self,
        blocks: DataFrame,
        tiles: DataFrame,
        summarize: Callable[[_TileLinks], pa.Table],
        schema: str,
    ) -> DataFrame:
        similarity = self.similarity
        rows = blocks.select("block", "id", "group", "size", "members", "columns")
        tile_rows = rows.join(stage(_tile_plan(blocks, tiles)), "block")
        partitioned = tile_rows.repartitionById(
            get_shuffle_partitions(blocks.sparkSession), "task"
        )
        return partitioned.groupBy("task", "home").applyInArrow(
            lambda tile: summarize(_find_tile_links(tile, similarity)), schema
        )

    def _documents(self, assignments: DataFrame) -> DataFrame:
        merged = assignments.filter(F.col("group") < F.col("id")).select(
            F.col("id").alias("representative"), "group"
        )
        members = lookup_join(
            self.matrix.members, stage(merged), ["representative"], "id"
        )
        return self.matrix.sizes.join(members, "id", "left").select(
            F.col("id").alias(self.id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("group", "representative", "id").alias("component_id"),
        )


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> JaccardJoin:
    """Self-join documents on the Jaccard similarity of their distinct word shingles.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size
    is a single shingle. A null or blank text has no shingles and matches nothing. The threshold is inclusive.
    Ids must be integers. Rows with a null id are skipped, and for duplicate ids the text that sorts last is
    used. Empty input produces no rows, and other columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    with releasing_shuffles(docs.sparkSession):
        matrix = build_incidence(deduplicate_by_id(texts), similarity)
        rows = map_chunks(
            matrix.rows,
            "columns",
            lambda batch: _prepare_candidates(batch, similarity),
            _PREPARED,
        )
        return JaccardJoin(
            matrix,
            _assign_blocks(rows.withColumn("group", F.col("id"))),
            similarity,
            id_column,
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group of near-duplicates, preserving all columns.

    Rows with a null id or no words are kept. For duplicate ids, one row with the text that sorts last is kept.
    """
    folder = create_scratch_folder(docs.sparkSession, "duplicates")
    with short_lived_folders():
        groups = jaccard_join(
            docs, similarity, id_column=id_column, text_column=text_column
        ).groups()
        duplicates = write_table(
            groups.filter(F.col("component_id") != F.col(id_column)).select(id_column),
            folder,
        )
    docs_with_id = docs.filter(F.col(id_column).isNotNull())
    if has_duplicates(docs_with_id, id_column):
        rows = docs_with_id.select(
            id_column, sanitize_text(text_column), F.struct("*")
        ).toDF("id", "text", "row")
        docs_with_id = (
            rows.groupBy("id").agg(F.max_by("row", "text").alias("row")).select("row.*")
        )
    return docs.filter(F.col(id_column).isNull()).unionByName(
        docs_with_id.join(duplicates, id_column, "left_anti")
    )


def _prepare_candidates(rows: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    """Drop columns unique to one class and rows that cannot match, then add prefixes and MinHash keys.

    Two rows can only be linked if they share a column in their ``prefix``. Similar rows are likely to share
    MinHash values: ``anchor`` and ``bridge`` over their remaining columns, and ``neighbour`` over their prefix.
    """
    offsets, columns = unpack(rows["columns"], np.int64)
    member_counts = np.minimum(rows["members"].to_numpy(), MAX_COUNT - 2)[
        offsets_to_row_indices(offsets)
    ]
    offsets, columns = select(
        offsets, columns, np.flatnonzero(columns >> COUNT_SHIFT > member_counts)
    )
    slack = np.diff(offsets) - similarity.least_overlap(rows["size"].to_numpy())
    rows = (
        rows.select(["id", "size", "members"])
        .append_column("columns", pack(offsets, columns))
        .filter(slack >= 0)
    )
    starts = offsets[:-1][slack >= 0]
    ends = offsets[1:][slack >= 0]
    slack = slack[slack >= 0]

    def min_hash(
        range_starts: np.ndarray, lengths: np.ndarray, salt: int = 0
    ) -> pa.Array:
        hashes = splitmix64(columns[concat_ranges(range_starts, lengths)] ^ salt).view(
            np.int64
        )
        return pa.array(np.minimum.reduceat(hashes, lengths_to_offsets(lengths)[:-1]))

    prefix = pa.ListArray.from_arrays(
        lengths_to_offsets(slack + 1), columns[concat_ranges(starts, slack + 1)]
    )
    return (
        rows.append_column("prefix", prefix)
        .append_column("anchor", min_hash(starts + slack, ends - starts - slack))
        .append_column(
            "bridge", min_hash(starts + slack, ends - starts - slack, salt=-1)
        )
        .append_column("neighbour", min_hash(starts, slack + 1))
    )


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Split each anchor's rows into blocks, adding the ``block`` id and the previous block's id, ``before``."""
    entries = (F.octet_length("columns") / 8).cast("long")
    load = F.greatest(entries, F.lit(BLOCK_ENTRIES // BLOCK_ROWS))
    with_load = stage(rows.withColumns({"entries": entries, "load": load}))
    with_offsets = add_prefix_sums(
        with_load, ["anchor", "neighbour", "id"], {"offset": F.col("load")}
    )
    block_index = F.floor(F.col("offset") / BLOCK_ENTRIES)
    block_columns = {
        "block": F.xxhash64("anchor", block_index),
        "before": F.xxhash64("anchor", block_index - 1),
    }
    return stage(with_offsets.withColumns(block_columns))


def _pair_neighbouring_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each block with itself and its predecessor, and pair blocks across anchors that share a ``bridge``."""
    adjacent_pairs = blocks.select(
        F.col("block").alias("one"),
        F.explode(F.array("block", "before")).alias("other"),
    )
    endpoints = blocks.groupBy("bridge", "anchor").agg(F.min("block").alias("one"))
    hubs = stage(blocks.groupBy("bridge").agg(F.min("block").alias("other")))
    bridge_pairs = lookup_join(
        endpoints, hubs, ["bridge"], "anchor", like=blocks
    ).select("one", "other")
    return _deduplicate_unordered_pairs(adjacent_pairs.unionByName(bridge_pairs))


def _deduplicate_unordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.least(*pairs.columns).alias("one"), F.greatest(*pairs.columns).alias("other")
    ).distinct()


def _split_blocks_by_group(blocks: DataFrame) -> DataFrame:
    """Move each group with at least 1/8 of a block's rows into its own block.

    The blocks split out for the same group share a ``side``.
    """
    block_size, group_size = (
        F.count("*").over(Window.partitionBy(*keys))
        for keys in (["block"], ["block", "group"])
    )
    side = F.when(8 * group_size >= F.col("rows"), F.col("group")).otherwise(
        F.col("block")
    )
    with_side = (
        blocks.withColumn("rows", block_size).withColumn("side", side).drop("rows")
    )
    return stage(with_side.withColumn("block", F.xxhash64("block", "side")))


def _downsample_large_sides(blocks: DataFrame, draws: int) -> DataFrame | None:
    """Downsample sides with more than ``4 * draws`` blocks to about ``draws``. Return ``None`` if there are none."""
    block_counts = blocks.groupBy("side").agg(F.count_distinct("block").alias("blocks"))
    large_sides = block_counts.filter(F.col("blocks") > 4 * draws)
    if large_sides.isEmpty():
        return None
    with_counts = lookup_join(blocks, stage(large_sides), ["side"], "block")
    return with_counts.filter(ticket("block") * F.coalesce("blocks", F.lit(0)) < draws)


def _find_candidate_block_pairs(
    blocks: DataFrame, side_column: str, similarity: Similarity
) -> DataFrame:
    """Return the block pairs that differ in ``side_column`` and pass the prefix and positional filters.

    The overlap of two rows is bounded by each row's ``reach``: its number of columns from their rarest shared
    column onward. That bound must meet the threshold for their sizes, and therefore also for two rows of the
    smaller size. ``leads`` flags the entries that pass this check and can act as the smaller row.
    """
    size = F.col("size")
    max_overlap = F.col("entries") - F.col("place")
    prefix_entries = blocks.select(
        "block",
        F.col(side_column).alias("side"),
        "size",
        "entries",
        F.posexplode("prefix").alias("place", "column"),
    )
    bounds = stage(
        prefix_entries.groupBy("column", "side", "block").agg(
            F.max(max_overlap).alias("reach"),
            F.min(size).alias("size"),
            F.bool_or(similarity.links(max_overlap, size, size)).alias("leads"),
        )
    )
    other_bounds = bounds.drop("leads").toDF(
        "column", "other_side", "other", "other_reach", "other_size"
    )
    # Join on distinct sides first to avoid generating block pairs within the same side.
    sides = stage(other_bounds.select("column", "other_side").distinct())
    return _deduplicate_unordered_pairs(
        bounds.filter("leads")
        .join(sides, "column")
        .filter(F.col("side") != F.col("other_side"))
        .join(other_bounds, ["column", "other_side"])
        .filter(
            similarity.links(F.least("reach", "other_reach"), size, F.col("other_size"))
        )
        .select("block", "other")
    )


def _tile_plan(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign blocks to tiles, keyed by ``home`` block and ``task``. ``visits`` flags the probe blocks.

    The smaller block of a pair probes the larger (home) block, so a large block is not replicated for each
    small one. Tasks are assigned by the cumulative load of home and probe blocks, so small tiles share a
    task and full tiles do not.
    """
    aggregates = (
        F.sum("load").alias("load"),
        F.count("*").alias("rows"),
        F.min("offset").alias("offset"),
    )
    block_stats = stage(blocks.groupBy("block").agg(*aggregates))

    def alias_stats(name: str) -> DataFrame:
        return block_stats.select(
            "block", F.struct("load", "rows", "offset", "block")
        ).toDF(name, f"{name}_load")

    home = F.greatest("one_load", "other_load")
    probe = F.least("one_load", "other_load")
    oriented_pairs = (
        pairs.join(alias_stats("one"), "one")
        .join(alias_stats("other"), "other")
        .filter((F.col("one") != F.col("other")) | (home["rows"] > 1))
        .select(home["block"], home["offset"], probe["block"], probe["load"])
        .toDF("home", "offset", "block", "load")
    )
    preceding_load = F.sum("load").over(
        Window.partitionBy("home").orderBy("block")
    ) - F.col("load")
    roles = F.array(
        F.struct("block", F.lit(True).alias("visits")),
        F.struct(F.col("home").alias("block"), F.lit(False).alias("visits")),
    )
    task = (
        F.floor(F.col("offset") / BLOCK_ENTRIES)
        + F.floor(preceding_load / BLOCK_ENTRIES)
    ).cast("int")
    tiles = oriented_pairs.withColumn("task", task).select(
        "home", "task", F.inline(roles)
    )
    return tiles.groupBy("home", "task", "block").agg(
        F.bool_or("visits").alias("visits")
    )


def _find_tile_links(tile: pa.Table, similarity: Similarity) -> _TileLinks:
    is_home = tile["block"].to_numpy() == tile["home"][0].as_py()
    home_rows = np.flatnonzero(is_home)
    probe_rows = np.flatnonzero(tile["visits"].to_numpy())
    columns = tile["columns"].combine_chunks()
    sizes = tile["size"].to_numpy()
    overlaps = count_overlaps(
        unpack(columns.take(probe_rows), np.int64),
        unpack(columns.take(home_rows), np.int64),
    )
    is_unique_pair = ~is_home[probe_rows, None] | (probe_rows[:, None] < home_rows)
    probe_idx, home_idx = np.nonzero(
        is_unique_pair
        & similarity.links(overlaps, sizes[probe_rows, None], sizes[home_rows])
    )
    return _TileLinks(
        tile, probe_rows[probe_idx], home_rows[home_idx], overlaps[probe_idx, home_idx]
    )


def _spanning_edges(links: _TileLinks) -> pa.Table:
    groups, inverse = np.unique(links.rows["group"].to_numpy(), return_inverse=True)
    roots = groups[
        find_local_roots(len(groups), inverse[links.left], inverse[links.right])
    ]
    return pa.table({"node": groups[roots < groups], "root": roots[roots < groups]})


def _count_links(links: _TileLinks) -> pa.Table:
    ids, inverse = np.unique(links.rows["id"].to_numpy(), return_inverse=True)
    sources = np.concatenate([links.left, links.right])
    targets = np.concatenate([links.right, links.left])
    counts = np.bincount(
        inverse[sources], links.rows["members"].to_numpy()[targets], len(ids)
    ).astype(np.int64)
    roots = ids[find_local_roots(len(ids), inverse[links.left], inverse[links.right])]
    return pa.table({"node": ids, "root": roots, "links": counts}).filter(counts > 0)


def _links_to_pairs(links: _TileLinks) -> pa.Table:
    ids = links.rows["id"].to_numpy()
    sizes = links.rows["size"].to_numpy()
    left, right = np.sort([ids[links.left], ids[links.right]], axis=0)
    union = sizes[links.left] + sizes[links.right] - links.overlap
    return pa.table(
        {"left_id": left, "right_id": right, "similarity": links.overlap / union}
    )
