"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Identical texts are first deduplicated into one *node*. Pigeonhole blocking keys then assign nodes to overlapping
*blocks* so that every similar pair shares at least one block. Blocks are split into *tiles* of bounded size. A task
builds one signature tree over the shingle sets of as many tiles as that bound allows, and uses it to find and verify
links: first within each tile, then between each pair of tiles in a block that is not already a single connected
component (*class*).
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from filingscope.functions.columns import coalesce_zero
from filingscope.llm.batches import lengths_to_offsets, iter_text_blocks
from filingscope.llm.shingles import Similarity
from filingscope.llm.signature_tree import SignatureTree
from filingscope.llm.steps import wrap_with_identity, join_and_number_duplicates, stored
from filingscope.llm.text import text_digest
from filingscope.operators.components import connected_components
from filingscope.operators.sieve import bitmap_filter
from filingscope.operators.skew import CROWDED_ROWS, salted_join

TILE_SHINGLES = 1 << 20
# Every set counts as at least this many shingles, which bounds the number of sets in a tile.
_MIN_WEIGHT = 256
_SMALL_TILE_NODES = 128
_BLOCK_BYTES = 1 << 20
_BAND_KEYS_SCHEMA = "doc_id bigint, digest binary, n_shingles bigint, bands array<struct<spare int, keys array<bigint>>>"


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.empty(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(lengths_to_offsets(list(map(len, arrays))), values)


def _iter_tree_batches(
    batches: Iterator[pa.RecordBatch], most_weight: int
) -> Iterator[dict[int, tuple[int, np.ndarray]]]:
    """Yield one ``{node: (class, shingles)}`` batch per signature tree.

    Consecutive comparison groups are accumulated until their weight reaches ``most_weight``. Groups are never split.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    nodes, weight = {}, 0
    for _, group_rows in groupby(rows, itemgetter(0)):
        for _, node, class_id, shingles in group_rows:
            if node not in nodes:
                nodes[node] = class_id, np.frombuffer(shingles, np.uint64)
                weight += max(len(nodes[node][1]), _MIN_WEIGHT)
        if weight >= most_weight:
            yield nodes
            nodes, weight = {}, 0
    if nodes:
        yield nodes


def _identity() -> Column:
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), text_digest().alias("digest")
    )


class JaccardJoin:
    """Links ``doc_id, text`` rows whose full texts are similar, with no false positives or false negatives.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. Null, empty
    and whitespace-only texts never match. The similarity threshold is inclusive. Every row counts as a document, even
    if it is a duplicate or its id is null or not unique. Other columns are ignored; empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        tile_shingles: int = TILE_SHINGLES,
    ):
        self._docs = docs
        self._similarity = similarity
        self._tile_shingles = tile_shingles
        self._texts = docs.select(_identity().alias("identity"), "text")

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per distinct text: ``node, digest, copies, n_shingles``, its minimum ``doc_id`` and its band keys."""
        similarity = self._similarity

        def compute_band_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                sets = list(similarity.sets(block["text"]))
                bands_by_text = [
                    list(similarity.part_keys(shingles)) for shingles in sets
                ]
                spare_counts = pa.array(
                    [n_spare for bands in bands_by_text for n_spare, _ in bands],
                    pa.int32(),
                )
                keys = _to_list_array(
                    [keys for bands in bands_by_text for _, keys in bands]
                )
                bands = pa.StructArray.from_arrays(
                    [spare_counts, keys], ["spare", "keys"]
                )
                sizes = pa.array(map(len, sets), pa.int64())
                band_lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, bands_by_text))), bands
                )
                yield block.drop_columns("text").append_column(
                    "n_shingles", sizes
                ).append_column("bands", band_lists)

        keyed_texts = self._texts.select("identity.*", "text").mapInArrow(
            compute_band_keys, _BAND_KEYS_SCHEMA
        )
        distinct_texts = keyed_texts.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("n_shingles").alias("n_shingles"),
            first("bands").alias("bands"),
        )
        return stored(distinct_texts.withColumn("node", monotonically_increasing_id()))

    def _probes(self) -> DataFrame:
        """Return ``node, key`` for each node's shared keys, excluding its ``spare`` most frequent keys in each band.

        Similar nodes share more keys than that, so both retain their rarest shared key. This prunes boilerplate keys.
        """
        bands = self._nodes.select("node", posexplode("bands").alias("band", "keyed"))
        keys = bands.select(
            "node", "band", "keyed.spare", explode("keyed.keys").alias("key")
        )
        shared = stored(keys.groupBy("key").count().filter(col("count") > 1))
        freq_rank = row_number().over(
            Window.partitionBy("node", "band").orderBy(desc("count"), "key")
        )
        ranked = salted_join(
            stored(bitmap_filter(keys, shared, "key")), shared, ["key"]
        ).withColumn("commonness", freq_rank)
        return stored(
            ranked.filter(col("commonness") > col("spare")).select("node", "key")
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Block membership as ``block, node, weight``.

        Keys with the same minimum node id form one block, which keeps the number of blocks per node low.
        """
        probes = self._probes()
        blocks = probes.groupBy("key").agg(
            F.min("node").alias("block"), count("*").alias("holders")
        )
        members = (
            salted_join(probes, blocks.filter(col("holders") > 1), ["key"])
            .select("block", "node")
            .distinct()
        )
        weights = self._nodes.select(
            "node", greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
        )
        return stored(members.join(weights, "node"))

    @cached_property
    def _sets(self) -> DataFrame:
        """Shingle sets as ``node, shingles`` for the nodes that belong to a block."""
        similarity = self._similarity

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                sets = pa.array(
                    [shingles.tobytes() for shingles in similarity.sets(block["text"])],
                    pa.binary(),
                )
                yield pa.record_batch({"node": block["node"], "shingles": sets})

        candidates = self._nodes.join(self._members, "node", "left_semi")
        candidates = stored(
            candidates.select("node", struct("doc_id", "digest").alias("identity"))
        )
        texts = (
            bitmap_filter(self._texts, candidates, "identity")
            .join(candidates, "identity")
            .dropDuplicates(["identity"])
        )
        return stored(
            texts.select("node", "text").mapInArrow(
                compute_shingles, "node bigint, shingles binary"
            )
        )

    def _tiles(self, weight: Column) -> Column:
        return ceil(weight / self._tile_shingles)

    def _search(self, groups: DataFrame, spanning: bool) -> DataFrame:
        """Find ``node, parent`` links among the ``node, class`` rows of each comparison group (keyed by ``meeting``).

        The result may also include links between groups that are batched into the same tree.
        """
        threshold = self._similarity.threshold
        max_weight = self._tile_shingles

        def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for nodes in _iter_tree_batches(batches, max_weight):
                classes, sets = zip(*nodes.values())
                links = SignatureTree(sets, np.array(classes)).links(
                    threshold, spanning
                )
                pairs = np.array(list(nodes))[np.fromiter(links, (np.int64, 2))]
                if len(pairs):
                    yield pa.record_batch(
                        {"node": pairs.max(axis=1), "parent": pairs.min(axis=1)}
                    )

        partitioned = (
            groups.join(self._sets, "node")
            .repartition("meeting")
            .sortWithinPartitions("meeting", "node")
        )
        return stored(
            partitioned.select("meeting", "node", "class", "shingles").mapInArrow(
                find_links, "node long, parent long"
            )
        )

    def _between_tiles(self, members: DataFrame) -> DataFrame:
        """Build a comparison group for each tile pair in a block, unless both contain only its highest-weight class."""
        class_weights = members.groupBy("block", "class").agg(
            F.sum("weight").alias("weight")
        )
        # Split the highest-weight class as finely as possible without replicating more data from the other classes
        # than from that class itself.
        other_weight = F.sum("weight") - F.max("weight")
        small_tile_weight = lit(_SMALL_TILE_NODES * _MIN_WEIGHT)
        tile_counts = class_weights.groupBy("block").agg(
            max_by("class", struct("weight", "class")).alias("heaviest"),
            greatest(
                self._tiles(F.max("weight")),
                ceil(F.max("weight") / greatest(other_weight, small_tile_weight)),
            ).alias("pure"),
            self._tiles(other_weight).alias("mixed"),
        )
        n_pure = col("pure")
        n_mixed = col("mixed")
        is_pure = col("class") == col("heaviest")
        tile = when(is_pure, n_mixed + pmod(xxhash64("node"), n_pure)).otherwise(
            pmod(xxhash64("node"), n_mixed)
        )
        other_tiles = array_remove(
            sequence(lit(0), when(is_pure, n_mixed).otherwise(n_mixed + n_pure) - 1),
            tile,
        )
        joined = salted_join(
            members, stored(tile_counts.filter(n_mixed > 0)), ["block"]
        )
        pair_key = array("block", least(tile, "partner"), greatest(tile, "partner"))
        return joined.withColumn("partner", explode(other_tiles)).select(
            pair_key.alias("meeting"), "node", "class"
        )

    def _links(self, spanning: bool) -> DataFrame:
        """Return all links between nodes or, with ``spanning``, only enough to preserve the connected components.

        A block too large for one small tile is first randomly tiled twice. This connects a large cluster of
        near-duplicates at linear cost, leaving only the rest of the block to be compared across tiles.
        """
        required_tiles = greatest(
            self._tiles(F.sum("weight")), ceil(count("*") / _SMALL_TILE_NODES)
        )
        tile_counts = stored(
            self._members.groupBy("block").agg(required_tiles.alias("tiles"))
        )
        n_tiles = col("tiles")
        members = stored(salted_join(self._members, tile_counts, ["block"])).withColumn(
            "class", col("node")
        )
        tilings = members.withColumn(
            "tiling", explode(sequence(lit(0), (n_tiles > 1).cast("int")))
        )
        tile_key = array(
            "block", "tiling", pmod(xxhash64("block", "tiling", "node"), n_tiles)
        )
        links = self._search(tilings.withColumn("meeting", tile_key), spanning)
        multi_tile = members.filter(n_tiles > 1)
        if multi_tile.isEmpty():
            return links
        if spanning:
            links = connected_components(links)
            multi_tile = stored(
                multi_tile.join(links, "node", "left").withColumn(
                    "class", coalesce("parent", "node")
                )
            )
        return links.union(self._search(self._between_tiles(multi_tile), spanning))

    def _per_document(self, links: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return each row's ``identity``, its node's columns and ``first``, the minimum identity in its component."""
        labeled = nodes.drop("bands").join(connected_components(links), "node", "left")
        labeled = stored(labeled.withColumn("root", coalesce("parent", "node")))
        sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
        canonical_ids = labeled.groupBy("root").agg(
            min_by(struct("doc_id", "digest"), sort_key).alias("first")
        )
        text_components = salted_join(labeled.drop("doc_id"), canonical_ids, ["root"])
        rows = salted_join(
            stored(self._texts.select("identity", "identity.digest")),
            text_components,
            ["digest"],
        )
        return rows.withColumn(
            "first",
            when(col("n_shingles") > 0, col("first")).otherwise(col("identity")),
        )

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` per row, labeling each component with its minimum id, if any.

        Already connected pairs are not compared, so the cost of a large near-duplicate cluster is linear in its size.
        """
        rows = self._per_document(self._links(spanning=True), self._nodes)
        return rows.select(
            "identity.doc_id", "n_shingles", col("first.doc_id").alias("component_id")
        )

    def without_duplicates(self) -> DataFrame:
        """Deduplicate the documents, keeping the row with the minimum id in each component unchanged.

        Rows that are certain to be kept bypass the shuffle.
        """
        rows = self._per_document(self._links(spanning=True), self._nodes)
        is_canonical = bool_or(col("first") == col("identity")).cast("bigint")
        n_to_keep = when(F.max("n_shingles") > 0, is_canonical).otherwise(count("*"))
        keep_counts = rows.groupBy("identity").agg(
            n_to_keep.alias("staying"), count("*").alias("copies")
        )
        # Include hot keys even if all their rows are kept, since they could be bitmap filter false positives.
        dedup_keys = stored(
            keep_counts.filter(col("copies") > least("staying", lit(CROWDED_ROWS)))
        )
        wrapped = wrap_with_identity(self._docs, _identity())
        numbered = join_and_number_duplicates(
            bitmap_filter(wrapped, dedup_keys, "identity"),
            dedup_keys,
            dedup_keys,
            "left",
        )
        deduped = numbered.filter(isnull("staying") | (col("copy") < col("staying")))
        return (
            bitmap_filter(wrapped, dedup_keys, "identity", "left_anti")
            .select("row.*")
            .union(deduped.select("row.*"))
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        return stored(self._links(spanning=False).distinct())

    def pairs(self) -> DataFrame:
        """Return ``doc_id, other_id`` for every link between distinct texts, identifying each by its minimum id."""
        ids = self._nodes.select("node", "doc_id")
        doc_pairs = self._all_links.join(ids, "node").join(
            ids.toDF("parent", "other_id"), "parent"
        )
        sorted_ids = array_sort(array("doc_id", "other_id"))
        return doc_pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")
        )

    def link_counts(self) -> DataFrame:
        """Return ``components`` plus ``n_links``, the number of other rows each row links to. Requires all pairs."""
        symmetric_links = self._all_links.union(
            self._all_links.select("parent", "node")
        )
        neighbors = symmetric_links.join(
            self._nodes.select(col("node").alias("parent"), "copies"), "parent"
        )
        nodes = self._nodes.join(
            neighbors.groupBy("node").agg(F.sum("copies").alias("partners")),
            "node",
            "left",
        )
        n_links = when(
            col("n_shingles") > 0, col("copies") - 1 + coalesce_zero("partners")
        ).otherwise(0)
        return self._per_document(self._all_links, nodes).select(
            "identity.doc_id",
            "n_shingles",
            col("first.doc_id").alias("component_id"),
            n_links.alias("n_links"),
        )
