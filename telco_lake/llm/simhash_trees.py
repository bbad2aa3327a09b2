"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are merged first. Two fingerprints that differ in at most two bits agree on one
of any three parts of their bits, so each is filed under three shards, one for each part, and every
linked pair meets in a shard. A shard too large for one tree is filed again by the bits not yet
used; what is left then differs in so few bits that the number of distinct fingerprints bounds it.
Each shard builds a BK-tree, whose children are keyed by their bit distance to the parent, and a
search follows only the edges that can lead within the radius. A tree never leaves the task of its
shard: sent to all tasks instead, the trees would grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telco_lake.llm.columns import restore_row
from telco_lake.llm.components import connected_components
from telco_lake.session import cut_lineage

SEED = 42
RADIUS = 2
PARTS = RADIUS + 1   # bits are split so; one part is free of differences
TREE_SIZE = 4096     # fingerprints in a tree; larger shards are filed again


def simhash(text: bytes, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text: ASCII letters count in lower case, repeats count again."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], stops[:-1]]).tolist()
    ends = (stops - 1)[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = bits.sum(axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int.from_bytes(np.packbits(set_bits, bitorder="little").tobytes(), "little")


class BKTree:
    """Fingerprints under their bit distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (distance := (node[0] ^ value).bit_count()) or node[0] != value:
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        found, todo = [], [self.root] if self.root else []
        while todo:
            own, children = todo.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                found.append(own)
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    todo.append(children[edge])
        return found


def tree_links(values: list[int], radius: int = RADIUS) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints within the radius; as few as connect each group."""
    tree, leader = BKTree(), {}

    def find(x: int) -> int:
        while leader[x] != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    for value in values:
        if value in leader:
            continue
        leader[value] = value
        for near in tree.within(value, radius):
            if (a := find(near)) != (b := find(value)):
                leader[a] = b
                yield value, near
        tree.add(value)


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Every row as struct ``row``, with its ``fingerprint`` (long, the bits of an unsigned one).

    A null text, like one without words, has fingerprint zero.
    """
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         F.col(text).cast("string").cast("binary").alias("text"))
    schema = T.StructType([packed.schema["row"], T.StructField("fingerprint", T.LongType())])

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(x or b"", shingle) for x in batch.column("text").to_pylist()],
                             np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(found.view(np.int64))], names=["row", "fingerprint"])

    return packed.mapInArrow(hash_texts, schema)


def _file_shards(open_: DataFrame, masks: list[int]) -> tuple[DataFrame, list[int]]:
    """Each fingerprint under one shard for each part of the bits that its shard has left.

    ``masks`` holds the unused bits by shard kind; the new kinds' masks are returned.
    """
    parts, left = [], []
    for mask in masks:
        bits = [b for b in range(64) if mask >> b & 1]
        for k in range(PARTS):
            part = sum(1 << b for b in bits[k::PARTS])
            parts.append(part)
            left.append(mask & ~part)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = F.array(*[F.lit(signed(p)).cast("long") for p in parts])
    filed = open_.select("fingerprint", "shard", F.explode(F.sequence(
        F.col("kind") * PARTS, F.col("kind") * PARTS + PARTS - 1)).alias("kind"))
    return filed.select("fingerprint", "kind", F.xxhash64(
        "shard", "kind", F.col("fingerprint").bitwiseAND(F.get(table, F.col("kind")))).alias("shard")
        ), left


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within RADIUS bits."""
    open_ = distinct.select("fingerprint", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("shard"))
    masks, links = [(1 << 64) - 1], None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, values = None, []

        def flush() -> list[tuple[int, int]]:
            return list(tree_links(values)) if len(values) > 1 else []

        for batch in batches:
            found = []
            keys = batch.column("shard").to_pylist()
            prints = batch.column("fingerprint").to_numpy().view(np.uint64).tolist()
            for key, value in zip(keys, prints):
                if key != shard:
                    found += flush()
                    shard, values = key, []
                values.append(value)
            yield _link_batch(found)
        yield _link_batch(flush())

    while True:
        filed, masks = _file_shards(open_, masks)
        sizes = filed.groupBy("shard").count().where("count > 1")
        shared = cut_lineage(filed.join(sizes, "shard"))
        trees = shared.where(F.col("count") <= TREE_SIZE).select("shard", "fingerprint")
        own = cut_lineage(trees.repartition("shard").sortWithinPartitions("shard").mapInArrow(
            search, "a long, b long"))
        links = own if links is None else links.unionByName(own)
        open_ = shared.where(F.col("count") > TREE_SIZE).select("fingerprint", "kind", "shard")
        if open_.isEmpty():
            return links


def _link_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the least doc_id reachable over links.

    Documents link when their fingerprints differ in at most RADIUS bits; documents without words
    share fingerprint zero and link like any other. Each repeated row comes back. An empty table
    gives an empty result.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = cut_lineage(fingerprints(own, "text", shingle).select("row.doc_id", "fingerprint"))
    groups = _components(prints)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _components(prints: DataFrame) -> DataFrame:
    """fingerprint, component and component_id of (doc_id, fingerprint) rows.

    ``component`` (a fingerprint) names the group also where ids are null or used again.
    """
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    parts = connected_components(near_links(distinct.select("fingerprint")))
    joined = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
                           ).withColumn("component", F.coalesce("component", "fingerprint"))
    joined = cut_lineage(joined)
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    return joined.join(least, "component").select("fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 3) -> DataFrame:
    """One document of each group: that of the least doc_id, in the columns of ``docs``.

    Null ids come last. Ids need not be unique: a document is known by its id and text together.
    """
    content = F.xxhash64(F.col(text).cast("string"))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), content.alias("text_hash"))
    prints = cut_lineage(fingerprints(own, "text", shingle).select(
        "row.doc_id", "row.text_hash", "fingerprint"))
    first = prints.join(_components(prints).select("fingerprint", "component"), "fingerprint").groupBy(
        "component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
                         ).select("first.doc_id", "first.text_hash")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       F.col(doc_id).alias("doc_id"), content.alias("text_hash"))
    kept = rows.join(first, rows["doc_id"].eqNullSafe(first["doc_id"])
                     & (rows["text_hash"] == first["text_hash"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select(*restore_row(F.col("row"), docs.schema))
