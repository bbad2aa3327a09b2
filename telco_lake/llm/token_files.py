"""Token ids of a corpus in compressed files that can be searched without unpacking.

Documents are tokenized in the order of their ids and written in shards. The ids of a shard form a
wavelet matrix: one plane of bits for each bit of an id, from the highest, where every plane keeps
the order of the one before but with the zeros moved to the front. With a count of set bits for each
block of 512 this gives the id at any place, the number of times an id occurs in any range and the place
of each occurrence, all from the packed planes. Planes are compressed one by one.

A shard is one row of a Parquet file, so Spark's own committed writer and readers carry it to any
store; ``Shard`` works on its bytes anywhere.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telco_lake.llm.byte_bpe import spans
from telco_lake.llm.word_merges import WordMerger, are_plain
from telco_lake.session import scratch_path

SHARD_TOKENS = 500_000   # a shard ends with the document that reaches so many ids
BYTES_AT_ONCE = 8_000_000   # text encoded together (one document at least)
HEADER = struct.Struct("<4sIQ")   # mark, number of planes, number of ids
BLOCK = 512              # bits for each stored count
SELECTED_AT_ONCE = 4_096
MARK = b"WVM2"


class Plane:
    """Bits in 64-bit words, with the number of set bits before each block of eight words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self.words, self.counts = words, counts

    @classmethod
    def pack(cls, bits: np.ndarray) -> Plane:
        padded = np.zeros(-(-(len(bits) + 1) // BLOCK) * BLOCK, np.uint8)
        padded[:len(bits)] = bits
        words = np.packbits(padded, bitorder="little").view("<u8")
        blocks = np.bitwise_count(words).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.uint32)
        return cls(words, np.concatenate([[0], np.cumsum(blocks, dtype=np.uint32)]).astype(np.uint32))

    def bits(self, n: int) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=n, bitorder="little")

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """The number of set bits before each place."""
        block, total = at // BLOCK, self.counts[at // BLOCK].astype(np.int64)
        for k in range(BLOCK // 64):
            left = np.clip(at - block * BLOCK - 64 * k, 0, 64).astype(np.uint64)
            low = np.where(left == 64, ~np.uint64(0), (np.uint64(1) << (left & np.uint64(63))) - np.uint64(1))
            total += np.bitwise_count(self.words[block * (BLOCK // 64) + k] & low)
        return total

    def select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """The place of the ``k``-th (from 0) set or clear bit."""
        before = self.counts if bit else np.arange(len(self.counts)) * BLOCK - self.counts.astype(np.int64)
        found = np.zeros(len(k), np.int64)
        for i in range(0, len(k), SELECTED_AT_ONCE):
            some = k[i:i + SELECTED_AT_ONCE]
            block = np.searchsorted(before, some, side="right") - 1
            words = self.words.reshape(-1, BLOCK // 64)[block]
            bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little") == bit
            inside = np.cumsum(bits, axis=1) > (some - before[block])[:, None]
            found[i:i + len(some)] = block * BLOCK + inside.argmax(axis=1)
        return found


class Shard:
    """A sequence of ids as a wavelet matrix. Only ``ids`` unpacks whole planes."""

    def __init__(self, planes: list[Plane], n: int):
        self.planes, self.n = planes, n
        self.zeros = [n - int(p.counts[-1]) for p in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> Shard:
        planes, order = [], ids.astype(np.uint32)
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            plane = (order & np.uint32(1 << bit)) != 0
            planes.append(Plane.pack(plane))
            order = order.take(np.concatenate([np.flatnonzero(~plane), np.flatnonzero(plane)]))
        return cls(planes, len(ids))

    def to_bytes(self) -> bytes:
        pack = zstandard.ZstdCompressor(level=1)
        parts = [pack.compress(x.astype(x.dtype.newbyteorder("<")).tobytes()) for p in self.planes for x in (p.words, p.counts)]
        sizes = struct.pack(f"<{len(parts)}Q", *map(len, parts))
        return HEADER.pack(MARK, len(self.planes), self.n) + sizes + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        mark, levels, n = HEADER.unpack_from(data)
        if mark != MARK:
            raise ValueError("not a token shard")
        at, unpack, parts = HEADER.size + 16 * levels, zstandard.ZstdDecompressor(), []
        for size in struct.unpack_from(f"<{2 * levels}Q", data, HEADER.size):
            parts.append(unpack.decompress(data[at:at + size]))
            at += size
        return cls([Plane(np.frombuffer(w, "<u8"), np.frombuffer(c, "<u4")) for w, c in zip(parts[::2], parts[1::2])], n)

    def ids(self) -> np.ndarray:
        """All ids in order, put back plane by plane from the lowest."""
        ids = np.zeros(self.n, np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits, above = plane.bits(self.n).astype(bool), np.empty(self.n, np.uint32)
            above[np.flatnonzero(~bits)] = ids[:zeros]
            above[np.flatnonzero(bits)] = ids[zeros:] | np.uint32(1 << level)
            ids = above
        return ids

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        ids, at = np.zeros(len(places), np.uint32), np.asarray(places, np.int64)
        for plane, zeros in zip(self.planes, self.zeros):
            bit, ones = plane.get(at), plane.rank(at)
            ids = ids << np.uint32(1) | bit.astype(np.uint32)
            at = np.where(bit == 1, zeros + ones, at - ones)
        return ids

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` among ``[start, stop)`` stand below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        ends = np.array([start, stop], np.int64)
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros)):
            ones = plane.rank(ends)
            ends = zeros + ones if token >> len(self.planes) - 1 - level & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs in a range."""
        low, high = self._range(token, start, self.n if stop is None else stop)
        return high - low

    def find(self, token: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The places in a range where an id occurs, ascending."""
        at = np.arange(*self._range(token, start, self.n if stop is None else stop))
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bit = token >> level & 1   # go up again: the k-th set or clear bit of the plane
            at = plane.select(at - zeros if bit else at, bit)
        return at


class WordTokenizer:
    """A tokenizer whose words do not depend on their neighbours, so each different run between blanks
    is encoded once for all texts given together.

    The string of a special token becomes that token's id.
    """

    def __init__(self, definition: str):
        self.merger = WordMerger(definition)

    def _encode_runs(self, runs: pa.StringArray) -> pa.ListArray:
        """The ids of each run."""
        plain = are_plain(runs)
        chosen = runs.filter(plain)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(chosen)], chosen), "\n")[0].as_py()
        ids, stops = self.merger.merge_runs(joined.split("\n") if len(chosen) else [])
        found = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]), pa.int32()), pa.array(ids))
        if len(found) == len(runs):
            return found
        others = self.merger.encode(runs.filter(pc.invert(plain)).to_pylist())
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")   # plain runs first
        return pa.concat_arrays([found, pa.array(others, found.type)]).take(pa.array(np.argsort(order)))

    def encode(self, texts: list[str] | pa.StringArray, end: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``end``."""
        runs = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        different = runs.values.dictionary_encode()
        ids = self._encode_runs(different.dictionary).take(different.indices)
        stops = ids.offsets.to_numpy()[runs.offsets.to_numpy()[1:]]
        closed = np.insert(ids.values.to_numpy(), stops, end)
        return np.split(closed, stops + np.arange(1, len(stops) + 1))[:-1]


_tokenizers: dict[str, WordTokenizer] = {}  # of this worker process, which serves several tasks


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize all texts and write them in ascending order of ``doc_id``, nulls first.

    ``tokenizer_path`` names a tokenizer file that the driver can read. Every document ends with
    ``end_id``, so one with a null or empty text has one id. Shards are ordered by (part, number).
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    own = docs.select(F.col(doc_id).alias("doc_id"),
                      F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = own.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("number", T.IntegerType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("ids", T.BinaryType())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = definition.value
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(key)
        part, number, docs_here, ids_here, size = TaskContext.get().partitionId(), 0, [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(ids_here)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)]),
                pa.array([docs_here]), pa.array([[len(x) for x in ids_here]], pa.list_(pa.int64())),
                pa.array([Shard.build(ids).to_bytes()], pa.binary())], names=schema.names)

        for batch in batches:
            for start, stop in spans(pc.binary_length(batch.column("text")).to_pylist(), BYTES_AT_ONCE):
                some = batch.slice(start, stop - start)
                for doc, ids in zip(some.column("doc_id").to_pylist(), _tokenizers[key].encode(
                        some.column("text"), end_id)):
                    docs_here.append(doc)
                    ids_here.append(ids)
                    size += len(ids)
                    if size >= SHARD_TOKENS:
                        yield shard()
                        number, docs_here, ids_here, size = number + 1, [], [], 0
        if docs_here:
            yield shard()

    own.repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first()).mapInArrow(build, schema).write.option(
        "maxRecordsPerFile", 1).option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens, ids.

    Only one row for each shard is ordered to find where it starts.
    """
    shards = spark.read.parquet(path)
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "number", F.coalesce(
        F.sum("n_tokens").over(order), F.lit(0)).cast("long").alias("start"))
    id_type = shards.schema["doc_ids"].dataType.elementType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard.from_bytes(batch.column("ids")[i].as_py())
                ids = shard.ids().astype("<u4")
                lengths = np.array(batch.column("lengths")[i].as_py(), np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_ids")[i].values,
                    pa.array(ends - lengths + batch.column("start")[i].as_py()), pa.array(lengths),
                    pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)], pa.binary())],
                    names=schema.names)

    return shards.join(starts, ["part", "number"]).mapInArrow(unpack, schema)


def crc32_of(docs: DataFrame) -> DataFrame:
    """``read_token_files`` rows with the checksum ``ids_crc32`` (unsigned) of their ids' bytes."""
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenize_corpus(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Write token files to a new folder under the shared one and read them back."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_path, path, doc_id=doc_id, text=text)
    return read_token_files(docs.sparkSession, path)
