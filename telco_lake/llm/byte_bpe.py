"""Byte-level BPE encoding and decoding as relational queries.

Each task keeps a DuckDB database in memory. Texts are split by the tokenizer's pattern; every
distinct piece becomes rows (piece, position, token), and a recursive query joins neighbouring
tokens with the merge table and contracts the leftmost pair of least rank in each piece until no
pair merges. Decoding joins the token ids with the vocabulary and aggregates their bytes in
order. A piece met before is looked up, so the queries run once for each distinct piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How texts are split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
SPLIT = regex.compile(SPLIT_PATTERN)
KEPT_PIECES = 700_000     # pieces remembered by a task before it starts afresh
BATCH_CHARS = 4_000_000   # text handled at once by a task (one document at least)
ROWS_A_QUERY = 400_000    # bytes of pieces given to one recursive query
WINDOW = 60               # bytes of a long piece that are encoded at once
OVERLAP = 24              # bytes that a window shares with the next one
IDS = pa.list_(pa.int32())

# One row for each token in play, with the token after it. A round contracts one pair a piece:
# the left token's row goes and the right token's row takes over its place and the merged token.
MERGE_LEFTMOST_SQL = """
WITH RECURSIVE state(piece, pos, stop, token, following, round) AS (
    SELECT piece, pos, pos + 1, token, following, 0 FROM start
    UNION ALL
    (WITH least AS (
        SELECT s.piece, min((m.merged::BIGINT << 32) | (s.pos << 16) | s.stop) AS packed
        FROM state s JOIN merges m ON m.pair = s.token::BIGINT << 32 | s.following
        WHERE s.following >= 0 GROUP BY s.piece),
    best AS (
        SELECT piece, (packed >> 32)::INTEGER AS merged, ((packed >> 16) & 65535)::INTEGER AS pos,
               (packed & 65535)::INTEGER AS stop FROM least)
    SELECT s.piece,
           CASE WHEN s.pos = b.stop THEN b.pos ELSE s.pos END,
           s.stop,
           CASE WHEN s.pos = b.stop THEN b.merged ELSE s.token END,
           CASE WHEN s.stop = b.pos THEN b.merged ELSE s.following END,
           round + 1
    FROM state s JOIN best b ON s.piece = b.piece WHERE s.pos <> b.pos)
)
SELECT piece, pos, token, round FROM state
"""

# The same for stretches longer than a window, where one contraction a round would take too many
# rounds: every place of the least rank merges at once. Of places that overlap ("aaa") every other one does, from the
# left.
MERGE_EVERYWHERE_SQL = """
WITH RECURSIVE state(piece, pos, token, round) AS (
    SELECT piece, pos, token, 0 FROM start
    UNION ALL
    (WITH paired AS (
        SELECT s.piece, s.pos, s.token, s.round, m.merged
        FROM (SELECT *, lead(token) OVER (PARTITION BY piece ORDER BY pos) AS following
              FROM state) s
        LEFT JOIN merges m ON m.pair = s.token::BIGINT << 32 | s.following),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY piece ORDER BY pos) AS place,
               min(merged) OVER (PARTITION BY piece) AS best FROM paired),
    runs AS (
        SELECT *, merged IS NOT DISTINCT FROM best AS hit,
               place - sum(CASE WHEN merged = best THEN 1 ELSE 0 END)
                   OVER (PARTITION BY piece ORDER BY pos) AS run
        FROM ranked WHERE best IS NOT NULL),
    chosen AS (
        SELECT *, hit AND row_number() OVER (PARTITION BY piece, run, hit ORDER BY pos) % 2 = 1
                   AS joins FROM runs),
    kept AS (
        SELECT *, coalesce(lag(joins) OVER (PARTITION BY piece ORDER BY pos), false) AS absorbed
        FROM chosen)
    SELECT piece, pos, CASE WHEN joins THEN merged ELSE token END, round + 1
    FROM kept WHERE NOT absorbed)
)
SELECT piece, pos, token, round FROM state
"""

# The tokens that each piece ends with, and the bytes that they stand for.
RESULT_SQL = """
WITH merged AS MATERIALIZED ({merge}),
last AS (SELECT piece, max(round) AS round FROM merged GROUP BY piece)
SELECT piece, list(token ORDER BY pos) AS tokens,
       unhex(string_agg(hex, '' ORDER BY pos)) AS decoded
FROM merged JOIN last USING (piece, round) JOIN vocabulary USING (token)
GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT doc, unhex(string_agg(hex, '' ORDER BY pos))
FROM (SELECT doc, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM encoded)
JOIN vocabulary USING (token) GROUP BY doc
"""


def load_ranks(path: str) -> list[bytes]:
    """Tokens in order of rank from a ``.tiktoken`` file (base64 token, blank, rank)."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def spans(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items whose sizes add up to about ``most``, one item at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= most or i == len(sizes) - 1:
            yield start, i + 1
            start, total = i + 1, 0


def windows(length: int) -> list[tuple[int, int]]:
    """Overlapping ranges of at most ``WINDOW`` bytes that cover a piece."""
    starts = range(0, max(1, length - OVERLAP), WINDOW - OVERLAP)
    return [(start, min(start + WINDOW, length)) for start in starts]


def meeting(left: np.ndarray, right: np.ndarray) -> int | None:
    """Where a token begins that two neighbouring windows have in common, given the places at
    which the tokens of each begin or end."""
    before = left[np.searchsorted(left, right[0]):].tolist()
    after = right[:np.searchsorted(right, left[-1], side="right")].tolist()
    shared = set(zip(before, before[1:])).intersection(zip(after, after[1:]))
    return min(shared)[0] if shared else None


def join_ranges(ranges: list[tuple[int, int]], meets: list[int | None]) -> list[tuple[int, int]]:
    """The ranges, with neighbours that do not meet made one."""
    joined = ranges[:1]
    for found, (start, stop) in zip(meets, ranges[1:]):
        if found is None:
            joined[-1] = (joined[-1][0], stop)
        else:
            joined.append((start, stop))
    return joined


class PieceCodec:
    """Encodes and decodes texts with one in-memory database."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        splits = [(ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items()
                  for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self.db = duckdb.connect(":memory:", config={
            "threads": 1, "memory_limit": "500MB", "temp_directory": ""})  # nothing on local disks
        self.widths = np.array([len(t) for t in tokens], np.int64)
        self._table("merges", pair=pa.array([p for p, _ in splits], pa.int64()),
                    merged=pa.array([r for _, r in splits], pa.int32()))
        self._table("vocabulary", token=pa.array(range(len(tokens)), pa.int32()),
                    hex=pa.array([t.hex() for t in tokens], pa.string()))
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}   # where each known piece stands in the two columns
        self.ids, self.decoded = pa.array([], IDS), pa.array([], pa.binary())

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _merge(self, pieces: list[bytes], sql: str) -> tuple[pa.ListArray, pa.BinaryArray]:
        """Ids and decoded bytes of each piece, in order."""
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths)
        token = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        following = np.append(token[1:], np.int32(-1))
        following[ends - 1] = -1
        self._table(
            "start", piece=pa.array(np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)),
            pos=pa.array((np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)).astype(np.int32)),
            token=pa.array(token), following=pa.array(following))
        found = self.db.sql(RESULT_SQL.format(merge=sql)).to_arrow_table()
        return (pa.concat_arrays(found["tokens"].cast(IDS).chunks),
                pa.concat_arrays(found["decoded"].cast(pa.binary()).chunks))

    def _merge_all(self, pieces: Iterable[bytes]) -> dict[bytes, tuple[bytes, bytes]]:
        """Ids and decoded bytes of each different piece."""
        done: dict[bytes, tuple[bytes, bytes]] = {}
        different = list(dict.fromkeys(pieces))
        for sql, some in ((MERGE_LEFTMOST_SQL, [p for p in different if len(p) <= WINDOW]),
                          (MERGE_EVERYWHERE_SQL, [p for p in different if len(p) > WINDOW])):
            for start, stop in spans([len(p) for p in some], ROWS_A_QUERY):
                ids, decoded = self._merge(some[start:stop], sql)
                at, flat = ids.offsets.to_numpy().tolist(), ids.values.to_numpy()
                done.update(zip(some[start:stop], zip(
                    [flat[a:b].tobytes() for a, b in zip(at, at[1:])], decoded.to_pylist())))
        return done

    def _encode_long(self, pieces: Iterable[bytes]) -> dict[bytes, tuple[bytes, bytes]]:
        """Ids and decoded bytes of pieces of any length, from those of overlapping windows.

        Merging never crosses a token boundary of the whole piece exactly if it crosses none within
        any two neighbouring tokens. So where two windows share a token, the tokens of the one up to
        there and those of the other from there on are the tokens of both together. Windows that
        share none are joined and encoded anew.
        """
        open_ranges = {piece: windows(len(piece)) for piece in pieces}
        merged: dict[bytes, tuple[bytes, bytes]] = {}
        done: dict[bytes, tuple[bytes, bytes]] = {}
        while open_ranges:
            merged.update(self._merge_all(
                text for piece, ranges in open_ranges.items() for start, stop in ranges
                if (text := piece[start:stop]) not in merged))
            for piece, ranges in list(open_ranges.items()):
                parts = [merged[piece[start:stop]] for start, stop in ranges]
                ids = [np.frombuffer(x, np.int32) for x, _ in parts]
                edges = [start + np.concatenate([[0], np.cumsum(self.widths[i])])
                         for (start, _), i in zip(ranges, ids)]
                meets = [meeting(a, b) for a, b in zip(edges, edges[1:])]
                if None in meets:
                    open_ranges[piece] = join_ranges(ranges, meets)
                    continue
                del open_ranges[piece]
                cuts = [0, *meets, len(piece)]
                kept = [i[np.searchsorted(e, start):np.searchsorted(e, stop)]
                        for i, e, start, stop in zip(ids, edges, cuts, cuts[1:])]
                done[piece] = np.concatenate(kept).tobytes(), b"".join([
                    text[start - at:stop - at] for (_, text), (at, _), start, stop
                    in zip(parts, ranges, cuts, cuts[1:])])
        return done

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces and append them to the known ones, in order."""
        raw = [piece.encode() for piece in pieces]
        short, long = [x for x in raw if len(x) <= WINDOW], [x for x in raw if len(x) > WINDOW]
        found = [self._merge(short[start:stop], MERGE_LEFTMOST_SQL)
                 for start, stop in spans([len(x) for x in short], ROWS_A_QUERY)]
        if long:
            done = self._encode_long(long)
            found.append((pa.array([np.frombuffer(done[x][0], np.int32) for x in long], IDS),
                          pa.array([done[x][1] for x in long], pa.binary())))
        if found:
            order = np.argsort([len(x) > WINDOW for x in raw], kind="stable")  # short ones came first
            places = pa.array(np.argsort(order))
            ids, decoded = (pa.concat_arrays(column).take(places) for column in zip(*found))
            self.ids = pa.concat_arrays([self.ids, ids])
            self.decoded = pa.concat_arrays([self.decoded, decoded])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bytes]]:
        """The ids of each text, and the bytes that these ids decode to."""
        if len(self.places) > KEPT_PIECES:
            self._forget()
        new: list[str] = []
        places: list[np.ndarray] = []
        for text in texts:  # text by text, so that its pieces stay in the processor's cache
            pieces = SPLIT.findall(text)
            unknown = set(pieces).difference(self.places)
            self.places.update(zip(unknown, range(len(self.places), len(self.places) + len(unknown))))
            new.extend(unknown)
            places.append(np.fromiter(map(self.places.__getitem__, pieces), np.int32, len(pieces)))
        self._learn(new)
        every, stops = pa.array(np.concatenate(places)), np.cumsum([0, *map(len, places)])
        ids, decoded = self.ids.take(every), self.decoded.take(every)
        flat, at = ids.values.to_numpy(), ids.offsets.to_numpy()[stops].tolist()
        _, offsets, data = decoded.buffers()
        ends = np.frombuffer(offsets, np.int32)[stops].tolist()
        back = data.to_pybytes() if data else b""
        return ([flat[a:b] for a, b in zip(at, at[1:])], [back[a:b] for a, b in zip(ends, ends[1:])])

    def decode(self, encoded: list[list[int]]) -> list[bytes]:
        self._table("encoded", doc=pa.array(range(len(encoded)), pa.int32()),
                    tokens=pa.array(encoded, pa.list_(pa.int32())))
        found = dict(self.db.execute(DECODE_SQL).fetchall())
        return [found.get(i, b"") for i in range(len(encoded))]


_codecs: dict[int, PieceCodec] = {}  # of this worker process, which serves several tasks


def _codec(tokens: list[bytes]) -> PieceCodec:
    key = hash(tuple(tokens))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(tokens)
    return _codecs[key]


def bpe_encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Every row as struct ``row``, with ``ids`` (array<int>) and ``decoded`` (binary).

    ``ranks_path`` names a ``.tiktoken`` rank file that the driver can read; its tokens (a fixed
    vocabulary of a few hundred kilobytes) are broadcast. A null or empty text has no ids.
    Special tokens have no meaning in a text. Repeated rows are each encoded.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([packed.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokens.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in spans([len(x) for x in texts], BATCH_CHARS):
                ids, decoded = codec.encode(texts[start:stop])
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, stop - start),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array(decoded, pa.binary())], names=["row", "ids", "decoded"])

    return packed.mapInArrow(encode, schema)


def bpe_decode(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Every row as struct ``row``, with ``decoded``: the bytes its ids stand for (null: none)."""
    tokens = encoded.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))
    packed = encoded.select(F.struct(*[encoded[c] for c in encoded.columns]).alias("row"),
                            F.coalesce(F.col(ids).cast("array<int>"), F.array()).alias("ids"))
    schema = T.StructType([packed.schema["row"], T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokens.value)
        for batch in batches:
            lists = batch.column("ids").to_pylist()
            for start, stop in spans([len(x) for x in lists], BATCH_CHARS):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, stop - start),
                     pa.array(codec.decode(lists[start:stop]), pa.binary())],
                    names=["row", "decoded"])

    return packed.mapInArrow(decode, schema)
