"""How the tokens of two tokenizers lie upon each other, text by text and over the whole corpus.

Both token sequences of a text cover the same bytes. Two pointers walk along them, and whichever
token ends first gives way to the next; where both end at once, the text can be cut for both. All
texts of a batch walk in lockstep: one NumPy vector holds the pointers of every text still under
way, and each step links the tokens under them, notes the cuts and drops the texts that are through.
Long texts walk in several lanes, each from a place where both tokenizers end a token, so that one
text doesn't keep the others waiting.

How often two ids are linked is counted over the corpus. Texts are numbered in blocks, and only the
distinct pairs of a block, not those of each text, meet the corpus-wide counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from telco_lake.llm.byte_bpe import spans
from telco_lake.llm.word_merges import byte_letters

# The split pattern of the byte-level tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 100_000       # characters from which the pattern may overflow on blanks; see ByteTokens
BATCH_CHARS = 1_000_000   # texts that walk together
LANE = 1_000              # tokens of a lane, about
BLOCK_TOKENS = 2_000_000  # a block of texts ends beyond so many tokens
ID_BITS = 20              # ids of both vocabularies are below 2**20


class ByteTokens:
    """A byte-level BPE tokenizer file; strings of special tokens are plain text.

    The ids of such a file are its merge ranks, by which tiktoken merges several times faster than the
    file's own library. Its pattern matcher overflows on endless white space, so long texts go
    through the library.
    """

    def __init__(self, definition: str):
        model, letters = json.loads(definition)["model"], byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        first = len(ranks) - len(model["merges"])
        if any(model["vocab"]["".join(pair)] != first + i for i, pair in enumerate(model["merges"])):
            raise ValueError("token ids do not follow the order of merges")
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.bytes = {i: token for token, i in ranks.items()}

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_TEXT:
            return self.fast.encode_ordinary(text)
        return self.library.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """A sentencepiece model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece = self.model.id_to_piece
        self.bytes = {i: bytes([int(piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                      else piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())}

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def _lanes(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first tokens of all lanes, given the first A token of each text."""
    length = np.diff(first, append=len(a_ends))
    last = np.concatenate([first[1:] - 1, *[np.arange(f + LANE, f + n, LANE) for f, n in zip(
        first[length > LANE], length[length > LANE])]]).astype(np.int64)
    while True:  # go on to the next place where both end; the end of a text is one
        apart = b_ends[np.searchsorted(b_ends, a_ends[last])] != a_ends[last]
        if not apart.any():
            break
        last = last + apart
    last = np.unique(last)
    last = last[last < len(a_ends) - 1]
    return (np.concatenate([[0], last + 1]),
            np.concatenate([[0], np.searchsorted(b_ends, a_ends[last]) + 1]))


def walk(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links (A and B tokens) and cuts (last A and B tokens of each group) of a batch of texts.

    ``a_ends`` and ``b_ends`` are the byte offsets where tokens end, running on from text to text;
    ``first`` holds the first A token of each text. Cuts come in order, links by step.
    """
    if not len(a_ends):
        return (np.zeros(0, np.int64),) * 4
    a, b = _lanes(a_ends, b_ends, first)
    closing = np.zeros(len(a_ends) + 1, bool)
    closing[a - 1] = closing[len(a_ends) - 1] = True  # the last token of each lane
    linked, cuts = [], []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        linked.append((a, b))
        both = a_end == b_end
        cuts.append((a[both], b[both]))
        going = ~(both & closing[a])
        a, b = (a + (a_end <= b_end))[going], (b + (b_end <= a_end))[going]
    links = [np.concatenate(side) for side in zip(*linked)]
    return *links, *[np.sort(np.concatenate(side)) for side in zip(*cuts)]


def write_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray,
                 last: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The groups of all texts as ``a1,a2|b1;a3|b2,b3``, one text after the other, and their lengths.

    ``last`` holds the last group of each text. Every token fills one row of digits and separator;
    unused places are zero bytes, removed at the end.
    """
    width = len(str(1 << ID_BITS))
    digits = np.arange(max(a_ids.max(), b_ids.max()) + 1).astype(f"S{width}").view(np.uint8).reshape(-1, width)
    a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
    a_places = np.arange(len(a_ids)) + np.repeat(b_cuts + 1 - b_sizes, a_sizes)
    b_places = np.arange(len(b_ids)) + np.repeat(a_cuts + 1, b_sizes)
    cells = np.zeros((len(a_ids) + len(b_ids), width + 1), np.uint8)
    cells[a_places, :width], cells[b_places, :width] = digits[a_ids], digits[b_ids]
    cells[:, width] = ord(",")
    cells[a_places[a_cuts], width] = ord("|")
    cells[b_places[b_cuts], width] = ord(";")
    ends = b_places[b_cuts[last]]
    cells[ends, width] = 0
    filled = np.cumsum(np.count_nonzero(cells, axis=1))[ends]
    return cells.tobytes().translate(None, b"\0"), np.diff(filled, prepend=0)


class Aligner:
    """Encodes texts with both tokenizers and aligns them."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteTokens(definition), PieceTokens(model)

    def _encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both, or none where they do not spell the text with a blank before it."""
        spelled = (" " + text).encode()
        a, b = self.a.encode(" " + text), self.b.encode(text)
        same = all(b"".join(map(side.bytes.__getitem__, ids)) == spelled for side, ids in ((self.a, a), (self.b, b)))
        return (a, b) if text and same else ([], [])

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """The columns that ``align_tokens`` adds, but for the block."""
        ids = [self._encode(text) for text in texts]
        sizes = np.array([[len(a), len(b)] for a, b in ids], np.int64).reshape(-1, 2)
        full = np.flatnonzero(sizes[:, 0])
        flat = [np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*ids)]
        ends = [np.cumsum(np.array([len(t.bytes[i]) for i in range(len(t.bytes))])[x])
                for t, x in zip((self.a, self.b), flat)]
        first = (np.cumsum(sizes[:, 0]) - sizes[:, 0])[full]
        a, b, a_cuts, b_cuts = walk(*ends, first)
        n_groups, lengths, spelled = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), b""
        owner = np.repeat(np.arange(len(texts)), sizes[:, 0])
        if len(full):
            n_groups = np.bincount(owner[a_cuts], minlength=len(texts))
            spelled, lengths[full] = write_groups(*flat, a_cuts, b_cuts, np.cumsum(n_groups)[full] - 1)
        pairs, times = np.unique(owner[a] << 2 * ID_BITS | flat[0][a] << ID_BITS | flat[1][b], return_counts=True)
        at = np.searchsorted(pairs, np.arange(len(texts) + 1) << 2 * ID_BITS).astype(np.int32)
        listed = lambda values: pa.ListArray.from_arrays(pa.array(at), pa.array(values.astype(np.int32)))
        groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(
            np.concatenate([[0], np.cumsum(lengths)])), pa.py_buffer(spelled))
        mask = (1 << ID_BITS) - 1
        return {
            "n_a": pa.array(sizes[:, 0]), "n_b": pa.array(sizes[:, 1]), "n_groups": pa.array(n_groups),
            "n_links": pa.array(np.bincount(owner[a], minlength=len(texts)).astype(np.int64)),
            "groups": groups.cast(pa.string()), "a": listed(pairs >> ID_BITS & mask), "b": listed(pairs & mask),
            "times": listed(times)}


_aligners: dict[str, Aligner] = {}  # of this worker process, which serves several tasks


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """Every row as struct ``row``, with the alignment of its text under two tokenizers.

    ``bytes_path`` names a byte-level BPE tokenizer file (A, given the text after a blank) and
    ``pieces_path`` a sentencepiece model (B, which adds the blank itself); the driver reads and
    broadcasts both. Special tokens have no meaning in a text. Adds ``n_a``, ``n_b``, ``n_groups``
    and ``n_links``, the ``groups`` as ``a1,a2|b1;a3|b2,b3``, the distinct linked ids ``a`` and ``b`` with
    their number ``times``, and the ``block`` that ``score_links`` works by. A text that is null or
    empty, or that either tokenizer alters, has no tokens: zeros and empty values. Repeated rows are
    each aligned.
    """
    with open(bytes_path, encoding="utf-8") as f, open(pieces_path, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    counts = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    lists = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("a", "b", "times")]
    schema = T.StructType([packed.schema["row"], *counts, T.StructField("groups", T.StringType()), *lists,
                           T.StructField("block", T.LongType())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = files.value[0]
        if key not in _aligners:
            _aligners[key] = Aligner(*files.value)
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in spans([len(x) for x in texts], BATCH_CHARS):
                found = _aligners[key].align(texts[start:stop])
                size += sum(found["n_a"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, stop - start), *found.values(),
                     pa.array([block] * (stop - start))], names=schema.names)
                if size > BLOCK_TOKENS:
                    block, size = block + 1, 0

    return packed.mapInArrow(align, schema)


def _codes(table: pa.Table | pa.RecordBatch, a: str, b: str) -> np.ndarray:
    return table.column(a).to_numpy().astype(np.int64) << ID_BITS | table.column(b).to_numpy()


def _pairs_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each block in a batch with their number."""
    for batch in batches:
        for block in set(batch.column("block").to_pylist()):
            some = pa.Table.from_batches([batch]).filter(pc.field("block") == block)
            flat = pa.table({name: some.column(name).combine_chunks().flatten() for name in ("a", "b", "times")})
            codes, at = np.unique(_codes(flat, "a", "b"), return_inverse=True)
            times = np.bincount(at, flat.column("times").to_numpy(), len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(codes), block)), pa.array(codes), pa.array(times)],
                names=["block", "pair", "times"])


def score_links(aligned: DataFrame) -> DataFrame:
    """The rows of a stored ``align_tokens`` table with how common their links are in the corpus.

    ``count_sum`` adds, over all links of a text, how often the corpus links the two ids; ``n_best``
    counts those links whose A id is the most frequent partner of their B id, ties included. The columns
    ``a``, ``b``, ``times`` and ``block`` go. The table must be stored, as it is read twice and blocks are
    numbered by task.
    """
    found = aligned.select("block", "a", "b", "times").mapInArrow(
        _pairs_of_blocks, "block long, pair long, times long")
    of_blocks = found.groupBy("block", "pair").agg(F.sum("times").alias("times"))
    totals = of_blocks.groupBy("pair").agg(F.sum("times").alias("total"))
    b_id = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    ranked = totals.withColumn(  # at most one row for each A id
        "best", F.col("total") == F.max("total").over(Window.partitionBy(b_id)))
    known = of_blocks.select("block", "pair").join(ranked, "pair")
    kept = [f for f in aligned.schema if f.name not in ("a", "b", "times", "block")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def score(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs.column("pair").to_numpy())
        total, best = (pairs.column(name).to_numpy()[order] for name in ("total", "best"))
        a, b, times = (texts.column(name).combine_chunks() for name in ("a", "b", "times"))
        stops = np.cumsum(np.concatenate([[0], a.value_lengths().to_numpy()]))
        at = np.searchsorted(pairs.column("pair").to_numpy()[order],
                             _codes(pa.table({"a": a.flatten(), "b": b.flatten()}), "a", "b"))
        times = times.flatten().to_numpy().astype(np.int64)
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * values[at])])[stops]) for values in (best, total)]
        return pa.Table.from_arrays(
            [*[texts.column(f.name) for f in kept], *map(pa.array, sums)], names=schema.names)

    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema)
