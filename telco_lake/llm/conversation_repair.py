"""Repairs conversations whose turns are lost, repeated, cut off or given to the wrong speaker.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. The edits of a conversation form a lattice: a node is the number of turns read and
the speaker written last, an arc is one edit with its cost. An auction finds the cheapest way through:
the path's last node raises its price to the best offer of its successors and leaves the path, or,
where its price is that offer, the path goes on to the successor. Prices end up as the
cost from each node to the end, so the arcs whose cost is the difference of their prices lie on
cheapest ways, and the least letters among them give one answer where several are as cheap.

Turns are read in order of their turn number, role and text digest. Only one letter for each turn is
held at a time, and texts stream by, so long conversations need little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telco_lake.llm.columns import SPACE_CHARS

# Edits by letter and cost; a turn that is kept or given another role costs 1 more if it is cut off.
KEEP, DELETE, INSERT, REROLE = "K", "D", "I", "R"
COSTS = {KEEP: 0, DELETE: 3, INSERT: 2, REROLE: 2}
CUT_OFF_COST = 1
# The speaker written last: none, the system, a user, an assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
# Turns are marked by the first letter of their role (x: any other), in upper case if they are cut off.
REMOVED = "-"
LEGAL_PAIRS = ("su", "ua", "au")
SHORT = 40       # marks of conversations whose edits a task remembers
ROWS_AT_ONCE = 2_000
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
PLAN = {**dict.fromkeys(("gaps", *FAULTS, "illegal", "cost"), T.LongType()), "audit": T.StringType()}
ORDER = ("turn", "role", "digest")


def edits(marks: str, node: int) -> list[tuple[str, int, int]]:
    """The edits possible at a node: letter, cost and next node. Nodes count ``4 * turns + speaker``."""
    turn, last = divmod(node, 4)
    written = ASSISTANT if last == USER else USER
    found = [(INSERT, COSTS[INSERT], 4 * turn + written)]
    if turn == len(marks):
        return found + [("", 0, node - last + 4)] * (last in (NONE, ASSISTANT))
    found.append((DELETE, COSTS[DELETE], node + 4))
    mark, onward = marks[turn], 4 * turn + 4
    if mark != REMOVED:
        extra = CUT_OFF_COST * mark.isupper()
        found.append((REROLE, COSTS[REROLE] + extra, onward + written))
        speaker = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(mark.lower())
        if speaker == written or (speaker == SYSTEM and last == NONE):
            found.append((KEEP, COSTS[KEEP] + extra, onward + speaker))
    return found


def auction_prices(marks: str) -> list[int]:
    """The least cost from every node to the end.

    Paths start from the last nodes first and end at any node whose price an earlier path has settled.
    The nodes of a turn start at the least price of the next turn's, which none of them can go below.
    So the work grows with the number of turns only.
    """
    end = 4 * len(marks) + 4
    prices, settled = [0] * (end + 1), [False] * end + [True]
    for origin in reversed(range(end)):
        if origin % 4 == ASSISTANT and origin + 4 < end:
            prices[origin - 3:origin + 1] = [min(prices[origin + 1:origin + 5])] * 4
        path = [origin]
        while not settled[path[-1]]:
            node = path[-1]
            offer, successor = min((cost + prices[to], to) for _, cost, to in edits(marks, node))
            if prices[node] == offer:
                path.append(successor)
            else:
                prices[node] = offer
                if node != origin:
                    path.pop()
        for node in path:
            settled[node] = True
    return prices


def cheapest_edits(marks: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits: of all that cost as little, the first by letters."""
    prices, node, letters = auction_prices(marks), 0, []
    while node < len(prices) - 1:
        letter, node = min((letter, to) for letter, cost, to in edits(marks, node)
                           if cost + prices[to] == prices[node])
        letters.append(letter)
    return prices[0], "".join(letters)


_remembered = lru_cache(maxsize=100_000)(cheapest_edits)


def apply_edits(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The repaired turns, given the (role, text) of the damaged ones in order."""
    turns, last = iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter != DELETE:
            if letter != KEEP:
                role = "assistant" if last == "u" else "user"
            yield role, text
            last = role[:1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*[c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns])


def _by_conversation(sorted_turns: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]],
                     columns: dict[str, T.DataType]) -> DataFrame:
    """Run ``work`` over the rows of each task, which hold whole conversations one after the other."""
    conv_id = sorted_turns.schema["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field("conv_id").type,
                 *[pa.int64() if kind == T.LongType() else pa.string() for kind in columns.values()]]
        rows = work(_rows(chain([first], batches)))
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*some), types)], names=["conv_id", *columns])

    return sorted_turns.mapInArrow(run, T.StructType(
        [conv_id, *[T.StructField(name, kind) for name, kind in columns.items()]]))


def _filled(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    text_of = lambda name: F.coalesce(turns[name].cast("string"), F.lit(" "))
    return turns.select(turns[conv_id].alias("conv_id"), turns[turn].cast("long").alias("turn"),
                        text_of(role).alias("role"), F.sha2(text_of(text).cast("binary"), 256).alias("digest"),
                        text_of(text).alias("text"))


def _plan(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        marks, faults = bytearray(), dict.fromkeys(FAULTS, 0)
        least = greatest = before = None
        distinct = illegal = 0
        for _, turn, initial, fault in turns:
            if turn is not None and turn != greatest:
                least, greatest, distinct = turn if least is None else least, turn, distinct + 1
            illegal += before is not None and before + initial not in LEGAL_PAIRS
            before = initial
            if fault:
                faults[fault] += 1
            marks += (initial if not fault else initial.upper() if fault == TRUNCATED else REMOVED).encode()
        gaps = greatest - least + 1 - distinct if distinct else 0
        cost, audit = (_remembered if len(marks) <= SHORT else cheapest_edits)(marks.decode())
        yield conv_id, gaps, *faults.values(), illegal, cost, audit


def plan_repairs(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it.

    ``gaps`` counts the turn numbers missing between the first and last; ``blank``, ``duplicate`` (role and
    text as in an earlier turn) and ``truncated`` (does not end with ``.``, ``!`` or ``?``) count turns by their
    first fault; ``illegal`` counts neighbours that may not follow each other by the first letters of
    their roles. ``cost`` is that of the edits ``audit``, one letter each. Null roles and texts count as one
    blank, turns without number come first, and null is a conversation of its own. Repeated rows are
    duplicates. No turns give no rows.
    """
    body, initial = F.btrim("text", F.lit(SPACE_CHARS)), F.substring("role", 1, 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    marked = _filled(turns, conv_id, turn, role, text).select(
        "conv_id", *ORDER, F.right(body, F.lit(1)).alias("ending")).select(
        "conv_id", *ORDER, F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(F.col("ending") == "", BLANK).when(seen, DUPLICATE).when(
            ~F.col("ending").isin(".", "!", "?"), TRUNCATED).otherwise("").alias("fault"))
    return _by_conversation(marked.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).select(
        "conv_id", "turn", "initial", "fault"), _plan, PLAN)


def _with_plan(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """All turns sorted, each conversation headed by a row with its plan."""
    heads = plan.select("conv_id", F.struct(*PLAN).alias("plan"))
    rows = turns.unionByName(heads, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("plan").isNull(), *ORDER).select("conv_id", "plan", "role", "text")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """conv_id, plan and repaired turns of each conversation."""
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        plan = next(turns)[1]
        yield conv_id, plan, apply_edits(((role, text) for _, _, role, text in turns), plan["audit"])


def repaired_turns(turns: DataFrame, plan: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: conv_id, ``place`` (from 0), role and text of every turn.

    ``plan`` is what ``plan_repairs`` gives for these turns. Inserted turns have an empty text.
    """
    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, _, repaired in _repaired(rows):
            for place, (speaker, said) in enumerate(repaired):
                yield conversation, place, speaker, said

    return _by_conversation(_with_plan(_filled(turns, conv_id, turn, role, text), plan), write, {
        "place": T.LongType(), "role": T.StringType(), "text": T.StringType()})


def repaired_digests(turns: DataFrame, plan: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                     role: str = "role", text: str = "text") -> DataFrame:
    """The plan of every conversation with ``repaired_sha256``, the SHA-256 digest (hex) of its repaired
    turns as lines ``role:text``. Texts are hashed as they stream by."""
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, found, repaired in _repaired(rows):
            line, content = "", hashlib.sha256()
            for speaker, said in repaired:
                content.update(f"{line}{speaker}:{said}".encode())
                line = "\n"
            yield conversation, *found.values(), content.hexdigest()

    return _by_conversation(_with_plan(_filled(turns, conv_id, turn, role, text), plan), digest,
                            {**PLAN, "repaired_sha256": T.StringType()})
