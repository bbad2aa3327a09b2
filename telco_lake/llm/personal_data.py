"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Exact patterns find what is written by the book. A character-level LSTM with CRF transitions adds
what people write otherwise: phone numbers without a plus sign, cards with dots, spaced addresses.
It is trained on labelled spans set into text of the corpus. Texts are tagged in overlapping
windows; every character takes the tag of the window in which it stands nearest the middle, and
spans are read from the joined tags, so a span across windows comes out whole, once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telco_lake.llm.span_tagger import PAD, SpanTagger, char_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
TRAINING_ROWS = 500       # texts that lend the surroundings of the training spans, at most
TRAINING_SPANS = 4000
WINDOWS_AT_ONCE = 4096

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, each with the whole run of local characters before its sign."""
    free = 0  # where a local part may begin: after the last address and the last sign
    for match in DOMAIN.finditer(text):
        begin = max(free, text.rfind("@", free, match.start()) + 1)
        start = begin + len(text[begin:match.start()].rstrip(LOCAL))
        free = match.start() + 1
        if start < match.start():
            yield start, match.end()
            free = match.end()


def _valid(kind: str, found: str) -> bool:
    number = digits(found)
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in parts)
    if kind == "card":
        return 12 <= len(number) <= 19 and luhn(number)
    if kind == "phone":
        return 9 <= len(number) <= 15
    return re.search(r"[A-Za-z0-9]\s*@\s*[A-Za-z0-9]", found) is not None


def written_by_the_book(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the exact patterns find, in order."""
    if not MARKED.search(text):
        return []
    found = [(a, 0, b) for a, b in emails(text)]
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)
                  if _valid(KINDS[kind], m.group())]
    return sorted(found)


def invented(kind: int, rng: np.random.Generator) -> str:
    """A made-up datum in one of the ways people write it."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(3, 9)))
    if kind == 0:
        at = rng.choice(["@", "@", " @ ", "@ "])
        return f"{word()}{rng.choice(['.', '_', ''])}{word()}{at}{word()}{rng.choice(['.org', '.com', '.net', ''])}"
    if kind == 1:
        return rng.choice([".", ".", " . "]).join(map(str, rng.integers(0, 256, 4)))
    if kind == 2:
        body = number(15)
        whole = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        return rng.choice([" ", "-", "", ".", "  "]).join(whole[i:i + 4] for i in range(0, 16, 4))
    mark = rng.choice([" ", "-", ".", "/"])
    return f"{rng.choice(['+', '', '00'])}{number(2)}{mark}{number(3)}{mark}{number(3)}{mark}{number(rng.integers(2, 5))}"


def other_number(rng: np.random.Generator) -> str:
    """A number that is nobody's: a year, price, date, version or long hexadecimal token."""
    year, small = rng.integers(1900, 2100), rng.integers(1, 29, 3)
    return str(rng.choice([str(year), f"{small[0]}.{small[1]:02d}", f"{year}-{small[0]:02d}-{small[1]:02d}",
                           f"{small[0]}.{small[1]}.{small[2]}", f"{small[0]},{year}", bytes(rng.integers(0, 256, 16, np.uint8)).hex()]))


def training_windows(texts: list[str], spans: int = TRAINING_SPANS, seed: int = 1
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts with a labelled span, or a harmless number, set somewhere into each."""
    rng, plain = np.random.default_rng(seed), [t for t in texts if t.strip()] or ["text"]
    x, tags = np.full((spans, WINDOW), PAD, np.int16), np.zeros((spans, WINDOW), np.int64)
    for row in range(spans):
        text = plain[rng.integers(len(plain))]
        at = int(rng.integers(max(1, len(text) - WINDOW)))
        around, kind = text[at:at + WINDOW], int(rng.integers(6))
        known = [(a, k, b) for a, k, b in written_by_the_book(around)]
        datum = invented(kind, rng) if kind < 4 else other_number(rng)
        cut = int(rng.integers(len(around) + 1))
        made = f"{around[:cut]} {datum} {around[cut:]}"[:WINDOW]
        x[row, :len(made)] = char_classes(made)
        for a, k, b in known:  # what the text held before, unless the cut goes through it
            shift = 0 if b <= cut else len(datum) + 2 if a >= cut else None
            if shift is not None:
                tags[row, a + shift:b + shift] = k + 1
        if kind < 4:
            tags[row, cut + 1:cut + 1 + len(datum)] = kind + 1
    return x, tags


def tag_texts(tagger: SpanTagger, texts: list[str]) -> list[np.ndarray]:
    """The tag of every character. Windows without a digit or at sign are outside by definition."""
    tags = [np.zeros(len(text), np.int8) for text in texts]
    todo: list[tuple[int, int]] = []
    for i, text in enumerate(texts):
        marks = np.array([m.start() for m in MARKED.finditer(text)], np.int64)
        last = max(0, -(-(len(text) - WINDOW) // STRIDE))
        near = np.unique(np.concatenate([marks // STRIDE, marks // STRIDE - 1])) if len(marks) else []
        todo += [(i, int(w)) for w in near if 0 <= w <= last]
    classes = {i: char_classes(texts[i]) for i in {i for i, _ in todo}}
    edge = (WINDOW - STRIDE) // 2
    for begin in range(0, len(todo), WINDOWS_AT_ONCE):
        some = todo[begin:begin + WINDOWS_AT_ONCE]
        x = np.full((len(some), WINDOW), PAD, np.int16)
        for row, (i, w) in enumerate(some):
            part = classes[i][w * STRIDE:w * STRIDE + WINDOW]
            x[row, :len(part)] = part
        for (i, w), found in zip(some, tagger.decode(x)):
            start, size = w * STRIDE, len(texts[i])
            low = 0 if w == 0 else edge
            high = WINDOW if start + WINDOW >= size else edge + STRIDE
            tags[i][start + low:start + high] = found[low:high][:max(0, size - start - low)]
    return tags


def read_spans(text: str, tags: np.ndarray, known: list[tuple[int, int, int]]
               ) -> list[tuple[int, int, int]]:
    """Plausible spans among the tags that do not touch a known one."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    taken, found = np.zeros(len(text) + 1, bool), []
    for a, _, b in known if len(edges) else []:
        taken[a:b] = True
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        piece = text[a:b]
        a, b = a + len(piece) - len(piece.lstrip(" \n\t,;:")), b - len(piece) + len(piece.rstrip(" \n\t,;:.-"))
        kind = int(tags[a]) - 1 if a < b else -1
        if text[max(0, a - 1):a].isalnum() or text[b:b + 1].isalnum():
            continue  # part of a longer code
        if kind >= 0 and not taken[a:b].any() and _valid(KINDS[kind], text[a:b]):
            found.append((a, kind, b))
    return found


def train(docs: DataFrame, text: str = "text", rows: int = TRAINING_ROWS) -> SpanTagger:
    """A tagger for the corpus, fitted on at most ``rows`` texts chosen by their hash."""
    own = docs.select(F.col(text).cast("string").alias("text")).where("text IS NOT NULL").withColumn(
        "h", F.xxhash64("text"))
    last = own.select("h").distinct().orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    # only the chosen texts travel, each once
    texts = own.where(F.col("h") <= F.lit(last)).groupBy("h").agg(
        F.first(F.substring("text", 1, 20_000)).alias("text")).orderBy("h").collect()
    return SpanTagger(len(KINDS) + 1).fit(*training_windows([r.text for r in texts]))


def find_personal_data(docs: DataFrame, tagger: SpanTagger, text: str = "text") -> DataFrame:
    """Every row as struct ``row``, with ``spans``: kind, start, stop (code points, exclusive),
    found and ``exact`` (by pattern), in order of start and then of KINDS.

    Null and empty texts have no spans. Repeated rows each have theirs. Patterns of different kinds
    may overlap; what the tagger adds overlaps nothing.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("stop", T.IntegerType()), T.StructField("found", T.StringType()),
                         T.StructField("exact", T.BooleanType())])
    schema = T.StructType([packed.schema["row"], T.StructField("spans", T.ArrayType(span))])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
                                ("found", pa.string()), ("exact", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = []
            for own, tags in zip(texts, tag_texts(model.value, texts)):
                exact = written_by_the_book(own)
                both = sorted([(*s, True) for s in exact]
                              + [(*s, False) for s in read_spans(own, tags, exact)])
                rows.append([{"kind": KINDS[k], "start": a, "stop": b, "found": own[a:b], "exact": e}
                             for a, k, b, e in both])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(rows, arrow)],
                                             names=["row", "spans"])

    return packed.mapInArrow(find, schema)
