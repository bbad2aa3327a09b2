"""How many tokens a tokenizer makes of every text, without encoding most of its words.

Which words of the vocabulary are one token each is found out once, with the tokenizer's library. In
the texts these words are counted directly; only the other words are merged, each of them once for a
task, and only their number of tokens is remembered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telco_lake.llm.word_merges import WordMerger, whole_words

KEPT_CHARS = 16_000_000   # characters of runs whose counts a worker remembers before it starts afresh
TEXTS_AT_ONCE = 500


class WordCounter:
    """Counts the tokens of texts and remembers those of every run between two blanks."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self.merger, self.whole = WordMerger(definition), whole
        self.known: dict[str, int] = {"": 0}
        self.size = 0

    def _learn(self, runs: list[str]) -> None:
        split, others = self.merger.split(runs)
        rest = list({w for words in split.values() for w in words}.difference(self.whole))
        counts = dict(zip(rest, np.diff(self.merger.merge(rest)[1], prepend=0).tolist()))
        for run, words in split.items():
            self.known[run] = sum(counts.get(w, 1) for w in words)
        self.known.update(zip(others, map(len, self.merger.encode(others))))
        self.size += sum(map(len, runs))

    def count(self, texts: list[str]) -> list[int]:
        if self.size > KEPT_CHARS:
            self.known, self.size = {"": 0}, 0
        runs = [text.replace("\n", " ").split(" ") for text in texts]
        new: set[str] = set()
        for some in runs:  # text by text, so that its runs stay in the processor's cache
            new.update(set(some).difference(self.known))
        self._learn(list(new))
        return [sum(map(self.known.__getitem__, some)) for some in runs]


_counters: dict[str, WordCounter] = {}  # of this worker process, which serves several tasks


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Every row as struct ``row``, with ``n_bytes`` (of the text in UTF-8) and ``n_tokens``.

    ``tokenizer_path`` names a word-level BPE tokenizer file that the driver can read; the file and the
    words that are one token (both bounded by the vocabulary) are broadcast. No tokens are added at the
    start or end; the string of a special token inside a text is that token. A null or empty text
    counts zero. Repeated rows are each counted.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_words(definition)))
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([packed.schema["row"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, whole = shared.value
        if definition not in _counters:
            _counters[definition] = WordCounter(definition, whole)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                texts = some.column("text")
                yield pa.RecordBatch.from_arrays(
                    [some.column("row"), pc.binary_length(texts.cast(pa.binary())).cast(pa.int64()),
                     pa.array(_counters[definition].count(texts.to_pylist()), pa.int64())], names=schema.names)

    return packed.mapInArrow(count, schema)
