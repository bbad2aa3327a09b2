"""Words of a text and their tokens, for BPE tokenizers that mark the end of a word.

Such a tokenizer drops white space, lower-cases the text and never joins tokens across words, so
every run of characters between two blanks can be encoded by itself and remembered. Runs of plain
Latin letters, digits and signs are split into words and merged here, all words of a batch in one
call; any other run (other scripts, control characters, strings of special tokens) is left to the
tokenizer's own library.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"
# How the tokenizer splits normalized text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORDS_AS_RE2 = r"\pL+|'s|'t|'re|'ve|'m|'ll|'d|\pN|[^\s\pL\pN]+"   # the same words, for plain runs in Arrow
# Characters that normalization leaves alone but for their case.
PLAIN = regex.compile(r"[!-~¡-ɏ]+")
PLAIN_AS_RE2 = r"^[!-~¡-ɏ]*$"
SPECIAL_START = "<|"


def is_plain(run: str) -> bool:
    """Whether a run can be split and merged here."""
    return SPECIAL_START not in run and (
        run.isascii() and run.isprintable() and " " not in run or PLAIN.fullmatch(run) is not None)


def are_plain(runs: pa.StringArray) -> pa.BooleanArray:
    """``is_plain`` for many runs."""
    return pc.and_not(pc.match_substring_regex(runs, PLAIN_AS_RE2), pc.match_substring(runs, SPECIAL_START))


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 characters
    for themselves, the other bytes in order from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def merge_ranks(definition: str) -> dict[bytes, int]:
    """The vocabulary as bytes with a line feed for the end of a word, which no word contains.

    The id of a token must also be its place in the order of merges, or ``ValueError`` is raised.
    """
    model, letters = json.loads(definition)["model"], byte_letters()
    vocabulary, first = model["vocab"], len(model["vocab"]) - len(model["merges"])
    if any(vocabulary["".join(pair)] != first + i for i, pair in enumerate(model["merges"])):
        raise ValueError("token ids do not follow the order of merges")
    return {bytes(letters[c] for c in token.removesuffix(WORD_END)) + b"\n" * token.endswith(WORD_END): i
            for token, i in vocabulary.items()}


def whole_words(definition: str) -> frozenset[str]:
    """The vocabulary's words that the tokenizer itself encodes as that single token.

    A token whose letters can also be merged otherwise, or that is no word, is left out.
    """
    letters = byte_letters()
    words = {bytes(letters[c] for c in token.removesuffix(WORD_END)).decode("utf-8", "replace"): i
             for token, i in json.loads(definition)["model"]["vocab"].items() if token.endswith(WORD_END)}
    found = Tokenizer.from_str(definition).encode_batch_fast(list(words), add_special_tokens=False)
    return frozenset(w for (w, i), ids in zip(words.items(), found) if ids.ids == [i] and WORDS.fullmatch(w))


class WordMerger:
    """Splits runs into words and merges words into ids, as the tokenizer's library would."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        ranks = merge_ranks(definition)
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={})
        self.run_end = ranks[b"\n"]
        self.closing = np.zeros(len(ranks), bool)
        self.closing[[i for token, i in ranks.items() if token.endswith(b"\n") and len(token) > 1]] = True

    def split(self, runs: list[str]) -> tuple[dict[str, list[str]], list[str]]:
        """The words of each plain run, and the runs that only the library can encode."""
        words, others = {}, []
        for run in runs:
            if is_plain(run):
                words[run] = WORDS.findall(run.lower())
            else:
                others.append(run)
        return words, others

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and where each word's ids stop."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        ids = np.array(self.merges.encode_ordinary("\n".join(words) + "\n"), np.uint32)
        return ids, np.flatnonzero(self.closing[ids]) + 1

    def merge_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all plain runs one after the other, and where each run's ids stop."""
        if not runs:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        lines = pa.array(["\n".join(runs).lower() + "\n"], pa.large_string())
        words = pc.replace_substring_regex(lines, WORDS_AS_RE2, "\\0\n")[0].as_py()   # a line feed after each
        ids = np.array(self.merges.encode_ordinary(words), np.uint32)
        ends = ids == self.run_end
        return ids[~ends], np.flatnonzero(ends) - np.arange(len(runs))

    def encode(self, runs: list[str]) -> list[list[int]]:
        """The library's own ids of each run."""
        return [x.ids for x in self.library.encode_batch_fast(runs, add_special_tokens=False)]
