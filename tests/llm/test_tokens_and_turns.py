"""Token counts, tokenizer alignment and conversation repair against plain versions, on rows built here."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
import random
import re
from bisect import bisect_left
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telco_lake.llm import conversation_repair, token_alignment, token_counts, word_merges

# Letters, signs and blanks that tokenizers treat in special ways.
BITS = ["a", "B", "é", "é", "İ", "Σ", "ß", "́", "\xa0", "\x85", "\x1c", "\t", "\r\n", "  ", " ", "\n",
        "'s", "'S", "'", "<|endoftext|>", "<|", "<s>", "1", "²", "½", "中", "\U0001f600", "‍", "\xad", "\0",
        "the ", "of", "ing ", " ", "ﬁ", "▁", "-", "...", "don't ", "Straße ", "<0x0A>"]
SCHEMA = "doc_id long, text string, row string, n_tokens string"


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    mixed = ["".join(rng.choices(BITS, k=rng.randint(1, 40))) for _ in range(400)]
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(3000)]
    return [None, "", " ", "The end.", *mixed, " ".join(words), "ab" * 20_000, "blank" + " " * 120_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a repeated row and with extra columns whose names the operators use themselves."""
    rows = [(i, t, "r", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


def test_counts_equal_the_library(spark, docs, texts):
    path = folder("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(docs, path).select("row.doc_id", "n_bytes", "n_tokens").collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
            for i, t in enumerate(texts)]
    assert sorted(map(tuple, rows)) == sorted([*want, want[3]])
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_whole_words_are_single_tokens():
    with open(folder("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    whole, library = token_counts.whole_words(definition), Tokenizer.from_str(definition)
    assert {"the", "of", "."} <= whole and len(whole) > 30_000
    assert all(len(library.encode(w, add_special_tokens=False).ids) == 1 for w in whole)


def test_runs_merged_together_keep_their_own_ids():
    with open(folder("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    merger, library = word_merges.WordMerger(definition), Tokenizer.from_str(definition)
    signs, rng = "aAbeinst'sSİıßÉ019.,;-<|>_", random.Random(6)
    runs = ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(5000)]
    runs = ["", *filter(word_merges.is_plain, [*runs, "it's", "a" * 5000])]
    ids, stops = merger.merge_runs(runs)
    got = [ids[a:b].tolist() for a, b in zip([0, *stops], stops)]
    assert got == [library.encode(run, add_special_tokens=False).ids for run in runs]
    assert not any(map(word_merges.is_plain, ["a b", "a\tb", "\x7f", "中", "<|endoftext|>"]))


def spelled_groups(*sides):
    """Groups of two token sequences, each a list of (id, bytes): cut wherever both have spelled the same."""
    ends = [list(itertools.accumulate(len(x) for _, x in side)) for side in sides]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for k, side in enumerate(sides):
        for (i, _), end in zip(side, ends[k]):
            groups[bisect_left(cuts, end)][k].append(i)
    return groups


def test_alignment_equals_a_plain_one(spark, docs, texts, tmp_path):
    paths = folder("byte_bpe_50k.json"), folder("piece_bpe_32k.model")
    library = Tokenizer.from_file(paths[0])
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    letters = token_alignment.byte_letters()
    spell_a = {i: bytes(letters[c] for c in t) for t, i in library.get_vocab().items() if i < 50_256}
    want, links = {}, {}
    for i, text in enumerate(texts):
        a = [(x, spell_a[x]) for x in library.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(x, bytes([int(pieces.id_to_piece(x)[3:5], 16)]) if pieces.is_byte(x) else
              pieces.id_to_piece(x).replace("▁", " ").encode()) for x in pieces.encode(text or "")]
        if not text or b"".join(x for _, x in b) != (" " + text).encode():
            a = b = []
        groups, links[i] = spelled_groups(a, b), Counter()
        ends = [list(itertools.accumulate((len(x) for _, x in side), initial=0)) for side in (a, b)]
        k = 0
        for j in range(len(a)):
            while k < len(b) and ends[1][k + 1] <= ends[0][j]:
                k += 1
            for m in itertools.count(k):
                if m >= len(b) or ends[1][m] >= ends[0][j + 1]:
                    break
                links[i][a[j][0], b[m][0]] += 1
        want[i] = (len(a), len(b), len(groups), links[i].total(),
                   ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
    total = sum([*links.values(), links[3]], Counter())   # one row is there twice
    best = Counter()
    for (_, y), n in total.items():
        best[y] = max(best[y], n)
    for i, found in links.items():
        want[i] += (sum(n for pair, n in found.items() if total[pair] == best[pair[1]]),
                    sum(n * total[pair] for pair, n in found.items()))
    path = str(tmp_path / "aligned")
    token_alignment.align_tokens(docs, *paths).write.parquet(path)
    rows = token_alignment.score_links(spark.read.parquet(path)).select(
        "row.doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()
    assert len(rows) == len(texts) + 1 and sum(w[0] > 0 for w in want.values()) > 200
    for row in rows:
        assert tuple(row)[1:] == want[row.doc_id], texts[row.doc_id][:80]
    none = token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *paths)
    assert token_alignment.score_links(none).count() == 0


def test_long_texts_walk_in_lanes(monkeypatch):
    with open(folder("byte_bpe_50k.json"), encoding="utf-8") as f, open(folder("piece_bpe_32k.model"), "rb") as g:
        aligner = token_alignment.Aligner(f.read(), g.read())
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdeinorst", k=6)) for _ in range(n)) for n in (1, 40, 900, 2)]
    whole = aligner.align(texts)
    monkeypatch.setattr(token_alignment, "LANE", 7)
    assert aligner.align(texts) == whole


def plain_repair(marks):
    """The cheapest edits, first by letters, from a search over (turns read, role initials written)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, written = heapq.heappop(heap)
        if (i, written) in done or not re.fullmatch("s?(ua)*u?", written):
            continue
        done.add((i, written))
        if i == len(marks) and re.fullmatch("(s?(ua)+)?", written):
            return cost, audit
        steps = [(2, "I", i, written + x) for x in "ua"] if len(written) < len(marks) + 3 else []
        if i < len(marks):
            steps.append((3, "D", i + 1, written))
            if marks[i] != "-":
                cut = marks[i].isupper()
                steps += [(cut, "K", i + 1, written + marks[i].lower()), *[(2 + cut, "R", i + 1, written + x) for x in "ua"]]
        for extra, letter, j, after in steps:
            heapq.heappush(heap, (cost + extra, audit + letter, j, after))


def test_edits_equal_a_full_search():
    rng = random.Random(2)
    short = ["".join(m) for k in range(4) for m in itertools.product("suaxUA-", repeat=k)]
    for marks in short + ["".join(rng.choices("suaxSUA-", k=6)) for _ in range(40)]:
        assert conversation_repair.cheapest_edits(marks) == plain_repair(marks), marks


# Turns made up for the test: conversation, turn, role, text.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 4, "assistant", " \t"), (2, 4, "assistant", " \t"),
    (3, 5, None, None), (None, None, "assistant", "Lost."), (None, 1, "user", "Why?"), (None, 1, "user", "Why?"),
]


def test_repaired_conversations(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, plan string")
    plan = conversation_repair.plan_repairs(turns)
    assert {r.conv_id: tuple(r)[1:] for r in plan.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 2, 0, 1, 2, 9, "KRDD"), 3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 1, 0, 1, 7, "IKKDI")}
    said = {}
    for r in conversation_repair.repaired_turns(turns, plan).orderBy("conv_id", "place").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    assert said == {
        1: [("system", "Be kind."), ("user", "Hello there."), ("assistant", "Hi!")],
        2: [("user", "One."), ("assistant", "Two")],
        None: [("user", ""), ("assistant", "Lost."), ("user", "Why?"), ("assistant", "")]}
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repair.repaired_digests(turns, plan).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said.get(c, [])).encode()).hexdigest()
                       for c in (1, 2, 3, None)}
    none = turns.where(F.lit(False))
    assert conversation_repair.repaired_digests(none, conversation_repair.plan_repairs(none)).count() == 0
