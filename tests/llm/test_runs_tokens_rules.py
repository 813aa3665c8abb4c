"""Periodic runs, aligned tokens and quality rules against plain versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from quizlens.llm import periodic_runs, quality_rules, token_alignment
from quizlens.llm.byte_bpe import read_vocabulary

ODD = [None, "", " \n ", "one", "é" * 3000, "a " * 5000, "x y z", "▁ <0x41> <s> <unk> ﬁ  two"]
WORDS = r"[^\x20\x09-\x0D]+"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")


def repeating_texts(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(6)):
            words += [rng.choice("abcB") for _ in range(rng.randrange(1, 6))] * rng.randrange(1, 8)
            words = words[: len(words) - rng.randrange(3)]
        yield " ".join(words)


def plain_runs(words):
    """Every stretch whose words repeat after q words, for each q, if no divisor of q does as well."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        first = 0
        while first + q < len(words):
            last = first
            while last + q < len(words) and words[last] == words[last + q]:
                last += 1
            length = last - first + q
            smaller = any(all(words[i] == words[i + d] for i in range(first, first + length - d)) for d in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((first, length, q))
            first = last + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_plain_search(spark):
    texts = [*ODD, *repeating_texts(400, seed=4)]
    found = periodic_runs.find_runs(documents(spark, texts))
    summaries = {r.doc_id: r for r in periodic_runs.summarize_runs(found).collect()}
    for row in found.collect():
        words = re.findall(WORDS, texts[row.doc_id] or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{a},{b},{c}\n" for a, b, c in runs), kept)]
        assert tuple(summaries[row.doc_id])[1:] == (len(runs), *((*best, 1000 * best[1] // best[2]) if best else [None] * 4), *digests)
    assert periodic_runs.summarize_runs(periodic_runs.find_runs(documents(spark, []).where("doc_id < 0"))).count() == 0


def plain_alignment(text, a_codec, a_bytes, b_codec):
    """Ids of both tokenizers in groups that end together, found by walking along both."""
    a, b = a_codec.encode(" " + text, add_special_tokens=False).ids, b_codec.encode(text)
    a_spelled = [a_bytes(a_codec.id_to_token(i)) for i in a]
    b_spelled = [bytes([int(p[3:5], 16)]) if b_codec.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_codec.id_to_piece(i)]]
    if not text or not b"".join(a_spelled) == b"".join(b_spelled) == f" {text}".encode():
        return [], [], []
    groups, i, j, x, y, left, right = [], 0, 0, 0, 0, [], []
    while i < len(a) or j < len(b):
        if x <= y and i < len(a):
            left.append(a[i])
            x, i = x + len(a_spelled[i]), i + 1
        else:
            right.append(b[j])
            y, j = y + len(b_spelled[j]), j + 1
        if x == y and left and right:
            groups.append((left, right))
            left, right = [], []
    return a, b, groups


def test_alignment_matches_a_walk_along_both_tokenizers(spark):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    a_codec = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_codec.encode_special_tokens = True
    b_codec = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))
    # byte-level vocabularies write the bytes that are no visible Latin-1 characters as code points from 256 on
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    rng = random.Random(9)
    bits = ["'", "s", " ", "  ", "\n", "\t", "12", "é", "漢字", "!", "<|endoftext|>", "😀", "the", " of", "tion", "▁", "</s>"]
    texts = [*ODD, *("".join(rng.choices(bits, k=rng.randrange(25))) for _ in range(800))]
    walks = [plain_alignment(t or "", a_codec, lambda token: bytes(letters[c] for c in token), b_codec) for t in texts]
    counts = Counter((left[-1], right[-1]) for _, _, groups in walks for left, right in groups)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}

    aligned = token_alignment.align_tokens(documents(spark, texts), read_vocabulary(), token_alignment.read_pieces())
    for row in token_alignment.rate_links(aligned, token_alignment.link_counts(aligned)).collect():
        a, b, groups = walks[row.doc_id]
        links = [(left[-1], right[-1]) for left, right in groups]
        assert row.groups == ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(groups))
        assert (row.n_best, row.count_sum) == (sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
    empty = aligned.where("doc_id < 0")
    assert token_alignment.rate_links(empty, token_alignment.link_counts(empty)).count() == 0


def test_quality_rules_match_plain_counts(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choice("the cat sat on a mat and saw some small birds fly".split()) for _ in range(60)) for _ in range(30)]
    junk = [" ".join(f"{rng.choice(['buy', 'win', 'now', 'cash'])}$$" for _ in range(60)) for _ in range(10)]
    texts = [*good, *junk, *ODD, *repeating_texts(100, seed=8), "a b c\n\na b c\n \n#d | e\na b c", "same line here\n" * 9]
    docs = documents(spark, texts)
    trusted = docs.where("doc_id < 20").select("doc_id")
    rows = quality_rules.judge_documents(docs, quality_rules.learn_weights(docs, trusted)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(WORDS, text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)})
        lines = [line for line in text.split("\n") if re.search(WORDS, line)]
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert row.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert row.kept is False or not row.base_failed
    assert all(row.kept == (row.doc_id < 30) for row in rows if row.doc_id < 40 and not row.base_failed)
    assert all(row.score > 0 for row in rows if row.doc_id < 30)
    without = quality_rules.judge_documents(docs, quality_rules.learn_weights(docs, trusted.limit(0))).collect()
    assert all(row.score == 0 and row.kept != row.base_failed for row in without)
    assert quality_rules.judge_documents(docs.where("doc_id < 0"), quality_rules.learn_weights(docs.where("doc_id < 0"), trusted)).count() == 0
