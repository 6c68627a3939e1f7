"""Resampling, language-model scores and token alignment against plain versions on small odd tables."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import alignment, ngram_trie

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    return words, words + [" ".join(pair) for pair in zip(words, words[1:])]


def plain_resampling(docs, target, percent, least, seed):
    bucket = lambda f: crc32(f.encode()) % 10_000
    s, t = (Counter(bucket(f) for text in texts for f in plain_features(text)[1]) for texts in ([x for _, x in docs], target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows = []
    for doc_id, text in docs:
        words, features = plain_features(text)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(features), weight, score, len(words) >= least))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = order[: percent * len(order) // 100]
    ranks = defaultdict(list)
    for rank, row in enumerate(drawn, 1):
        ranks[row].append(rank)
    return Counter((*r[:4], ranks[r].pop() if ranks[r] else None) for r in rows)


def plain_scores(train, texts, prior):
    split = lambda text: [w.translate(ASCII_LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
    counts, pairs = Counter(), Counter()
    for text in train:
        found = split(text)
        counts.update(found)
        pairs.update(zip([None, *found], found))
    total, distinct = sum(counts.values()), len(counts)
    out = []
    for text in texts:
        found, base, score = split(text), 0.0, 0.0
        for before, word in zip([None, *found], found):
            alone = (counts[word] + 0.1) / (total + 0.1 * (distinct + 1))
            base += math.log10(alone)
            score += math.log10((pairs[before, word] + prior * alone) / (counts[before] + prior))
        out.append((len(found), sum(counts[w] > 0 for w in found), base, score))
    return out


def test_monotone_sequences_answer_as_sorted_arrays():
    draw = np.random.default_rng(3)
    cases = [np.unique(draw.integers(0, top, size)) for size, top in ((1, 1), (1, 10**12), (300, 10**4), (4_000, 10**15), (3_000, 1_001))]
    cases.append(np.concatenate([np.arange(300), 10**9 + np.arange(0, 10**6, 5000), [10**12]]))  # dense runs and wide gaps
    for values in cases:
        top = int(values[-1]) + 1
        sequence = ngram_trie.EliasFano(ngram_trie.EliasFano.parts(values, "v"), "v")
        assert (sequence.get(np.arange(len(values))) == values).all()
        asked = np.concatenate([values, values + 1, np.maximum(values - 1, 0), draw.integers(0, 2 * top + 2, 200), [0, 2**60]])
        at, exact = sequence.successor(asked)
        assert (at == np.searchsorted(values, asked)).all() and (exact == np.isin(asked, values)).all()
        for one, other in zip(sequence.after(np.arange(len(values) - 1)), (values[:-1], values[1:])):
            assert (one == other).all()


def plain_links(text, first, second):
    """Tokens of both sides with their byte ranges, compared pair by pair."""
    if not text:
        return [], [], [], ""
    library, pieces = Tokenizer.from_file(BYTES), second.library
    library.encode_special_tokens = True
    sides = []
    for which, ids in ((first, library.encode(" " + text, add_special_tokens=False).ids), (second, pieces.encode(text))):
        at, rows = 0, []
        for i in ids:
            rows.append((i, at, at := at + len(which.tokens[i])))
        if b"".join(which.tokens[i] for i in ids) != b" " + text.encode():
            return [], [], [], ""
        sides.append(rows)
    a, b = sides
    links = [(x[0], y[0]) for x in a for y in b if max(x[1], y[1]) < min(x[2], y[2])]
    cuts = [0, *sorted({x[2] for x in a} & {y[2] for y in b})]
    inside = lambda rows, start, end: ",".join(str(i) for i, s, e in rows if start <= s and e <= end)
    return a, b, links, ";".join(f"{inside(a, s, e)}|{inside(b, s, e)}" for s, e in zip(cuts, cuts[1:]))


def test_token_links_as_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "AT_A_TIME", 60)
    draw = random.Random(5)
    letters = ["the", "re", "ing", " ", "  ", "\n", "é", "ß", "\U0001f600", "中文", "<|endoftext|>", "<s>", "<0x41>", "▁", "ﬁ", "0", "9.5", "'s", "\x00", "\t"]
    texts = [None, "", " ", "a", "twice", "twice", *("".join(draw.choices(letters, k=draw.randrange(1, 30))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    first, second = alignment.side(BYTES), alignment.side(PIECES)
    plain = [plain_links(t, first, second) for t in texts]
    counts = Counter(pair for *_, links, _ in plain for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for rows in (alignment.PAIR_ROWS, 0):  # sent to all executors, and shuffled
        monkeypatch.setattr(alignment, "PAIR_ROWS", rows)
        found = {r.doc_id: r for r in alignment.token_links(docs, BYTES, PIECES).collect()}
        assert len(found) == len(texts)
        for i, (a, b, links, groups) in enumerate(plain):
            want = (len(a), len(b), groups.count("|"), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
            assert tuple(found[i])[1:7] == want
            assert found[i].groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert sum(bool(p[0]) for p in plain) > 20
    assert alignment.token_links(docs.limit(0), BYTES, PIECES).count() == 0
