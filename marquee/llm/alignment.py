"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes into tokens.  Whenever two tokens overlap, the one that starts later
starts inside the other; so an as-of join of each side's starts to the other side finds every overlap.
Where both start together, a new group of tokens begins that holds the same bytes on both sides.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.bpe import byte_alphabet
from marquee.llm.frames import small_side
from marquee.session import stored

#: Characters of text that are aligned at a time; a longer text is aligned by itself.
AT_A_TIME = 400_000
#: Parts of texts whose tokens a task remembers; the memory is emptied when full.
KNOWN_PARTS = 800_000
#: Unknown parts that go to a tokenizer as one text.
RUN = 500
#: A table of at most so many linked pairs of ids is sent to every executor (some 50 MB); a larger one is shuffled.
PAIR_ROWS = 2_000_000
_SEPARATORS = (",", "|", ";")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_WIDE_SPACE = re.compile(r"\s ")


def parts(text: str) -> list[str]:
    """The text cut before each space that follows a word, without these spaces and the one put before the text.

    No token of either kind of vocabulary reaches from a word over the space behind it.
    """
    whole = " " + text
    return [part[1:] for part in _BEFORE_SPACE.split(whole)] if _WIDE_SPACE.search(whole) else text.split(" ")


class _Numbers:
    """An array that grows at its end."""

    def __init__(self):
        self.room, self.size = np.zeros(1 << 16, np.int64), 0

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.room):
            self.room = np.concatenate([self.room[: self.size], np.zeros(max(end, 2 * self.size) - self.size, np.int64)])
        self.room[self.size : end] = values
        self.size = end


class Side:
    """One tokenizer: the bytes that each id stands for, and the ids of the parts of texts seen so far."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.spelled = np.array([f"{i}{mark}" for i in range(len(tokens)) for mark in _SEPARATORS], object)
        self.forget()

    def forget(self) -> None:
        self.ids, self.starts, self.counts = _Numbers(), _Numbers(), _Numbers()

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        """What the library gives for these texts, with a space before each."""
        raise NotImplementedError

    def learn(self, new: list[str]) -> None:
        """Remember the ids of further parts; a part that the tokenizer changes gets -1 alone."""
        runs: list[list[str]] = [[]]
        for part in new:
            runs[-1].append(part)
            if len(runs[-1]) == RUN or not part or part[-1].isspace():
                runs.append([])  # the space behind white space would join it
        found, counts = [], []
        for run, ids in zip(runs, self.library_ids([" ".join(run) for run in runs if run])):
            sizes = [len(part.encode()) + 1 for part in run]
            if b"".join(map(self.tokens.__getitem__, ids)) == b" " + " ".join(run).encode():
                ends = np.searchsorted(self.sizes[ids].cumsum(), np.cumsum(sizes)) + 1
                found.append(np.array(ids, np.int64))
                counts.append(np.diff(ends, prepend=0))
                continue
            for part, ids in zip(run, self.library_ids(run)):
                same = b"".join(map(self.tokens.__getitem__, ids)) == b" " + part.encode()
                found.append(np.array(ids if same else [-1], np.int64))
                counts.append(np.array([len(found[-1])]))
        if found:
            sizes = np.concatenate(counts)
            self.starts.extend(self.ids.size + sizes.cumsum() - sizes)
            self.counts.extend(sizes)
            self.ids.extend(np.concatenate(found))

    def encode(self, at: np.ndarray, text: np.ndarray) -> pd.DataFrame:
        """One row per token (text and id) of the remembered parts ``at``, which follow each other in these texts."""
        size = self.counts.room[at]
        place = np.repeat(self.starts.room[at] - (size.cumsum() - size), size) + np.arange(size.sum())
        return pd.DataFrame({"text": np.repeat(text, size), "id": self.ids.room[place]})


class Pair:
    """Two tokenizers that remember the same parts of texts."""

    def __init__(self, first: Side, second: Side):
        self.sides, self.known = (first, second), {}

    def encode(self, texts: list[str]) -> list[pd.DataFrame]:
        """Of both sides, one row per token: text, id and first byte.  Texts that one side can't restore have none."""
        cut = [parts(text) if text else [] for text in texts]
        every = list(itertools.chain.from_iterable(cut))
        distinct = dict.fromkeys(every)
        new = [part for part in distinct if part not in self.known]
        if len(self.known) + len(new) > KNOWN_PARTS or not self.known:
            self.known, new = {}, list(distinct)
            for which in self.sides:
                which.forget()
        self.known.update(zip(new, itertools.count(len(self.known))))
        at = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
        text = np.repeat(np.arange(len(cut)), list(map(len, cut)))
        for which in self.sides:
            which.learn(new)
        found = [which.encode(at, text) for which in self.sides]
        changed = np.unique(np.concatenate([rows["text"][rows["id"] < 0] for rows in found]))
        if len(changed):
            found = [rows[~rows["text"].isin(changed)].reset_index(drop=True) for rows in found]
        for which, rows in zip(self.sides, found):
            size = which.sizes[rows["id"].to_numpy()]
            rows["start"] = size.cumsum() - size
        return found


class ByteLevel(Side):
    """A byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True  # their names in a text are text
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        code = {c: b for b, c in enumerate(byte_alphabet())}
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for name, i in vocabulary.items():
            tokens[i] = bytes(code[c] for c in name) if all(c in code for c in name) else name.encode()
        super().__init__(tokens)

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class Pieces(Side):
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        super().__init__([bytes([int(n[3:-1], 16)]) if self.library.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


def side(path: str) -> Side:
    """The tokenizer of a vocabulary file, told by its ending."""
    return (ByteLevel if path.endswith(".json") else Pieces)(path)


@functools.lru_cache(1)
def pair(first: str, second: str) -> Pair:
    return Pair(side(first), side(second))


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """All overlapping tokens as (text, a, b), and for both sides whether each token begins a group."""
    keys = [side[["start", "text"]] for side in (a, b)]
    numbered = [side.assign(at=np.arange(len(side))) for side in keys]
    in_b = pd.merge_asof(keys[0], numbered[1], on="start", by="text")["at"].to_numpy(np.int64)
    in_a = pd.merge_asof(keys[1], numbered[0], on="start", by="text")["at"].to_numpy(np.int64)
    start_a, start_b, id_a, id_b = (side[name].to_numpy() for name in ("start", "id") for side in (a, b))
    begins_a, begins_b = start_b[in_b] == start_a, start_a[in_a] == start_b
    later = ~begins_b  # tokens that start together were found from the first side
    links = pd.DataFrame({
        "text": np.concatenate([a["text"], b["text"].to_numpy()[later]]),
        "a": np.concatenate([id_a, id_a[in_a[later]]]),
        "b": np.concatenate([id_b[in_b], id_b[later]]),
    })
    return links, begins_a, begins_b


def _groups(a: pd.DataFrame, b: pd.DataFrame, begins_a: np.ndarray, begins_b: np.ndarray, sides: tuple[Side, Side], texts: int) -> list[str]:
    """Each text's groups, as ids of both sides: a1,a2|b1;a3|b2,b3."""
    place = np.concatenate([2 * begins_a.cumsum(), 2 * begins_b.cumsum() + 1])  # by group, first side first
    order = place.argsort(kind="stable")
    place, last = place[order], np.ones(len(order), bool)
    last[:-1] = place[1:] != place[:-1]
    mark = np.where(last, 1 + place % 2, 0)
    from_b = order >= len(a)
    ids = np.concatenate([a["id"], b["id"]])[order]
    spelled = np.empty(len(ids), object)
    for which, chosen in zip(sides, (~from_b, from_b)):
        spelled[chosen] = which.spelled[ids[chosen] * len(_SEPARATORS) + mark[chosen]]
    ends = np.cumsum(np.bincount(a["text"], minlength=texts) + np.bincount(b["text"], minlength=texts)).tolist()
    listed = spelled.tolist()
    return ["".join(listed[start:end])[:-1] for start, end in zip([0, *ends], ends)]


RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, times array<int>"
_KIND = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                   ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])


def align(texts: list[str], tokenizers: Pair) -> pa.Array:
    """Each text's numbers of tokens, groups and links, its groups' digest, and its distinct linked pairs.

    A pair is a * (size of the second vocabulary) + b.  A text that one side can't restore has no tokens.
    """
    first, second = sides = tokenizers.sides
    a, b = tokenizers.encode(texts)
    links, begins_a, begins_b = overlaps(a, b)
    count = lambda rows: pa.array(np.bincount(rows, minlength=len(texts)), pa.int64())
    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in _groups(a, b, begins_a, begins_b, sides, len(texts))]
    width = len(first.tokens) * len(second.tokens)
    keys, times = np.unique(links["text"].to_numpy() * width + links["a"].to_numpy() * len(second.tokens) + links["b"].to_numpy(), return_counts=True)
    ends = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * width), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in ((keys % width).astype(np.int32), times.astype(np.int32))]
    columns = [count(a["text"]), count(b["text"]), count(a["text"][begins_a]), count(links["text"]), pa.array(digests, pa.string()), *lists]
    return pa.StructArray.from_arrays(columns, fields=list(_KIND))


def aligned(text: Column, first: str, second: str) -> Column:
    """``align`` for a column of whole texts; ``first`` and ``second`` are vocabulary files that every executor can open."""

    def batches_aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers = pair(first, second)
        for batch in batches:
            done, held, size = [], [], 0
            for text in batch.to_pylist():
                if held and size + len(text or "") > AT_A_TIME:
                    done.append(align(held, tokenizers))
                    held, size = [], 0
                held.append(text or "")
                size += len(held[-1])
            yield pa.concat_arrays([*done, align(held, tokenizers)])

    batches_aligned.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(batches_aligned, RESULT)(text)


def token_links(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links are in all documents.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair of ids stands in the most documents
    for its first id), count_sum (over links, the number of documents that hold the pair) and groups_sha256.
    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an empty digest.
    Repeated rows count one by one; other columns are ignored.
    """
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), aligned(F.col("text"), first, second).alias("found"))
    rows = stored(rows.select("doc_id", "row", "found.*"), "token-links")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    # a first id has at most as many pairs as the second vocabulary has ids
    of_first = Window.partitionBy(F.floor(F.col("pair") / len(pair(first, second).sides[1].tokens)))
    counts = stored(counts.select(F.col("pair").cast("long").alias("pair"), "n", (F.col("n") == F.max("n").over(of_first)).alias("best")), "pair-counts")
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").cast("long").alias("pair"), F.col("l.times").alias("times"))
    usual = links.join(small_side(counts, PAIR_ROWS), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    known = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return rows.join(usual, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", known("n_best"), known("count_sum"), "groups_sha256")
