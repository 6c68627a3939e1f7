"""Language-model scores from a trie of word pairs that grows with the corpus and is read through mapped files.

The trie has two levels.  The first holds each word of the training texts with its count.  The second holds
each pair of neighbours: for every first word, a pointer to its successors, their numbers in rising order,
and each pair's smoothed probability in sixteen bits.  Contexts, pointers and successors are monotone
sequences in Elias-Fano form.  Both levels are cut into shards by hash; a task maps the shard files into
memory, so it loads only the pages that it reads, however large the model is.
"""

from __future__ import annotations

import functools
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import scratch_path

#: The end of a text, which no word equals.  It also stands before the first word.
END = b""
#: What a word adds to each count, so that unknown words have a probability.
ADDED = 0.1
#: How many occurrences the probability without context weighs among the successors of a word.
PRIOR = 300.0
#: Steps of the stored logarithms.
STEPS = 2048
#: Distinct words or pairs that a task holds before it passes their counts on.
HELD = 2_000_000
#: Sums that travel in one row.
PACKED = 4096
_U = np.uint64
#: Turns the order of unsigned numbers into that of signed ones.
_SIGN = _U(1 << 63)


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text between white space, A-Z in lower case, and its end."""
    return [*(text or b"").lower().split(), END]


# ---- monotone sequences -----------------------------------------------------------------


def _select(words: np.ndarray, before: np.ndarray, nth: np.ndarray, ones: bool) -> np.ndarray:
    """Position of each ``nth`` set (or unset) bit; ``before`` counts those before each 64-bit word."""
    at = np.searchsorted(before, nth, side="right") - 1
    left = (nth - before[at]).astype(_U)
    word = words[at] if ones else ~words[at]
    inside = np.zeros(len(at), _U)
    for half in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count((word >> inside) & _U((1 << half) - 1)).astype(_U)
        skip = left >= low
        left -= np.where(skip, low, _U(0))
        inside += np.where(skip, _U(half), _U(0))
    return at * 64 + inside.astype(np.int64)


def _window(words: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The 64 bits from each position on."""
    word, shift = start >> 6, (start & 63).astype(_U)
    # a shift by 64 is undefined, so the next word moves in two steps
    return (words[word] >> shift) | ((words[np.minimum(word + 1, len(words) - 1)] << _U(1)) << (_U(63) - shift))


def _run(window: np.ndarray) -> np.ndarray:
    """How many set bits each window begins with."""
    return np.bitwise_count(window & ~(window + _U(1))).astype(np.int64)


class EliasFano:
    """A strictly rising sequence of numbers: the low bits of each as they are, the high bits in unary."""

    def __init__(self, parts: dict[str, np.ndarray], name: str):
        self.low, self.high, self.ones, self.zeros, size = (parts[f"{name}.{p}"] for p in ("low", "high", "ones", "zeros", "size"))
        self.length, self.bits = map(int, size)

    @staticmethod
    def parts(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        """The arrays to store for ``values``."""
        values, n = values.astype(np.int64), len(values)
        top = int(values[-1]) if n else 0
        bits = max((top // max(n, 1)).bit_length() - 1, 0)
        low = np.zeros(n * bits // 64 + 2, _U)
        offset = np.arange(n) * bits
        word, shift = offset >> 6, (offset & 63).astype(_U)
        kept = (values & ((1 << bits) - 1)).astype(_U)
        np.bitwise_or.at(low, word, kept << shift)
        spilled = shift + _U(bits) > 64
        np.bitwise_or.at(low, word[spilled] + 1, kept[spilled] >> (_U(64) - shift[spilled]))
        place = (values >> bits) + np.arange(n)
        high = np.zeros(((top >> bits) + n) // 64 + 2, _U)
        np.bitwise_or.at(high, place >> 6, _U(1) << (place & 63).astype(_U))
        ones = np.concatenate([[0], np.bitwise_count(high).astype(np.int64).cumsum()[:-1]])
        zeros = np.arange(len(high)) * 64 - ones
        return {f"{name}.low": low, f"{name}.high": high, f"{name}.ones": ones, f"{name}.zeros": zeros, f"{name}.size": np.array([n, bits])}

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(at), np.int64)
        return (_window(self.low, at * self.bits) & _U((1 << self.bits) - 1)).astype(np.int64)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these positions."""
        return ((_select(self.high, self.ones, at, True) - at) << self.bits) | self._low(at)

    def after(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers at these positions and at the ones behind them."""
        place = _select(self.high, self.ones, at, True)
        gap = _run(~_window(self.high, place + 1))
        beyond = gap >= 64
        step = np.where(beyond, 0, gap)
        if beyond.any():
            step[beyond] = _select(self.high, self.ones, at[beyond] + 1, True) - place[beyond] - 1
        high = place - at
        return (high << self.bits) | self._low(at), ((high + step) << self.bits) | self._low(at + 1)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first number that is at least each of ``values``, and whether it equals it.

        The position is the length where no number is large enough.
        """
        if not self.length:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        last = int(self.zeros[-1]) - 1  # no number has such high bits
        high = np.minimum(values >> self.bits, last)
        place = np.where(high > 0, _select(self.high, self.zeros, np.maximum(high - 1, 0), False), -1)
        start = place - high + 1
        size = _run(_window(self.high, place + 1))  # numbers with these high bits
        many = size >= 64
        if many.any():
            size[many] = _select(self.high, self.zeros, high[many], False) - high[many] - start[many]
        end = start + size
        low, stop = values & ((1 << self.bits) - 1), end
        while (open_ := start < end).any():
            middle = (start + end) >> 1
            less = open_ & (self._low(np.minimum(middle, self.length - 1)) < low)
            start, end = np.where(less, middle + 1, start), np.where(open_ & ~less, middle, end)
        return start, (start < stop) & (self._low(np.minimum(start, self.length - 1)) == low)


# ---- files of arrays --------------------------------------------------------------------


def _save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to a new file of their own, so that a repeated task disturbs nobody."""
    path = f"{folder}/{uuid.uuid4().hex}.arrow"
    batch = pa.record_batch({name: pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a)) for name, a in arrays.items()})
    with pa.OSFile(path, "wb") as file, pa.ipc.new_file(file, batch.schema) as out:
        out.write_batch(batch)
    return path


@functools.lru_cache(4096)
def _mapped(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory."""
    batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    return {name: batch.column(name).values.to_numpy() for name in batch.schema.names}


def _folder(spark: SparkSession) -> str:
    """A new folder that all executors share, as a path to open."""
    path = scratch_path(spark, "language-model")
    local = re.sub(r"^file:/+", "/", path)
    if not local.startswith("/"):
        raise ValueError(f"spark.checkpoint.dir must be a folder mounted on every machine to hold a language model, not {path}")
    spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(spark._jvm.org.apache.hadoop.fs.Path(path))
    return local


# ---- the model --------------------------------------------------------------------------


def _part(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash."""
    return ((keys >> _U(32)) * _U(shards) >> _U(32)).astype(np.int64)


def _pair_part(context: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
    mixed = (context.astype(_U) * _U(0x9E3779B97F4A7C15)) ^ (word.astype(_U) * _U(0xC2B2AE3D27D4EB4F))
    return _part((mixed ^ (mixed >> _U(29))) * _U(0xBF58476D1CE4E5B9), shards)


@dataclass
class Vocabulary:
    """The words' level: per shard its file and the number of words in the shards before it."""

    files: list[str | None]
    offsets: np.ndarray
    words: int
    total: int

    def distinct(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each distinct word, -1 for unknown ones, and which of them stands at each place."""
        places = dict.fromkeys(found)
        keys = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in places), _U, len(places))
        out, order = np.full(len(keys), -1), keys.argsort()
        keys = keys[order]
        cuts = np.searchsorted(_part(keys, len(self.files)), np.arange(len(self.files) + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            if self.files[shard]:
                known, asked = _mapped(self.files[shard])["keys"], keys[cuts[shard] : cuts[shard + 1]]
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                out[order[cuts[shard] : cuts[shard + 1]]] = np.where(known[at] == asked, self.offsets[shard] + at, -1)
        places = dict(zip(places, range(len(places))))
        return out, np.fromiter(map(places.__getitem__, found), np.int64, len(found))

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """How often each word stands in the training texts; 0 for -1."""
        distinct, back = np.unique(ids, return_inverse=True)
        out, cuts = np.zeros(len(distinct), np.int64), np.searchsorted(distinct, [*self.offsets, self.words])
        for shard in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[shard], cuts[shard + 1])
            out[own] = _mapped(self.files[shard])["counts"][distinct[own] - self.offsets[shard]]
        return out[back]

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words of these counts without context; unknown words share that of one word."""
        return (counts + ADDED) / (self.total + ADDED * (self.words + 1))


def _pairs_level(context: np.ndarray, word: np.ndarray, scores: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of one shard of pairs, in order of context and word.

    The successors of each context start again from low numbers; adding the last successor of the
    context before makes one rising sequence of all, and the pointers tell what was added.
    """
    start = np.flatnonzero(np.diff(context, prepend=-1))
    pointers = np.append(start, len(context))
    base = np.cumsum(np.append(0, word[pointers[1:] - 1] + 1))[:-1]
    return {
        **EliasFano.parts(context[start], "contexts"),
        **EliasFano.parts(pointers, "pointers"),
        **EliasFano.parts(np.repeat(base, np.diff(pointers)) + word, "successors"),
        "scores": np.clip(np.round(-STEPS * scores), 0, 65535).astype(np.uint16),
    }


def _search(level: dict[str, np.ndarray], context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """log10 of the probability of each pair in its shard, NaN where the pair isn't there."""
    contexts, pointers, successors = (EliasFano(level, name) for name in ("contexts", "pointers", "successors"))
    out = np.full(len(context), np.nan)
    node, known = contexts.successor(context)
    known = np.flatnonzero(known)
    start, end = pointers.after(node[known])
    base = np.where(start > 0, successors.get(np.maximum(start - 1, 0)) + 1, 0)
    at, hit = successors.successor(base + word[known])
    hit &= at < end
    out[known[hit]] = level["scores"][at[hit]] / -STEPS
    return out


@dataclass
class Model:
    """Both levels, and the weight of the probability without context."""

    vocabulary: Vocabulary
    files: list[str | None]
    prior: float

    def pair_scores(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 of each known pair's probability; NaN for unknown pairs."""
        out = np.full(len(context), np.nan)
        asked = np.flatnonzero((context >= 0) & (word >= 0))
        asked = asked[_order(context[asked], word[asked])]
        new = _changes(context[asked], word[asked])
        first = asked[new]  # each distinct pair is searched once
        part, found = _pair_part(context[first], word[first], len(self.files)), np.full(len(first), np.nan)
        dealt = part.argsort(kind="stable")
        cuts = np.searchsorted(part[dealt], np.arange(len(self.files) + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            if self.files[shard]:
                own = dealt[cuts[shard] : cuts[shard + 1]]
                found[own] = _search(_mapped(self.files[shard]), context[first[own]], word[first[own]])
        out[asked] = found[new.cumsum() - 1]
        return out

    def token_scores(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token: whether it is known, and log10 of its probability without and with the token before it.

        The first token stands behind an end.
        """
        ids, at = self.vocabulary.distinct([*found, END])
        counts = self.vocabulary.counts(ids)
        alone, unseen = np.log10(self.vocabulary.alone(counts)), np.log10(self.prior / (counts + self.prior))
        at, before = at[:-1], np.roll(at, 1)[:-1]
        pairs = self.pair_scores(ids[before], ids[at])
        return (counts > 0)[at], alone[at], np.where(np.isnan(pairs), alone[at] + unseen[before], pairs)


def _order(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The order by context, then word."""
    width = int(word.max(initial=0)) + 1
    if int(context.max(initial=0)) < 2**62 // width:
        return (context * width + word).argsort()
    return np.lexsort((word, context))


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _summed(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Distinct pairs in order, with the sum of their ``n``, as three rows of numbers."""
    order = _order(context, word)
    context, word, n = context[order], word[order], n[order]
    at = np.flatnonzero(_changes(context, word))
    return np.stack([context[at], word[at], np.add.reduceat(n, at) if len(at) else n])


def _dealt(part: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """Sums for several shards, some thousands packed into each row."""
    order = part.argsort(kind="stable")
    part, sums = part[order], sums[:, order]
    cuts = [*np.flatnonzero(_changes(part)), len(part)]
    pieces = [(start, min(start + PACKED, end)) for first, end in zip(cuts, cuts[1:]) for start in range(first, end, PACKED)]
    return pa.record_batch({
        "shard": pa.array([part[start] for start, _ in pieces], pa.int32()),
        "sums": pa.array([sums[:, start:end].tobytes() for start, end in pieces], pa.binary()),
    })


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The sums of each shard, from rows that are sorted by shard."""
    shard, held, size = -1, [], 0
    for batch in batches:
        for part, packed in zip(*(column.to_pylist() for column in batch.columns)):
            if part != shard:
                if held:
                    yield shard, _summed(*np.concatenate(held, axis=1))
                shard, held, size = part, [], 0
            held.append(np.frombuffer(packed, np.int64).reshape(3, -1))
            size += held[-1].shape[1]
            if size > max(HELD, 2 * held[0].shape[1]):
                held = [_summed(*np.concatenate(held, axis=1))]
                size = held[0].shape[1]
    if held:
        yield shard, _summed(*np.concatenate(held, axis=1))


def _written(rows: DataFrame, shards: int, folder: str, arrays: Callable[..., dict[str, np.ndarray]]) -> dict[int, tuple[str, int, int]]:
    """Write each shard's sums to a file; returns per shard the file, its distinct keys and their total."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, sums in _by_shard(batches):
            yield pa.record_batch({"shard": [shard], "file": [_save(folder, arrays(*sums))], "keys": [sums.shape[1]], "total": [int(sums[2].sum())]})

    dealt = rows.repartition(shards, "shard").sortWithinPartitions("shard")
    found = dealt.mapInArrow(write, "shard long, file string, keys long, total long").collect()  # a row per shard
    return {r["shard"]: (r["file"], r["keys"], r["total"]) for r in found}


def train(docs: DataFrame, prior: float = PRIOR) -> Model:
    """Learn from every text of ``docs``; null texts count as empty ones.

    The model's files lie in the checkpoint folder, which every machine must have mounted.
    """
    spark = docs.sparkSession
    folder, shards = _folder(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("text").cast("binary").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def rows() -> pa.RecordBatch:
            keys = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in found), _U, len(found))
            n = np.fromiter(found.values(), np.int64, len(found))
            return _dealt(_part(keys, shards), np.stack([np.zeros_like(n), (keys ^ _SIGN).view(np.int64), n]))

        for batch in batches:
            for text in batch.column(0):
                found.update(tokens(text.as_py()))
            if len(found) > HELD // 4:
                yield rows()
                found.clear()
        yield rows()

    def word_arrays(_: np.ndarray, keys: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        return {"keys": keys.view(_U) ^ _SIGN, "counts": n}

    level = _written(texts.mapInArrow(count_words, "shard int, sums binary"), shards, folder, word_arrays)
    files, words, totals = zip(*(level.get(shard, (None, 0, 0)) for shard in range(shards)))
    vocabulary = Vocabulary(list(files), np.cumsum([0, *words[:-1]]), sum(words), sum(totals))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            context, word = np.concatenate(held, axis=1)
            sums = _summed(context, word, np.ones_like(word))
            return _dealt(_pair_part(*sums[:2], shards), sums)

        for batch in batches:
            ids, at = vocabulary.distinct([t for text in batch.column(0) for t in tokens(text.as_py())])
            held.append(np.stack([np.roll(ids[at], 1), ids[at]]))  # each text ends with the end, which stands before the next
            size += len(at)
            if size > HELD:
                yield rows()
                held, size = [], 0
        if size:
            yield rows()

    def pair_arrays(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        alone = vocabulary.alone(vocabulary.counts(word))
        return _pairs_level(context, word, np.log10((n + prior * alone) / (vocabulary.counts(context) + prior)))

    level = _written(texts.mapInArrow(count_pairs, "shard int, sums binary"), shards, folder, pair_arrays)
    return Model(vocabulary, [level.get(shard, (None,))[0] for shard in range(shards)], prior)


def score(text: Column, model: Model) -> Column:
    """Of each whole text: n_tokens, n_known, and log10 of its probability word by word (base_score) and with contexts (score).

    A null or empty text is an end alone.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not len(batch):
                yield pa.array([], kind)
                continue
            split = [tokens(text.as_py()) for text in batch]
            sizes = np.array(list(map(len, split)))
            columns = model.token_scores([t for found in split for t in found])
            sums = [np.add.reduceat(c, sizes.cumsum() - sizes, dtype=kind) for c, kind in zip(columns, (np.int64, float, float))]
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *map(pa.array, sums)], fields=list(kind))

    scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scores, "n_tokens long, n_known long, base_score double, score double")(text.cast("binary"))
