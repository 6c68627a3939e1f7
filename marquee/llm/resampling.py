"""Importance resampling: draw the documents whose words and word pairs are likeliest in a target set.

Every word and every pair of neighbouring words falls into one of ``BUCKETS`` buckets by its checksum.
A bucket's gain compares its share of the target with its share of the documents; a document's weight is
its mean gain, and random noise by document id turns the order by weight into a weighted draw.

Most occurrences belong to few distinct words and pairs.  Their checksums are computed once and sent to
every task; the checksum of a rarer feature continues from its first word's.  Both give the exact bucket.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ids import assign_ids
from marquee.session import stored

BUCKETS = 10_000
#: Frequent words and pairs that every task is given.  They save time and change no result.
HEAD_WORDS, HEAD_PAIRS = 20_000, 60_000
#: Distinct words or pairs that a task counts at a time; the rarest are forgotten when there are more.
COUNTED = 500_000

#: A-Z in lower case, digits, a-z and all bytes of other scripts as they are, and anything else as a space.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else 0x20 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of digits, lower-cased Latin letters and characters beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


class States(dict):
    """The checksum of each word: looked up for frequent words, else computed."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """The bucket of each word pair: looked up for frequent pairs, else continued from the first word's checksum."""

    def __init__(self, states: States, pairs: list[tuple[bytes, bytes]]):
        super().__init__()
        self.states = states
        for pair in pairs:
            self[pair] = self[pair]

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % BUCKETS

    def __reduce__(self):
        return PairBuckets, (self.states, list(self))


class Head:
    """Checksums of the frequent words and buckets of the frequent pairs."""

    def __init__(self, frequent: list[bytes] = (), pairs: list[tuple[bytes, bytes]] = ()):
        self.states = States((word, crc32(word)) for word in frequent)
        self.pairs = PairBuckets(self.states, list(pairs))

    def buckets(self, found: list[bytes]) -> np.ndarray:
        """The bucket of each word and of each pair of neighbours."""
        single = np.fromiter(map(self.states.__getitem__, found), np.uint32, len(found)) % BUCKETS
        double = np.fromiter(map(self.pairs.__getitem__, zip(found, found[1:])), np.uint32, max(len(found) - 1, 0))
        return np.concatenate([single, double])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("binary").alias("text"))


def _common(counts: Counter) -> Counter:
    """``counts`` without its rarest entries if there are too many to hold."""
    least = 1
    while len(counts) > COUNTED:
        least *= 2
        counts = Counter({key: n for key, n in counts.items() if n >= least})
    return counts


def frequent(docs: DataFrame) -> Head:
    """The most frequent words and pairs of all documents, counted in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, double = Counter(), Counter()
        for batch in batches:
            for text in batch.column(0):
                found = words(text.as_py())
                single.update(found)
                double.update(zip(found, found[1:]))
            single, double = _common(single), _common(double)
        rows = [(word, None, n) for word, n in single.most_common(HEAD_WORDS)] + [(*pair, n) for pair, n in double.most_common(HEAD_PAIRS)]
        for part in itertools.batched(rows, 10_000):
            first, second, n = zip(*part)
            yield pa.record_batch({"first": pa.array(first, pa.binary()), "second": pa.array(second, pa.binary()), "n": pa.array(n, pa.int64())})

    counted = _texts(docs).mapInArrow(count, "first binary, second binary, n long").groupBy("first", "second").agg(F.sum("n").alias("n")).persist()
    top = lambda rows, most: rows.orderBy(F.desc("n"), "first", "second").limit(most).collect()
    single, double = top(counted.where("second is null"), HEAD_WORDS), top(counted.where("second is not null"), HEAD_PAIRS)
    counted.unpersist()
    return Head([bytes(r["first"]) for r in single], [(bytes(r["first"]), bytes(r["second"])) for r in double])


def features(text: Column, head: Head) -> Column:
    """Of each whole text: n_words, and the buckets of its features packed as unsigned 16-bit integers."""
    kind = pa.struct([("n_words", pa.int64()), ("buckets", pa.binary())])

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [words(text.as_py()) for text in batch]
            packed = [head.buckets(f).astype(np.uint16).tobytes() for f in found]
            yield pa.StructArray.from_arrays([pa.array(list(map(len, found)), pa.int64()), pa.array(packed, pa.binary())], fields=list(kind))

    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, "n_words long, buckets binary")(text.cast("binary"))


def totals(rows: DataFrame) -> np.ndarray:
    """Exact number of features in each bucket, over all rows of ``features``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                held += np.bincount(np.frombuffer(packed.as_buffer(), np.uint16), minlength=BUCKETS)
        at = held.nonzero()[0]
        yield pa.record_batch({"bucket": at.astype(np.int32), "n": held[at]})

    counted = rows.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # one row per bucket at most
        out[row["bucket"]] = row["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the logarithm of its smoothed share of the target over that of the source."""
    s, t = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(((b + 1) * s) / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weight(buckets: Column, gain: np.ndarray) -> Column:
    """The floored mean gain of each row's features; 0 without any."""

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.frombuffer(packed.as_buffer(), np.uint16) for packed in batch]
            yield pa.array([int(gain[f].sum()) // max(len(f), 1) for f in found], pa.int64())

    weigh.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(weigh, "long")(buckets)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, by their likeness to ``target``.

    Both frames have a column ``text``, ``docs`` also ``doc_id``.  Returns doc_id, n_features, weight, score
    and rank (1 for the highest score; null for documents not drawn) for every row.  Null and empty texts
    have no features and weigh 0.  Equal scores go to the smaller doc_id, null ids last; repeated rows
    count one by one.  An empty target gives every document the gain of its commonness alone.
    """
    head = frequent(docs)
    # each text is read once more for its buckets, which both the totals and the weights take
    rows = stored(docs.select("doc_id", features(F.col("text"), head).alias("f")).select("doc_id", "f.*"), "feature-buckets")
    gain = gains(totals(rows), totals(target.select(features(F.col("text"), head).alias("f")).select("f.*")))
    n_features = F.greatest(2 * F.col("n_words") - 1, F.lit(0)).alias("n_features")
    rows = rows.select("doc_id", "n_words", n_features, weight(F.col("buckets"), gain).alias("weight"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    eligible = F.col("n_words") >= least_words
    # eligible documents come first, so one numbering of all rows ranks them
    ranked = assign_ids(rows, [~eligible, -F.col("score"), F.col("doc_id").isNull(), F.col("doc_id")], "rank")
    drawn = ranked.agg(F.floor(F.count_if(eligible) * percent / 100)).scalar()
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(eligible & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
