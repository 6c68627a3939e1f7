"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are 64 bits, one majority vote per bit over the hashes of a text's word shingles.
Two that differ in at most ``distance`` bits agree on all but ``distance`` of any set of blocks, so
close pairs meet in a join on the blocks that remain, and are then verified bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.frames import settled, small_side, text_key

SHINGLE = 4
DISTANCE = 4
#: More blocks make longer join keys, and so fewer chance meetings, at more keys per fingerprint.
BLOCKS = 7
#: Fingerprints compared with each other in one piece of work.
TILE = 4096
#: Hashes voted on at a time.
VOTES = 1 << 16


def text_fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text: 0 if it has no word; a text of fewer words than a shingle is one shingle."""
    words = text.encode().lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[: len(words) - size]))
    hashed = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    spans = zip(starts.tolist(), (ends[size - 1 :] - 1).tolist())
    while chunk := [hashed(joined[a:b], 42) for a, b in itertools.islice(spans, VOTES)]:
        bits = np.unpackbits(np.array(chunk, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """64-bit fingerprint (bigint) of each whole text; null counts as empty."""

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([text_fingerprint(t.as_py() or "", shingle) for t in batch], np.uint64).view(np.int64))

    fingerprints.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(fingerprints, "bigint")(text)


def _block_masks(blocks: int, distance: int) -> list[int]:
    """For every choice of ``distance`` blocks that may differ, the bits of the others, as signed integers."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    masks = [sum(kept) for kept in itertools.combinations(bits, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of bits in which signed 64-bit integers differ."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def group_links(values: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join everything reachable among ``values``, found by spreading out from one value after another."""
    low, high = [], []
    rest = np.unique(values)
    while len(rest) > 1:
        front, rest = rest[:1], rest[1:]
        root = front[0]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for value in front:
                near |= _differing(rest, value) <= distance
                if near.all():
                    break
            front, rest = rest[near], rest[~near]
            low.append(np.full(len(front), root))
            high.append(front)
    return low, high


def near_links(fingerprints: DataFrame, distance: int = DISTANCE, blocks: int = BLOCKS, tile: int = TILE) -> DataFrame:
    """Links (low, high) whose connected components are those of all pairs within ``distance`` bits.

    ``fingerprints`` has one column of distinct values.  A crowded group of close fingerprints yields no
    more links than it has members: each piece of work spans its members instead of listing pairs, and a
    group of more than ``tile`` members is compared tile against tile in separate pieces.
    """
    name = fingerprints.columns[0]
    masks = _block_masks(blocks, distance)
    keyed = fingerprints.select(
        F.col(name).alias("value"), F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key")
    )
    crowded = settled(keyed.groupBy("mask", "key").count().where(F.col("count") > tile))
    tiles = crowded.select("mask", "key", F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("value"), F.coalesce("tiles", F.lit(1))).cast("int")
    dealt = (
        keyed.join(small_side(tiles), ["mask", "key"], "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)))
        .select("mask", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "value")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros((0, 5), np.int64)]
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1))
                if (held[0 if len(held[0]) else 1][0, :4] == held[-1][-1, :4]).all():
                    continue  # one group so far
            rows = np.concatenate(held)
            cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(1)) + 1
            done = len(rows) if batch is None else cuts[-1]
            held = [rows[done:]]
            bounds = np.concatenate(([0], cuts[cuts < done], [done])) if done else np.zeros(1, np.int64)
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            a, b = rows[pairs, 4], rows[pairs + 1, 4]
            near = _differing(a, b) <= distance
            low, high = [a[near]], [b[near]]
            for at, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2]):
                more = group_links(rows[at : at + size, 4], distance)
                low += more[0]
                high += more[1]
            yield pa.record_batch({"low": np.concatenate(low), "high": np.concatenate(high)})

    order = ["mask", "key", "a", "b"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "low bigint, high bigint").distinct()


def duplicate_groups(rows: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """The group of each fingerprint: (fingerprint, root, component_id), from rows of (doc_id, fingerprint).

    ``root`` is one fingerprint of the group and names it.
    ``component_id`` is the smallest doc_id of the group; it is null only if all are null.
    """
    each = settled(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = components(near_links(each.select("fingerprint"), distance))
    linked = settled(roots.join(each, roots.node == each.fingerprint).select("fingerprint", "root", "least"))
    groups = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = linked.join(groups, "root").select("fingerprint", "root", "component_id")
    return each.join(named, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("root"),
        F.when(F.col("root").isNotNull(), F.col("component_id")).otherwise(F.col("least")).alias("component_id"),
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, its fingerprint and the smallest doc_id linked to it over close fingerprints.

    Null and empty texts share the fingerprint 0 and are linked like others.  Other columns are ignored.
    """
    rows = settled(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    return rows.join(duplicate_groups(rows, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with the smallest doc_id.

    Rows that are alike in doc_id and text are one document written twice, and one of them stays.
    Documents without an id stay only where nothing in their group has one.
    """
    rows = settled(docs.select("doc_id", text_key().alias("text_key"), fingerprint(F.col("text"), shingle).alias("fingerprint")))
    groups = duplicate_groups(rows, distance)
    grouped = settled(rows.join(groups, "fingerprint").select("doc_id", "text_key", "root"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    heads = grouped.groupBy("root").agg(F.min(order).alias("head"))
    dropped = settled(grouped.join(heads, "root").where(order != F.col("head")).select("doc_id", "text_key").distinct())
    repeated = settled(grouped.groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key"))

    docs = docs.alias("docs")
    ids = lambda frame, name: frame.select(F.col("doc_id").alias(f"{name}_id"), F.col("text_key").alias(f"{name}_key"))
    match = lambda name: F.col("docs.doc_id").eqNullSafe(F.col(f"{name}_id")) & (text_key("docs.text") == F.col(f"{name}_key"))
    kept = docs.join(small_side(ids(dropped, "dropped")), match("dropped"), "left_anti").alias("docs")
    if repeated.isEmpty():
        return kept
    twice = small_side(ids(repeated, "repeated"))
    once = kept.join(twice, match("repeated"), "left_anti")
    return once.unionByName(kept.join(twice, match("repeated"), "left_semi").dropDuplicates(["doc_id", "text"]))
