"""Benchmark passages inside documents, found by winnowed fingerprints.

A fingerprint is the smallest hash of ``GRAM`` neighbouring words within a sliding window.  Two equal
windows have equal fingerprints, so a passage as long as a window can't be missed.  Documents' windows
whose fingerprint also occurs in the benchmark are joined with it and extended to the words they cover.
Everything runs as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import settled, small_side, whole_text

WINDOW = 10
GRAM = 4
#: Bits of the filter per benchmark fingerprint, and the most bits in all.
FILTER_BITS, MOST_BITS = 64, 1 << 22
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters and all characters beyond ASCII, in their own spelling."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _after(name: str, skipped: int) -> Column:
    return F.slice(F.col(name), F.lit(skipped + 1), F.greatest(F.size(name) - skipped, F.lit(0)))


def with_fingerprints(rows: DataFrame, length: int, hashes: str, name: str) -> DataFrame:
    """Add the fingerprint of each window of ``length`` words, in order; ``hashes`` names the hashes of the words.

    Each step combines an array with itself shifted, so the work per word grows with the logarithm of
    the window.  The steps are columns of their own: an array used twice is then computed once.
    """
    gram = min(GRAM, length)

    def doubled(rows: DataFrame, source: str, size: int, combine) -> DataFrame:
        """From one entry per word to one per ``size`` words, by overlapping halves."""
        rows, reach = rows.withColumn(name, F.col(source)), 1
        while reach < size:
            step = min(reach, size - reach)
            rows, reach = rows.withColumn(name, F.zip_with(name, _after(name, step), combine)), reach + step
        return rows

    rows = doubled(rows, hashes, gram, lambda a, b: F.xxhash64(a, b))
    rows = doubled(rows, name, length - gram + 1, lambda a, b: F.least(a, b))
    return rows.withColumn(name, F.slice(name, F.lit(1), F.greatest(F.size(hashes) - (length - 1), F.lit(0))))


def _windows(rows: DataFrame, length: int, keep=None) -> DataFrame:
    """Add ``windows_<length>``: start and fingerprint of each window, or of those that ``keep`` takes."""
    name = f"windows_{length}"
    rows = with_fingerprints(rows, length, "hashes", name)
    found = F.transform(name, lambda mark, at: F.when(keep(mark) if keep else F.lit(True), F.struct(at.alias("at"), mark.alias("mark"))))
    return rows.withColumn(name, F.array_compact(found))


def _spelled(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``found``: at, size and mark of each window kept, and its words, in lower case of ASCII, as ``window``."""
    spell = lambda size: F.transform(
        f"windows_{size}",
        lambda w: F.struct(
            w.at.alias("at"),
            F.lit(size).alias("size"),
            w.mark.alias("mark"),
            F.translate(F.array_join(F.slice("words", w.at + 1, F.lit(size)), " "), UPPER, LOWER).alias("window"),
        ),
    )
    return rows.withColumn("found", F.concat(*map(spell, lengths)))


def _prepared(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with the words of the text and a hash of each word in lower case."""
    rows = rows.select(*columns, words(whole_text()).alias("words"))
    return rows.withColumn("n_words", F.size("words").cast("long")).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct window of the benchmark: size, mark, window, and the item_ids that hold it.

    An item of fewer words than a window is one window; an item without words has none.  An item
    without an id still marks words, but is in no list.
    """
    rows = settled(_prepared(benchmark, "item_id"))
    sizes = [r[0] for r in rows.select(F.least("n_words", F.lit(window)).alias("size")).where("size > 0").distinct().collect()]
    found = None
    for size in sorted(sizes):
        items = rows.where(F.col("n_words") >= size if size == window else F.col("n_words") == size)
        part = _spelled(_windows(items, size), [size]).select("item_id", F.inline("found")).drop("at")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = rows.select("item_id", F.lit(0).alias("size"), F.lit(0).cast("long").alias("mark"), F.lit("").alias("window")).where("false")
    return found.groupBy("size", "mark", "window").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))


def _filter_of(marks: DataFrame) -> Callable[[Column], Column]:
    """A test that every benchmark fingerprint passes, and few others do.

    The fingerprints set two bits each in an array that stays below a fixed size; a fuller array only
    lets more windows through to the join.
    """
    marks = marks.select("mark").distinct()
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(10, (marks.count() * FILTER_BITS).bit_length()))
    places = lambda mark: [F.pmod(mark, F.lit(bits)), F.pmod(F.shiftright(mark, 32), F.lit(bits))]
    set_bits = marks.select(F.explode(F.array(*places(F.col("mark")))).alias("bit"))
    packed = set_bits.groupBy(F.floor(F.col("bit") / 64).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("word"))
    table = np.zeros(bits // 64, np.int64)
    for row in packed.toLocalIterator():  # at most MOST_BITS / 64 rows
        table[row["at"]] = row["word"]
    array = F.split(F.lit(",".join(map(str, table.tolist()))), ",").cast("array<bigint>")
    is_set = lambda place: F.getbit(F.get(array, F.shiftright(place, 6).cast("int")), F.pmod(place, F.lit(64)).cast("int"))
    return lambda mark: (is_set(places(mark)[0]) == 1) & (is_set(places(mark)[1]) == 1)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, the spans of words that repeat a benchmark window, and the items concerned.

    Returns doc_id, text_key, n_words, n_hit (words inside any occurrence) and items (sorted texts).
    A null or empty text has no words.  Repeated rows are reported one by one; other columns are ignored.
    """
    known = settled(benchmark_windows(benchmark, window))
    sizes = sorted(r[0] for r in known.select("size").distinct().collect())  # at most ``window`` values
    rows = _prepared(docs.withColumn("text_key", F.xxhash64(whole_text())), "doc_id", "text_key")
    for size in sizes:
        rows = _windows(rows, size, _filter_of(known.where(F.col("size") == size)))
    if sizes:
        rows = _spelled(rows, sizes)
    else:
        rows = rows.withColumn("found", F.expr("array(named_struct('at', 0, 'size', 0, 'mark', 0L, 'window', ''))")).withColumn("found", F.slice("found", 1, 0))
    rows = settled(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", "n_words", "found"))
    candidates = rows.where(F.size("found") > 0).select("row", F.inline("found"))
    spans = candidates.join(small_side(known), ["size", "mark", "window"])
    hits = spans.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("at", (F.col("at") + F.col("size")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda so_far, s: F.struct(
            F.greatest(so_far.end, s.end).alias("end"),
            (so_far.n + F.greatest(s.end - F.greatest(so_far.end, s["at"]), F.lit(0))).alias("n"),
        ),
        lambda so_far: so_far.n,
    )
    hits = hits.select("row", covered.alias("n_hit"), "items")
    return rows.join(hits, "row", "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    hits = settled(
        benchmark_hits(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    )
    same = docs.doc_id.eqNullSafe(hits.hit_id) & (F.xxhash64(whole_text()) == hits.hit_key)
    return docs.join(small_side(hits), same, "left_anti")
