"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, modulo a prime, give the hash of any span by subtraction.  Spans
are then compared in constant time, and the longest common extension of two places is found by binary
search.  A fingerprint keeps the hashes of prefixes and suffixes of growing lengths, so two fingerprints
show how far their texts agree from either end, and the hashes of all pieces between places that the
content decides, so they show what agrees between changes, too.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Primes below 2**31, so that products fit 64 bits, and a base for each.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 1_299_709)
#: Lengths kept in a fingerprint: all up to the first number, then growing by the ratio.
DENSE, RATIO = 16, 1.2
DIGITS = 6
#: A piece starts where the hash of the next ``WINDOW`` characters is the lowest within ``REACH`` places on either side.
WINDOW, REACH = 8, 16


@functools.lru_cache(8)
def _powers(which: int, exponent: int) -> np.ndarray:
    """Powers 0 to 2**exponent - 1 of a base."""
    prime, powers = PRIMES[which], np.ones(1, np.uint64)
    for _ in range(exponent):
        powers = np.concatenate([powers, powers * np.uint64(pow(BASES[which], len(powers), prime)) % np.uint64(prime)])
    return powers


@functools.lru_cache(4)
def _inverses(which: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base's inverse: 0 to 2**16 - 1, and as many multiples of 2**16."""
    prime = PRIMES[which]
    inverse = pow(BASES[which], -1, prime)
    tables = []
    for base in (inverse, pow(inverse, 1 << 16, prime)):
        powers = np.ones(1, np.uint64)
        for _ in range(16):
            powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)])
        tables.append(powers)
    return tables[0], tables[1]


@functools.lru_cache(4)
def grid(size: int) -> np.ndarray:
    """The lengths whose hashes a fingerprint keeps, for texts of fewer than 2**size characters."""
    lengths = list(range(1, DENSE + 1))
    while lengths[-1] < 1 << size:
        lengths.append(int(lengths[-1] * RATIO) + 1)
    return np.array(lengths)


class PrefixHashes:
    """Hashes of all prefixes of a text."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.bits = max(10, self.size.bit_length())
        self.sums = []
        for which, prime in enumerate(PRIMES):
            terms = codes * _powers(which, self.bits)[: self.size] % np.uint64(prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(prime)]))

    def spans(self, starts, ends, which: int = 0) -> np.ndarray:
        """Hashes of the spans from ``starts`` to ``ends``, comparable wherever the spans stand."""
        prime, sums, starts = np.uint64(PRIMES[which]), self.sums[which], np.asarray(starts)
        low, high = _inverses(which)
        back = low[starts & 0xFFFF] * high[starts >> 16] % prime
        return (sums[ends] + prime - sums[starts]) % prime * back % prime

    def same(self, start: int, other: PrefixHashes, at: int, length: int) -> bool:
        """Whether ``length`` characters from ``start`` equal those of ``other`` from ``at``."""
        return all(self.spans(start, start + length, w) == other.spans(at, at + length, w) for w in range(len(PRIMES)))

    def extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``at`` on."""
        low, high = 0, min(self.size - start, other.size - at)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(start, other, at, middle) else (low, middle - 1)
        return low

    def pieces(self) -> np.ndarray:
        """Rows of hash and number of characters, one per distinct piece, in order of the hashes; repeated pieces add up."""
        starts = np.arange(max(self.size - WINDOW + 1, 0))
        marks = self.spans(starts, starts + WINDOW)
        lowest = np.pad(marks, (REACH, REACH - 1), constant_values=PRIMES[0])
        width = 1
        while width < 2 * REACH:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        bounds = np.unique(np.concatenate([[0], np.flatnonzero(marks == lowest), [self.size]]))
        hashes, which = np.unique(self.spans(bounds[:-1], bounds[1:]), return_inverse=True)
        return np.stack([hashes, np.bincount(which, np.diff(bounds), len(hashes)).astype(np.uint64)], 1)

    def fingerprint(self) -> str:
        """Length and hash of the whole text, hashes of prefixes and suffixes of growing lengths, and the pieces."""
        lengths = grid(self.bits)
        lengths = lengths[lengths <= self.size]
        ends = np.concatenate([self.spans(np.zeros_like(lengths), lengths), self.spans(self.size - lengths, np.full_like(lengths, self.size))])
        whole = "".join(f"{int(self.spans(0, self.size, w)):08x}" for w in range(len(PRIMES)))
        kept = (ends & np.uint64(16**DIGITS - 1)).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes().hex()
        return f"{self.size:x}.{whole}.{kept}.{self.pieces().astype('>u4').tobytes().hex()}"


def _agreed(a: str, b: str) -> int:
    """How many leading hashes two rows of hashes share; once a prefix differs, all longer ones do."""
    low, high = 0, min(len(a), len(b)) // DIGITS
    while low < high:
        middle = (low + high + 1) // 2
        at = slice((middle - 1) * DIGITS, middle * DIGITS)
        low, high = (middle, high) if a[at] == b[at] else (low, middle - 1)
    return low


def _common_pieces(a: str, b: str) -> int:
    """Number of characters in the pieces that two fingerprints share."""
    (hashes_a, sizes_a), (hashes_b, sizes_b) = (np.frombuffer(bytes.fromhex(p), ">u4").astype(np.int64).reshape(-1, 2).T for p in (a, b))
    _, at_a, at_b = np.intersect1d(hashes_a, hashes_b, assume_unique=True, return_indices=True)
    return int(np.minimum(sizes_a[at_a], sizes_b[at_b]).sum())


def likeness(a: str, b: str) -> float:
    """Share of the longer text (0 to 1) that two fingerprints show to agree: from both ends, or in pieces if that is more."""
    if a == b:
        return 1.0
    (size_a, _, kept_a, pieces_a), (size_b, _, kept_b, pieces_b) = a.split("."), b.split(".")
    longer = max(int(size_a, 16), int(size_b, 16))
    half_a, half_b = len(kept_a) // 2, len(kept_b) // 2
    lengths = np.concatenate([[0], grid(max(10, longer.bit_length()))])
    shared = lengths[_agreed(kept_a[:half_a], kept_b[:half_b])] + lengths[_agreed(kept_a[half_a:], kept_b[half_b:])]
    return float(min(max(shared, _common_pieces(pieces_a, pieces_b)) / longer, 1.0))


def compared(text: Column, following: Column) -> Column:
    """A text beside its edited form, whose second half is replaced by the start of the ``following`` text.

    Struct of edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next; null texts count as empty.
    """

    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last, last_print = "", PrefixHashes("").fingerprint()
        for texts, nexts in batches:
            out = []
            for text, after in zip(texts, nexts):
                text, after = text.as_py() or "", after.as_py() or ""
                own = last_print if text == last else PrefixHashes(text).fingerprint()
                half = len(text) // 2
                edited = text[: len(text) - half] + after[:half]
                changed = own if edited == text else PrefixHashes(edited).fingerprint()
                last, last_print = after, PrefixHashes(after).fingerprint()
                digest = hashlib.sha256(edited.encode()).hexdigest()
                out.append((digest, own, changed, likeness(own, changed), likeness(own, last_print)))
            columns = zip(*out) if out else [()] * 5
            kinds = [pa.string()] * 3 + [pa.float64()] * 2
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NAMES)

    compare.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    kind = "struct<edited_sha256:string,fingerprint:string,edited_fingerprint:string,near_edited:double,near_next:double>"
    return F.arrow_udf(compare, kind)(text, following)


NAMES = ["edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
