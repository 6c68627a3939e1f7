"""Byte-pair encoding as a streaming transducer, and decoding as an incremental state machine.

A merge list decides how far a character can influence the tokens before it.
``lookahead`` computes that distance once from the list.  The encoder then reads
a word of any length through a buffer of fixed size: a token that ends at least
that far before the end of the buffer can no longer change and is emitted.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import itertools
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_END = "</w>"
#: Words known to a task at a time; the memory is emptied when full.
KNOWN_WORDS = 150_000
#: Words of at most so many bytes are merged pair by pair, which takes time by the square of their length.
SHORT_WORD = 24
#: Longer words pass through the buffer and aren't remembered.
LONG_WORD = 256


def byte_alphabet() -> str:
    """The printable character that stands for each of the 256 bytes in vocabulary files of this kind."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


def lookahead(merges: list[tuple[str, str]]) -> int:
    """How many bytes after a token's end can still change that token.

    Take two texts that agree up to some point, and apply the merges in order to both.
    The point up to which their tokens agree moves left only when a merge joins the last
    common token with the first token behind it, in one of the texts.  ``reach`` holds, for
    each token that can stand behind that point, how far the point has moved so far.
    """
    reach: dict[str, int] = {}
    size = lambda token: len(token.removesuffix(WORD_END))
    for left, right in merges:
        moved = reach.get(right, 0) + size(left)
        reach[left + right] = max(reach.get(left + right, 0), reach.get(left, 0), moved)
        reach[left] = max(reach.get(left, 0), moved)
    return max(reach.values(), default=0) + 1


class Encoder(dict):
    """Maps a piece of text without white space to its token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids = {token: i.to_bytes(4, "little") for token, i in spec["model"]["vocab"].items()}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = lookahead(merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.alphabet = dict(enumerate(byte_alphabet()))
        self.buffer = 4 * self.lookahead + LONG_WORD
        self.longest = max(map(len, self.ids))
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, parts: list[str]) -> list[str]:
        """``parts`` after all merges: always the earliest merge of the list first, the leftmost of equals."""
        none = len(self.ranks)
        rank = self.ranks.get
        pairs = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < none:
            at = pairs.index(low)
            joined = parts[at] + parts[at + 1]
            parts[at : at + 2] = [joined]
            del pairs[at]
            if at:
                pairs[at - 1] = rank((parts[at - 1], joined), none)
            if at < len(pairs):
                pairs[at] = rank((joined, parts[at + 1]), none)
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay apart when their letters are merged together."""
        if (answer := self.pairs.get((left, right))) is None:
            inner = right.removesuffix(WORD_END)
            answer = self.merged([*left, *inner[:-1], inner[-1] + right[len(inner) :]]) == [left, right]
            if len(self.pairs) >= KNOWN_WORDS:
                self.pairs.clear()
            self.pairs[left, right] = answer
        return answer

    def tokens(self, symbols: str, ended: bool) -> list[str]:
        """The tokens of ``symbols``, which close a word if ``ended``.

        A sequence of tokens is the merged form of its letters exactly if all neighbours fit.  So take the
        longest fitting token at each place, and step back where none fits; a place left so stays closed.
        """
        ids, fits, size = self.ids, self.pairs.get, len(symbols)
        closing = symbols + WORD_END if ended else symbols
        found: list[str] = []
        closed: set[int] = set()
        at, end = 0, min(size, self.longest)
        while at < size:
            while end > at:
                token = closing[at:] if end == size else symbols[at:end]
                if token in ids and end not in closed:
                    if not found or ((known := fits((found[-1], token))) is None and self.fits(found[-1], token)) or known:
                        break
                end -= 1
            if end > at:
                found.append(token)
                at, end = end, min(size, end + self.longest)
            else:
                closed.add(at)
                at, end = at - len(found.pop()), at - 1
        return found

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of one word, read symbol by symbol and emitted as soon as they are stable."""
        held = ""
        for part in iter(lambda source=iter(symbols): "".join(itertools.islice(source, self.buffer)), ""):
            if held:
                stable, done = len(held) - self.lookahead, 0
                for token in self.tokens(held, ended=False):
                    if done + len(token) > stable:
                        break
                    done += len(token)
                    yield token
                held = held[done:]
            held += part
        yield from self.tokens(held, ended=True)

    def __missing__(self, piece: str) -> bytes:
        words = [piece] if piece.isalpha() else self.words(piece)
        if len(words) == 1:
            symbols = words[0].encode().decode("latin-1").translate(self.alphabet)
            if len(symbols) > self.buffer:
                tokens = self.stream(symbols)
            elif len(symbols) > SHORT_WORD or not symbols:
                tokens = self.tokens(symbols, ended=True)
            else:
                tokens = self.merged([*symbols[:-1], symbols[-1] + WORD_END])
            ids = b"".join(map(self.ids.__getitem__, tokens))
        else:
            ids = b"".join(map(self.__getitem__, words))
        if len(piece) <= LONG_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[piece] = ids
        return ids

    def packed(self, text: str) -> bytes:
        """The token ids of a whole text, packed."""
        sections = self.special_text.split(text) if self.special_text and "<|" in text else [text]
        out = []
        for section in sections:
            if section in self.special:
                out.append(self.special[section].to_bytes(4, "little"))
            else:
                # letter by letter, so a final sigma isn't told apart
                plain = unicodedata.normalize("NFC", section).replace("Σ", "σ").lower()
                if any(mark in plain for mark in "\x1c\x1d\x1e\x1f"):  # split() takes these for white space
                    out.extend(map(self.__getitem__, self.words(plain)))
                else:
                    out.extend(map(self.__getitem__, plain.split()))
        return b"".join(out)


class Decoder:
    """Turns token ids back into text, piece by piece, whatever the cuts between the pieces.

    With ``spaced`` it writes every token in its own spelling, separated by spaces, as vocabulary
    files without a decoding rule ask for.  Without, it restores readable text: bytes of a character
    split over tokens wait for the rest, and a word's end becomes a space.
    """

    def __init__(self, path: str, spaced: bool = True):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.spaced = spaced
        names = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        if spaced:
            self.tokens = names
        else:
            code = {c: b for b, c in enumerate(byte_alphabet())}
            special = {t["id"] for t in spec["added_tokens"]}
            self.tokens = {
                i: name.encode() if i in special else bytes(code[c] for c in name.removesuffix(WORD_END)) + b" " * name.endswith(WORD_END)
                for i, name in names.items()
            }
        self.restart()

    def restart(self) -> None:
        self.begun = False
        self.bytes = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """The text that these further ids settle; ``last`` ends the text and restarts the decoder."""
        tokens = map(self.tokens.__getitem__, ids)
        if self.spaced:
            text = " ".join(tokens)
            text, self.begun = (" " + text if self.begun and text else text), self.begun or bool(text)
        else:
            text = self.bytes.decode(b"".join(tokens), last)
        if last:
            self.restart()
        return text


@functools.lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


@functools.lru_cache(2)
def decoder(path: str, spaced: bool) -> Decoder:
    return Decoder(path, spaced)


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids (array<int>) of each whole text; ``tokenizer`` is a file that every executor can open.

    Null and empty texts have no tokens.  Special tokens spelled out in a text become their ids.
    """

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pack = encoder(tokenizer).packed
        for batch in batches:
            packed = [pack(t.as_py() or "") for t in batch]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    ids.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, tokenizer: str, spaced: bool = True) -> Column:
    """Text of each array of token ids (see ``Decoder``); null ids give an empty text."""

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state = decoder(tokenizer, spaced)
        state.restart()
        for batch in batches:
            yield pa.array([state.feed(row.as_py() or (), last=True) for row in batch], pa.string())

    texts.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(texts, "string")(ids)


def digests(text: Column, tokenizer: str) -> Column:
    """Of each whole text: n_tokens, and the SHA-256 of its ids and of the text decoded from them, in one pass.

    Ids count as little-endian unsigned 32-bit integers, decoded text as UTF-8.  Null texts count as empty.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def digested(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pack, state = encoder(tokenizer).packed, decoder(tokenizer, True)
        state.restart()
        for batch in batches:
            sizes, ids, texts = [], [], []
            for t in batch:
                packed = pack(t.as_py() or "")
                sizes.append(len(packed) // 4)
                ids.append(hashlib.sha256(packed).hexdigest())
                texts.append(hashlib.sha256(state.feed(np.frombuffer(packed, "<u4").tolist(), last=True).encode()).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())], fields=list(kind))

    digested.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(digested, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)
