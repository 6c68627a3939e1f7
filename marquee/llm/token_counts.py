"""Token counts by dynamic programming over a trie of distinct words.

Each word of a text is split into the vocabulary pieces with the highest total score.  The best score of
a prefix doesn't depend on what follows, so it's kept in the trie's node and computed once for all words
that share the prefix; the node where a word ends holds its number of tokens.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Nodes held by a task; the trie starts anew when it is full.
NODES = 1_000_000
#: Longer words are computed without the trie.
LONG_WORD = 64


class Pieces(dict):
    """Scores of the pieces of a vocabulary: the logarithm of a frequency that falls with the piece's rank."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usual = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        total = math.log(sum(1 / (rank + 1) for rank in range(len(usual))))
        super().__init__({model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(usual)})
        self.longest = max(map(len, self), default=1)
        #: A character without a piece is written as its bytes, each rarer than any piece.
        self.byte = min(self.values(), default=0.0) - 1

    def step(self, word: str, end: int, best: list[tuple[float, int]]) -> tuple[float, int]:
        """Best score of the first ``end`` characters, and the fewest tokens that reach it, given those of all shorter prefixes."""
        piece_of = self.get
        top, fewest = None, 0
        for start in range(max(0, end - self.longest), end):
            if (piece := piece_of(word[start:end])) is not None:
                score, count = best[start]
                score += piece
                if top is None or score > top or score == top and count < fewest:
                    top, fewest = score, count
        if piece is None:  # the last character alone is no piece
            size = len(word[end - 1].encode())
            score, count = best[end - 1]
            score += size * self.byte
            if top is None or score > top or score == top and count + size - 1 < fewest:
                top, fewest = score, count + size - 1
        return top, fewest + 1


class Trie(dict):
    """Number of tokens of each word seen so far, with the space before it.

    A node of the trie behind it is [best score and count of its prefix, children].
    """

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.root, self.size = [(0.0, 0), {}], 0

    def __missing__(self, word: str) -> int:
        marked = SPACE + word
        best = [(0.0, 0)]
        if len(word) > LONG_WORD:
            for end in range(1, len(marked) + 1):
                best.append(self.pieces.step(marked, end, best))
            return best[-1][1]
        if self.size >= NODES:
            self.clear()
        node = self.root
        for end, letter in enumerate(marked, 1):
            if (child := node[1].get(letter)) is None:
                child = node[1][letter] = [self.pieces.step(marked, end, best), {}]
                self.size += 1
            node = child
            best.append(node[0])
        self[word] = best[-1][1]
        return best[-1][1]


@functools.lru_cache(1)
def _trie(path: str) -> Trie:
    return Trie(Pieces(path))


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Struct of n_words and n_tokens of each whole text; null and empty texts have none.

    ``vocabulary`` is a sentencepiece file that every executor can open.
    """

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = _trie(vocabulary)
        for batch in batches:
            words = [(t.as_py() or "").split() for t in batch]
            n_words, n_tokens = [len(w) for w in words], [sum(map(trie.__getitem__, w)) for w in words]
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["n_words", "n_tokens"])

    counts.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(counts, "struct<n_words:bigint,n_tokens:bigint>")(text)
