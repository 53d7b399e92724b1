"""Byte-pair encoding as a reduction over a tree.

A text is halved until its parts are short.  Short parts are encoded directly,
and neighbours are joined by encoding a window around their border anew.  The
window grows until its outer ends come out as before.  What lies outside then
stays as it is, because an encoding is settled by its neighbours: tokens of
which each two neighbours stay apart are the encoding of the whole.

The same reduction serves twice: it cuts a text into words, and the bytes of a
long word into tokens.  Decoding joins the bytes of tokens up the same tree.
So a run of a million equal characters costs little more than as many words.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from canopy.llm.rows import append_columns

#: Cuts a text into words, each of which is encoded alone.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters, bytes and tokens that are handled directly.
TEXT_LEAF, WORD_LEAF, DECODED_LEAF = 2048, 64, 4096
#: PATTERN looks at no more than this many characters to choose a word's kind.
AHEAD = 3
CACHED = 100_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token -> id from a rank file (base64 token and id on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def reduce_tree(whole, leaf: int, encode: Callable, join: Callable):
    """``encode`` parts of up to ``leaf`` items and ``join`` them pairwise."""
    if len(whole) <= leaf:
        return encode(whole)
    # The left part is a power of two: repeated symbols then pair up as they do in the whole.
    half = 1 << (len(whole) - 1).bit_length() - 1
    return join(reduce_tree(whole[:half], leaf, encode, join), reduce_tree(whole[half:], leaf, encode, join))


class BytePairs(dict):
    """Word -> ids of its tokens, for the latest words."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        super().__init__()
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.words = regex.compile(PATTERN).findall

    def merge(self, data: bytes) -> list[int]:
        """Join the neighbours with the lowest rank, leftmost first, until none are left."""
        rank, n = self.ranks.get, len(data)
        ends = list(range(1, n + 1))  # end of the token that starts here; 0 once it is joined to the left
        before = list(range(-1, n - 1))  # start of the token before the one that starts here
        found = [(rank(data[i:i + 2]), i, i + 2) for i in range(n - 1)]
        queue = [f for f in found if f[0] is not None]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            j = ends[i]
            if not j or j >= n or ends[j] != end:
                continue  # one of both has changed since
            ends[i], ends[j] = end, 0
            if end < n:
                before[end] = i
                wider = rank(data[i:ends[end]])
                if wider is not None:
                    heapq.heappush(queue, (wider, i, ends[end]))
            if i:
                left = before[i]
                wider = rank(data[left:end])
                if wider is not None:
                    heapq.heappush(queue, (wider, left, end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[data[i:ends[i]]])
            i = ends[i]
        return ids

    def join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of two neighbouring parts of a word, from theirs."""
        i, j = min(2, len(left)), min(2, len(right))
        while True:
            new = self.merge(b"".join(map(self.tokens.__getitem__, left[len(left) - i:] + right[:j])))
            fixed_left = i == len(left) or new[0] == left[-i]
            fixed_right = j == len(right) or new[-1] == right[j - 1]
            if fixed_left and fixed_right:
                return left[:len(left) - i] + new + right[j:]
            if not fixed_left:
                i = min(2 * i, len(left))
            if not fixed_right:
                j = min(2 * j, len(right))

    def join_words(self, left: list[str], right: list[str]) -> list[str]:
        """Words of two neighbouring parts of a text, from theirs."""
        keep, tail = len(left), 0
        # The last word may go on, and one that starts just before the border may turn into another kind.
        while keep and (keep == len(left) or tail < AHEAD):
            keep -= 1
            tail += len(left[keep])
        border, j = "".join(left[keep:]), 1
        while True:
            window = border + "".join(right[:j])
            ends, at = {}, len(border)
            for i, word in enumerate(right[:j]):
                ends[at] = i
                at += len(word)
            new, at = self.words(window), 0
            for i, word in enumerate(new):
                if at in ends:  # from here on, the right part is cut as it was
                    return left[:keep] + new[:i] + right[ends[at]:]
                if j < len(right) and (at + len(word) == len(window) or at + AHEAD > len(window)):
                    break  # what follows the window may change this word
                at += len(word)
            else:
                return left[:keep] + new + right[j:]
            j = min(2 * j, len(right))

    def __missing__(self, word: str) -> list[int]:
        data = word.encode("utf-8", "replace")
        known = self.ranks.get(data)
        ids = [known] if known is not None else reduce_tree(data, WORD_LEAF, self.merge, self.join_tokens)
        if len(word) <= 64:
            if len(self) >= CACHED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        words = reduce_tree(text or "", TEXT_LEAF, self.words, self.join_words)
        return list(chain.from_iterable(map(self.__getitem__, words)))

    def decode(self, ids: list[int]) -> bytes:
        return reduce_tree(ids, DECODED_LEAF, lambda part: b"".join(map(self.tokens.__getitem__, part)), bytes.__add__)


def encode_bytes(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep_ids: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` (of the ids in decimals, joined by
    a space), ``decoded_sha256`` (of the bytes that decoding gives) and, if asked,
    ``token_ids`` (binary, little-endian 32-bit ids).

    ``ranks`` maps each token's bytes to its id and rank, and holds all single
    bytes.  Text that looks like a special token is ordinary text.  A null text is
    empty and has no tokens.  Columns of these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    state: list = []
    fields = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType()),
              ("token_ids", T.BinaryType())][:3 + keep_ids]

    def compute(texts: list) -> list[list]:
        if not state:
            state.extend([BytePairs(shared.value), list(map(str, range(max(shared.value.values()) + 1)))])
        pairs, decimals = state
        rows = []
        for value in texts:
            ids = pairs.encode(value)
            written = " ".join(map(decimals.__getitem__, ids))
            rows.append((len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest(),
                         np.array(ids, "<u4").tobytes() if keep_ids else None)[:len(fields)])
        return [list(c) for c in zip(*rows)]

    return append_columns(docs, text, fields, compute)


def decode_bytes(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``token_ids``; null for null ids.
    Bytes that are no UTF-8 become replacement characters."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    state: list = []

    def compute(values: list) -> list[list]:
        if not state:
            state.append(BytePairs(shared.value))
        return [[None if v is None else state[0].decode(np.frombuffer(v, "<u4").tolist()).decode("utf-8", "replace")
                 for v in values]]

    return append_columns(encoded, ids, [("decoded", T.StringType())], compute)
