"""Encoding and decoding with a piece model, as a weighted transducer.

The transducer maps characters to pieces: the normaliser turns spaces into
``▁``, every piece is a path, and characters without a piece fall back to their
bytes.  All paths are compiled into one automaton, whose composition with a text
is the lattice of its segmentations.  Weights in the tropical semiring are 0 for
neighbours that the model's merges leave apart and infinite for neighbours
that they would have joined otherwise, so the shortest path is the model's own
encoding.  Exactly one such path reaches each position, which makes the search a
single pass.
"""

from __future__ import annotations

import math
import re
import zlib

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from canopy.llm.rows import append_columns

SPACE = "▁"
#: No piece goes on from another character to a space, so these parts are independent.
PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED = 150_000


class PieceTransducer(dict):
    """Part of a text -> ids of its pieces; holds the latest parts."""

    def __init__(self, model_file: str):
        super().__init__()
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._ids, self._scores, self._bytes, self._out = {}, {}, {}, []
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._out.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self._out.append(b"")
            else:
                self._ids[piece], self._scores[piece] = i, model.get_score(i)
                self._out.append(piece.replace(SPACE, " ").encode())
        self._longest = max(map(len, self._ids))
        self._arcs = ahocorasick.Automaton()
        for piece in self._ids:
            self._arcs.add_word(piece, piece)
        self._arcs.make_automaton()
        # Some normalisers put a space before the text.
        self._prefix = SPACE if model.encode("a", out_type=str)[0].startswith(SPACE) else ""
        self._grown: dict[str, tuple[list[float], list[str], list[str], bool]] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def _join(self, parts: list[str]) -> float | None:
        """Join the best-scored neighbours, the leftmost of equals; returns their score."""
        best, at = None, -1
        for i in range(len(parts) - 1):
            score = self._scores.get(parts[i] + parts[i + 1])
            if score is not None and (best is None or score > best):
                best, at = score, i
        if best is not None:
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return best

    def merge(self, text: str) -> list[str]:
        """Join neighbours until none form a piece."""
        parts = list(text)
        while self._join(parts) is not None:
            pass
        return parts

    def _growth(self, piece: str) -> tuple[list[float], list[str], list[str], bool]:
        """How a piece comes about: scores of its joins, its first and last part
        before and after each, and whether they lead to the piece at all."""
        known = self._grown.get(piece)
        if known is None:
            parts, scores = list(piece), []
            firsts, lasts = [parts[0]], [parts[-1]]
            while (score := self._join(parts)) is not None:
                scores.append(score)
                firsts.append(parts[0])
                lasts.append(parts[-1])
            scores.append(-math.inf)
            if len(self._grown) >= CACHED:
                self._grown.clear()
            known = self._grown[piece] = scores, firsts, lasts, len(parts) == 1
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether both pieces come about next to each other.

        Their joins happen in the order of their scores.  At each point the parts that
        face each other must not form a piece that scores higher than what comes next.
        """
        of_left, _, lasts, _ = self._growth(left)
        of_right, firsts, _, whole = self._growth(right)
        i = j = 0
        apart = None if whole else False
        while apart is None:
            score = self._scores.get(lasts[i] + firsts[j])
            if score is not None and score > of_left[i] and score >= of_right[j]:
                apart = False
            elif of_left[i] == of_right[j] == -math.inf:
                apart = True
            elif of_left[i] >= of_right[j]:
                i += 1
            else:
                j += 1
        if len(self._apart) >= CACHED:
            self._apart.clear()
        self._apart[left, right] = apart
        return apart

    def path(self, part: str) -> list[str]:
        """Pieces on the shortest path through a part's lattice."""
        if part.startswith(SPACE * 2):  # pieces of spaces tie, which only the merge order settles
            spaces = len(part) - len(part.lstrip(SPACE))
            widest = max((n for n in range(1, self._longest + 1) if SPACE * n in self._ids), default=1)
            whole = max(0, spaces // widest - 2)
            return [SPACE * widest] * whole + self.merge(part[whole * widest:])
        # The piece that ends at each position; none: the character before it stands alone.
        last, known = [""] * (len(part) + 1), self._apart.get
        for end, piece in self._arcs.iter(part):
            end += 1
            if last[end]:
                continue
            if start := end - len(piece):
                before = last[start] or part[start - 1]
                apart = known((before, piece))
                if not (self._stay_apart(before, piece) if apart is None else apart):
                    continue
            elif not self._growth(piece)[3]:
                continue
            last[end] = piece
        pieces, end = [], len(part)
        while end:
            pieces.append(last[end] or part[end - 1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def __missing__(self, part: str) -> list[int]:
        ids: list[int] = []
        for piece in self.path(part):
            known = self._ids.get(piece)
            if known is None:
                ids += [self._bytes[b] for b in piece.encode("utf-8", "replace")]
            else:
                ids.append(known)
        if len(self) >= CACHED:
            self.clear()
        if len(part) <= 64:
            self[part] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        for part in PART.findall((self._prefix + text).replace(" ", SPACE) if text else ""):
            ids += self[part]
        return ids

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self._out.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self._prefix and text[:1] == " " else text


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", keep_ids: bool = True) -> DataFrame:
    """``docs`` with ``n_pieces``, ``ids_crc32`` (of little-endian 32-bit ids),
    ``restored`` (decoding gives the text back) and, if asked, ``piece_ids``
    (binary, the same 32-bit ids).  A null text has no pieces."""
    transducer: list[PieceTransducer] = []
    fields = [("n_pieces", T.LongType()), ("ids_crc32", T.LongType()), ("restored", T.BooleanType()),
              ("piece_ids", T.BinaryType())][:3 + keep_ids]

    def compute(texts: list) -> list[list]:
        if not transducer:
            transducer.append(PieceTransducer(model_file))
        rows = []
        for value in texts:
            ids = transducer[0].encode(value)
            packed = np.array(ids, "<u4").tobytes()
            # The model writes a space as the mark, so a text's own marks come back as spaces.
            same = transducer[0].decode(ids) == (value or "").replace(SPACE, " ")
            rows.append((len(ids), zlib.crc32(packed), same, packed)[:len(fields)])
        return [list(c) for c in zip(*rows)]

    return append_columns(docs, text, fields, compute)
