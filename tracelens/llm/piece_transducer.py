"""SentencePiece encoding as a shortest path through a weighted transducer.

A model file is compiled into a transducer with three parts: the normaliser,
which marks spaces; one arc per vocabulary piece; and byte arcs for characters
that no piece covers. Composed with a text, its states are places in the text
together with the piece that ends there, and the encoding is the path of least
weight.

In a unigram model an arc weighs what its piece costs. In a merge model (BPE)
the vocabulary's merge order decides: two pieces may follow each other only if
merging their joint text would leave exactly these two, and all other arcs
weigh the same. A character after one written as bytes may always follow, since
no merge reaches across it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: Weight of a character written as bytes; any path through pieces is cheaper.
BYTE_WEIGHT = 1e6
#: Segments in a generation, and piece pairs, that a transducer remembers.
REMEMBERED = 150_000

#: Two piece ids are remembered as one number, the first times this plus the second.
PAIR = 1 << 32
#: Where a piece ends in the prefix tree, this leads to its id; no character is empty.
END = ""
#: Stands in a path for a character written as bytes.
AS_BYTES = -1

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6


class _Segments(dict[str, bytes]):
    """Encoded segments, as packed ids: those met lately and the generation before them."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, segment: str) -> bytes:
        found = self.older.get(segment) or np.array(self.encode(segment), np.int32).tobytes()
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[segment] = found
        return found


class PieceTransducer:
    def __init__(self, model_file: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError(f"the normaliser {rules.name!r} is not supported: it changes texts beyond recovery")
        self.leading_space = rules.add_dummy_prefix
        self.merges = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.costs = {p.piece: (i, -p.score) for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        #: The bytes that each id stands for.
        self.spelled = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
            else b"" if p.type in (CONTROL, UNKNOWN)
            else p.piece.replace(SPACE, " ").encode()
            for p in model.pieces
        ]
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback, so texts could not be decoded exactly")
        self.longest = max(map(len, self.costs), default=1)
        self.pieces = [p.piece for p in model.pieces]
        #: Characters of each piece by id; the last is that of AS_BYTES.
        self.sizes = [*map(len, self.pieces), 1]
        # The pieces' arcs as a prefix tree: characters lead to subtrees, and the key END to a whole piece's id.
        self.tree: dict = {}
        for piece, (i, _) in self.costs.items():
            node = self.tree
            for character in piece:
                node = node.setdefault(character, {})
            node[END] = i
        # Where no piece can reach across, a text falls apart into independent segments.
        joined = {c for piece in self.costs if len(piece) > 1 for c in piece}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.costs) or "\n" in joined:
            self.segments = re.compile(r".+", re.DOTALL)
        else:
            self.segments = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.known = _Segments(self.shortest_path)
        self.allowed: dict[int, bool] = {}

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        normal = (SPACE if self.leading_space else "") + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.segments.findall(normal))), np.int32)

    def shortest_path(self, text: str) -> list[int]:
        """Piece ids on the path of least weight through the composed transducer."""
        path, start = [], 0
        for piece in self._free_path(text) if self.merges else self._least_path(text):
            if piece == AS_BYTES:
                path += [self.bytes[b] for b in text[start].encode()]
            else:
                path.append(piece)
            start += self.sizes[piece]
        return path

    def arcs(self, text: str, start: int) -> list[int]:
        """Ids of the pieces that start at a place in the text, shortest first; a character that is no piece comes as bytes."""
        node, found = self.tree, []
        for character in text[start : start + self.longest]:
            if character not in node:
                break
            node = node[character]
            if END in node:
                found.append(node[END])
        if not found or self.sizes[found[0]] > 1:
            found.insert(0, AS_BYTES)
        return found

    def _free_path(self, text: str) -> list[int]:
        """Pieces on the path in a merge model.

        All arcs weigh the same, so the first path that reaches the end is a
        shortest one. Longer arcs are tried first; a state without a way on
        (a place and the piece before it) is left and never entered again.
        """
        sizes, allowed, size = self.sizes, self.allowed, len(text)
        path, open_arcs, dead = [], [self.arcs(text, 0)], set()
        start, left, arcs = 0, AS_BYTES, open_arcs[0]
        while start < size:
            while arcs:
                piece = arcs.pop()
                if left >= 0 and piece >= 0:
                    if (ok := allowed.get(left * PAIR + piece)) is None:
                        ok = self.may_follow(left, piece)
                    if not ok:
                        continue
                end = start + sizes[piece]
                if not dead or (end, piece) not in dead:
                    path.append(piece)
                    start, left, arcs = end, piece, self.arcs(text, end)
                    open_arcs.append(arcs)
                    break
            else:
                dead.add((start, left))
                path.pop(), open_arcs.pop()
                start, left, arcs = start - sizes[left], path[-1] if path else AS_BYTES, open_arcs[-1]
        return path

    def _least_path(self, text: str) -> list[int]:
        """Pieces on the path in a unigram model, by the least weight of each place in the text."""
        weight, before = [0.0] + [float("inf")] * len(text), [AS_BYTES] * (len(text) + 1)
        for start in range(len(text)):
            for piece in self.arcs(text, start):
                end = start + self.sizes[piece]
                cost = weight[start] + (BYTE_WEIGHT if piece == AS_BYTES else self.costs[self.pieces[piece]][1])
                if cost < weight[end]:
                    weight[end], before[end] = cost, piece
        path, end = [], len(text)
        while end:
            path.append(before[end])
            end -= self.sizes[before[end]]
        return path[::-1]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two pieces would end with exactly these two."""
        pair = left * PAIR + right
        found = self.allowed.get(pair)
        if found is None:
            if len(self.allowed) >= REMEMBERED:
                self.allowed.clear()
            both = [self.pieces[left], self.pieces[right]]
            found = self.allowed[pair] = self.merged("".join(both)) == both
        return found

    def merged(self, text: str) -> list[str]:
        """The text's characters, with the best mergeable neighbours joined until none is left."""
        costs, never = self.costs, (0, float("inf"))
        parts = list(text)
        joints = [costs.get(a + b, never)[1] for a, b in zip(parts, parts[1:])]
        while joints and (best := min(joints)) < never[1]:
            at = joints.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joints[at]
            # Only the joints beside the new part have changed.
            for i in range(max(at - 1, 0), min(at + 1, len(joints))):
                joints[i] = costs.get(parts[i] + parts[i + 1], never)[1]
        return parts

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; control pieces are silent."""
        data = b"".join(map(self.spelled.__getitem__, ids))
        text = data.decode(errors="replace")
        return text[1:] if self.leading_space and text.startswith(" ") else text
