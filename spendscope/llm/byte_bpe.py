"""Byte-level BPE encoding and decoding from a published rank file.

A text is split into pre-tokens by a pattern, and each is encoded on its own in
two tiers:

* a minimal perfect hash over the vocabulary resolves every pre-token that is a
  token as a whole, with one probe and one comparison;
* any other pre-token is merged byte by byte: its parts form a linked list, and
  a heap yields the adjacent pair with the lowest rank, leftmost first.

The vocabulary (tens of thousands of tokens, whatever the corpus) is broadcast.
Each Python worker keeps the ids of recent pre-tokens.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

#: Pre-tokens whose ids a worker remembers, and as many that it has not used lately.
REMEMBERED = 200_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file with a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash of byte strings: as many slots as keys, one probe a lookup.

    Keys are dealt into small buckets. Each bucket, largest first, gets the
    first displacement that moves all its keys to free slots; buckets of one
    key are given the slots that are left.
    """

    def __init__(self, keys: list[bytes]):
        self.size = n = len(keys)
        self.buckets = max(1, n // 2)
        self.shifts = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * n
        self.values = [0] * n
        dealt: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            dealt.setdefault(h % self.buckets, []).append((h, i))
        free = set(range(n))
        for bucket, members in sorted(dealt.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                slots = [free.pop()]
                self.shifts[bucket] = -1 - slots[0]
            else:
                shift = 0
                slots = self._slots(members, shift)
                while len(set(slots)) < len(slots) or not free.issuperset(slots):
                    shift += 1
                    slots = self._slots(members, shift)
                self.shifts[bucket] = shift
                free.difference_update(slots)
            for slot, (_, i) in zip(slots, members):
                self.keys[slot], self.values[slot] = keys[i], i

    def _slots(self, members: list[tuple[int, int]], shift: int) -> list[int]:
        return [self._slot(h, shift) for h, _ in members]

    def _slot(self, h: int, shift: int) -> int:
        return ((h ^ shift) * 0x9E3779B97F4A7C15 >> 40) % self.size

    def get(self, key: bytes) -> int | None:
        """The key's position in the list it was built from, or None."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % self.buckets]
        slot = -1 - shift if shift < 0 else self._slot(h, shift)
        return self.values[slot] if self.keys[slot] == key else None


class _Ids(dict):
    """Ids by pre-token, as packed 32-bit numbers; a missing one is encoded when first asked for."""

    def __init__(self, vocabulary: PerfectHash):
        super().__init__()
        self.whole = vocabulary
        self.ranks = dict(zip(vocabulary.keys, vocabulary.values))
        self.tokens = [b""] * vocabulary.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            data = piece.encode()
            found = self.whole.get(data)
            ids = array("i", self.merged(data) if found is None else (found,)).tobytes()
        if len(self) >= REMEMBERED:
            # Pre-tokens that are still in use come back from here.
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def merged(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until none is a token."""
        n, rank = len(data), self.ranks.get
        place = n.bit_length()
        mask = (1 << place) - 1
        after = list(range(1, n + 2))   # start of the next part, by start of a part
        before = list(range(-1, n))     # start of the part before
        # Rank of each part joined with the next, -1 for none; the heap holds rank and start as one number.
        pair = [rank(data[i:i + 2], -1) for i in range(n - 1)] + [-1]
        heap = [r << place | i for i, r in enumerate(pair) if r >= 0]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i = top & mask
            if pair[i] != top >> place:  # one of the two parts has changed since
                continue
            middle = after[i]
            end = after[i] = after[middle]
            pair[middle] = pair[i] = -1
            if end < n:
                before[end] = i
                pair[i] = r = rank(data[i:after[end]], -1)
                if r >= 0:
                    heappush(heap, r << place | i)
            if i:
                left = before[i]
                pair[left] = r = rank(data[left:end], -1)
                if r >= 0:
                    heappush(heap, r << place | left)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[data[i:after[i]]])
            i = after[i]
        return ids


# The tables of the vocabulary that this worker used last, by its digest.
_built: dict[str, _Ids] = {}


def _ids_of(vocabulary: Broadcast, name: str) -> _Ids:
    if name not in _built:
        _built.clear()
        _built[name] = _Ids(vocabulary.value)
    return _built[name]


class ByteBpe:
    """Encoder and decoder for text columns.

    ``tokens`` in rank order must hold every single byte. ``pattern`` splits a
    text into pre-tokens; characters that it does not match are not encoded.
    """

    def __init__(self, spark: SparkSession, tokens: list[bytes], pattern: str):
        self._vocabulary = spark.sparkContext.broadcast(PerfectHash(tokens))
        self._name = xxhash.xxh3_128_hexdigest(b"".join(b"%d:%b" % (len(t), t) for t in tokens))
        self._pattern = pattern

    def _applied(self, checked: Callable[[str, bytes], object] | None = None, name: str = "",
                 kind: pa.DataType | None = None) -> Callable[[pa.Array], pa.Array]:
        """Function from texts to ids, beside ``checked(text, decoded bytes)`` if given."""
        vocabulary, digest, pattern = self._vocabulary, self._name, self._pattern

        def applied(texts: pa.Array) -> pa.Array:
            known, split = _ids_of(vocabulary, digest), regex.compile(pattern).findall
            # One growing buffer for all ids, and no text's decoded bytes longer than needed.
            packed, ends, beside = bytearray(), [0], []
            for value in texts:
                text = value.as_py() or ""
                row = b"".join(map(known.__getitem__, split(text)))
                packed += row
                ends.append(len(packed) // 4)
                if checked:
                    ids = np.frombuffer(row, np.int32).tolist()
                    beside.append(checked(text, b"".join(map(known.tokens.__getitem__, ids))))
            flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(packed)])
            rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            return pa.StructArray.from_arrays([rows, pa.array(beside, kind)], ["ids", name]) if checked else rows

        return applied

    # Results are marked as not deterministic: Spark may otherwise encode anew for every
    # column that uses them.

    def encode(self, text: Column) -> Column:
        """Token ids of each text as an array; null and empty texts have none."""
        return arrow_udf(self._applied(), "array<int>").asNondeterministic()(text)

    def encode_and_decode(self, text: Column) -> Column:
        """Struct of the ids and, as ``decoded``, the bytes that they stand for, in one pass over the texts."""
        applied = self._applied(lambda _, decoded: decoded, "decoded", pa.binary())
        return arrow_udf(applied, "struct<ids: array<int>, decoded: binary>").asNondeterministic()(text)

    def encode_and_verify(self, text: Column) -> Column:
        """Struct of the ids and, as ``decodes``, whether they stand for exactly the text."""
        applied = self._applied(lambda text, decoded: text.encode() == decoded, "decodes", pa.bool_())
        return arrow_udf(applied, "struct<ids: array<int>, decodes: boolean>").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that each array of token ids stands for; null gives no bytes."""
        vocabulary, name = self._vocabulary, self._name

        @arrow_udf("binary")
        def decoded(rows: pa.Array) -> pa.Array:
            token = _ids_of(vocabulary, name).tokens.__getitem__
            flat = pc.list_flatten(rows).to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy()).tolist()
            # One text's ids at a time: as Python numbers they take eight times the room.
            return pa.array([b"".join(map(token, flat[a:b].tolist())) for a, b in zip([0, *ends], ends)],
                            pa.binary())

        return decoded(ids)
