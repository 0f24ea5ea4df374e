"""Byte-pair merging for SentencePiece models, with their text normalisation and source offsets.

Shared by token counting and by encoding.  A model file is read from its bytes, so the driver
reads it once and the tasks need no path to it.  Supported are BPE models with byte fallback
and without user-defined or unused pieces; others are refused with a ``ValueError``.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import compress, pairwise
from math import inf
from operator import add

import numpy as np
import sentencepiece

SPACE = "▁"  # stands for a blank inside pieces
# A blank after another character never lies inside a piece, so text can be cut before it.
CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Short chunks are remembered with their tokens, by each worker process.
CACHED_CHUNKS = 500_000
CACHED_CHARS = 32


class Remembered(dict):
    """Results of a function of a chunk, kept for short chunks; all are forgotten once there are too many."""

    def __init__(self, function: Callable[[str], int | bytes]):
        self.function = function

    def __missing__(self, chunk: str) -> int | bytes:
        result = self.function(chunk)
        if len(chunk) <= CACHED_CHARS:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = result
        return result


def merges(text: str, ranks: dict[str, float]) -> list[int]:
    """Join the adjacent pair of lowest rank, again and again; returns where each joined right part began.

    The symbols form a linked list and the pairs wait in a heap, so a text of n characters
    takes n log n steps.  Of equal ranks the leftmost pair is first.
    """
    n, rank, joined = len(text), ranks.get, []
    heap = [(r, i, i + 1, i + 2) for i, r in enumerate(map(rank, map(add, text, text[1:]))) if r is not None]
    if not heap:
        return joined
    heapify(heap)
    before, after = [*range(-1, n)], [*range(1, n + 1), 0]
    while heap:
        _, start, middle, end = heappop(heap)
        if after[start] != middle or after[middle] != end:
            continue  # one of the two parts has been joined to another meanwhile
        joined.append(middle)
        after[start], after[middle], before[end] = end, 0, start
        if start:
            left = before[start]
            r = rank(text[left:end])
            if r is not None:
                heappush(heap, (r, left, start, end))
        if end < n:
            right = after[end]
            r = rank(text[start:right])
            if r is not None:
                heappush(heap, (r, start, end, right))
    return joined


def short_pieces(chunk: str, ranks: dict[str, float]) -> list[str]:
    """The pieces that ``merges`` leaves, for a short chunk: looking through all pairs beats a heap there."""
    parts = list(chunk)
    found = [ranks.get(pair, inf) for pair in map(add, parts, parts[1:])]
    while found and (lowest := min(found)) < inf:
        at = found.index(lowest)
        del found[at]
        parts[at] += parts.pop(at + 1)
        if at:
            found[at - 1] = ranks.get(parts[at - 1] + parts[at], inf)
        if at < len(found):
            found[at] = ranks.get(parts[at] + parts[at + 1], inf)
    return parts


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            value, shift, at = value | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


def character_map(blob: bytes) -> dict[str, str]:
    """What a compiled character map replaces: a size, a double-array trie of keys, and NUL-ended values."""
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units, values = np.frombuffer(blob, "<u4", size // 4, 4).astype(np.int64), blob[4 + size :]
    # A unit holds a label (bits 0-7 and 31), a leaf mark (bit 8) and the offset of its children.
    labels, leaves, offsets = units & 0x800000FF, units >> 8 & 1, units >> 10 << ((units & 512) >> 6)
    found, todo, every = {}, [(int(offsets[0]), b"")], np.arange(1, 256)
    while todo:
        base, key = todo.pop()
        places = base ^ every
        inside = places < units.size
        for label in every[inside][labels[places[inside]] == every[inside]]:
            node = base ^ int(label)
            children, longer = node ^ int(offsets[node]), key + bytes([int(label)])
            if leaves[node]:
                start = int(units[children]) & 0x7FFFFFFF
                found[longer.decode()] = values[start : values.index(b"\0", start)].decode()
            todo.append((children, longer))
    return found


class Normaliser:
    """Normalises text as the model's rules say and keeps, for every byte, where it came from."""

    def __init__(self, rules: bytes):
        spec = dict(_fields(rules))
        self.map = character_map(spec.get(2, b""))
        self.prefix, self.trim, self.escape = (bool(spec.get(k, 1)) for k in (3, 4, 5))
        self.longest = max(map(len, self.map), default=0)
        self.starts = re.compile("[" + "".join(map(re.escape, sorted({k[0] for k in self.map}))) + "]") if self.map else None

    def _mapped(self, text: str) -> tuple[bytes, np.ndarray]:
        """Replace the longest key at each place; a replacement's bytes all come from the key's start."""
        raw = text.encode()
        if not self.starts or not self.starts.search(text):
            return raw, np.arange(len(raw) + 1)
        parts, sources, done, byte = [], [], 0, 0
        for match in self.starts.finditer(text):
            at = match.start()
            key = next((text[at : at + n] for n in range(self.longest, 0, -1) if text[at : at + n] in self.map), None) if at >= done else None
            if key is not None:
                plain, new = text[done:at].encode(), self.map[key].encode()
                parts += [plain, new]
                sources += [np.arange(byte, byte + len(plain)), np.full(len(new), byte + len(plain))]
                byte += len(plain) + len(key.encode())
                done = at + len(key)
        return b"".join([*parts, text[done:].encode()]), np.concatenate([*sources, np.arange(byte, len(raw) + 1)])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its UTF-8 bytes and its end the byte offset in ``text``."""
        mapped, source = self._mapped(text)
        blanks = np.frombuffer(mapped, np.uint8) == 32
        if self.trim:
            keep = ~blanks
            keep[1:] |= ~blanks[:-1]  # of several blanks, the first stays
            if blanks.any():
                words = np.flatnonzero(~blanks)
                keep[: words[0] if words.size else None] = False
                keep[words[-1] + 1 if words.size else 0 :] = False
            end = np.flatnonzero(keep)[-1] + 1 if keep.any() else 0
            source = np.append(source[:-1][keep], source[end])
            mapped, blanks = np.frombuffer(mapped, np.uint8)[keep].tobytes(), blanks[keep]
        if not mapped:
            return "", source[:1]
        result = mapped.decode()
        if self.escape:
            result = result.replace(" ", SPACE)
            source = np.append(np.repeat(source[:-1], np.where(blanks, 3, 1)), source[-1])
        if self.prefix:
            mark = SPACE if self.escape else " "
            result, source = mark + result, np.concatenate([np.full(len(mark.encode()), source[0]), source])
        return result, source


class PieceModel:
    """A SentencePiece BPE model: ranks and ids of its pieces, its normaliser and its decoder."""

    def __init__(self, blob: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=blob)
        spec = dict(_fields(blob))
        self.normaliser = Normaliser(spec.get(3, b""))
        trainer = dict(_fields(spec.get(2, b"")))
        plain = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.ranks = {piece: -sp.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if trainer.get(3) != 2 or trainer.get(24) or not sp.is_byte(self.byte_ids[0]) or any(k == 1 and dict(_fields(p)).get(3) in (4, 5) for k, p in _fields(blob)):
            raise ValueError("a BPE model with byte fallback and without user-defined or unused pieces is needed")
        if any(SPACE in p.lstrip(SPACE) or not self.ids.keys() >= set(p) for p in self.ids):
            raise ValueError("a piece holds a blank after another character, or a character that is no piece")
        self.packed = {p: struct.pack("<I", i) for p, i in self.ids.items()}
        self.sizes = np.ones(sp.vocab_size(), np.int64)  # bytes that each id stands for
        self.sizes[list(self.ids.values())] = [len(p.encode()) for p in self.ids]
        self.letters = frozenset(p for p in self.ids if len(p) == 1)
        self.counts, self.encoded = Remembered(self._count), Remembered(self._encode)

    def _count(self, chunk: str) -> int:
        symbols = len(chunk)
        if not self.letters.issuperset(chunk):  # a character that is no piece is as many symbols as bytes
            symbols = sum(1 if c in self.letters else len(c.encode()) for c in chunk)
        return symbols - len(merges(chunk, self.ranks))

    def count(self, text: str) -> int:
        """Number of tokens: the symbols at first, less one for each merge.  No ids are looked up."""
        return sum(map(self.counts.__getitem__, CHUNKS.findall(self.normaliser(text)[0])))

    def _encode(self, chunk: str) -> bytes:
        if len(chunk) <= CACHED_CHARS:
            parts = short_pieces(chunk, self.ranks)
        else:
            begins = bytearray(b"\1") * len(chunk)
            for middle in merges(chunk, self.ranks):
                begins[middle] = 0
            parts = [chunk[a:b] for a, b in pairwise([*compress(range(len(chunk)), begins), len(chunk)])]
        return b"".join([self.packed.get(p) or self._as_bytes(p) for p in parts])

    def _as_bytes(self, letter: str) -> bytes:
        """A character that is no piece, as one id for each of its bytes."""
        raw = letter.encode()
        return struct.pack(f"<{len(raw)}I", *[self.byte_ids[x] for x in raw])

    def encode(self, text: str) -> tuple[bytes, np.ndarray]:
        """Ids as little-endian unsigned 32-bit integers, and for each the first byte in ``text`` and that after its last."""
        normal, source = self.normaliser(text)
        ids = b"".join(map(self.encoded.__getitem__, CHUNKS.findall(normal)))
        bounds = source[np.cumsum(np.concatenate([[0], self.sizes[np.frombuffer(ids, "<u4")]]))]
        return ids, np.stack([bounds[:-1], bounds[1:]], axis=1)


@lru_cache(maxsize=2)
def piece_model(blob: bytes) -> PieceModel:
    """The model of a file's bytes, made once in each worker process."""
    return PieceModel(blob)
