"""Probability of a word over all its segmentations into vocabulary pieces.

The pieces come from an existing SentencePiece vocabulary and their probabilities
from training texts. The forward recursion runs over the bytes of many words at once, in log space.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import sentencepiece

from stancelens.llm.textblocks import BYTE_VALUE_CASED, mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 18
#: Longer words go through a dictionary, one at a time.
_LONG = 48


@dataclass
class PieceModel:
    """Natural log-probabilities of pieces; a leading space starts a word."""

    scores: dict[bytes, float]
    end: float
    longest: int
    levels: list[tuple[np.ndarray, np.ndarray]]  # hash tables: keys, scores


def _extend(h: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Hash of a string from the hash of its tail and the byte before it."""
    return BYTE_VALUE_CASED[byte] + _STEP * h


def _tables(scores: dict[bytes, float]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Tables without collisions; what finds its slot taken goes to the next one."""
    h = np.zeros(len(scores), dtype=np.uint64)
    for i, piece in enumerate(scores):
        value = 0
        for byte in reversed(piece):
            value = (int(BYTE_VALUE_CASED[byte]) + int(_STEP) * value) & 0xFFFFFFFFFFFFFFFF
        h[i] = value
    value = np.array(list(scores.values()), dtype=np.float32)
    levels = []
    while len(h):
        slot = mix(h + np.uint64(len(levels))) >> np.uint64(64 - _SLOT_BITS)
        _, first = np.unique(slot, return_index=True)
        keys, logs = np.zeros(1 << _SLOT_BITS, np.uint64), np.full(1 << _SLOT_BITS, -np.inf, np.float32)
        keys[slot[first]], logs[slot[first]] = h[first], value[first]
        levels.append((keys, logs))
        h, value = np.delete(h, first), np.delete(value, first)
    return levels


def read_pieces(vocabulary: bytes) -> sentencepiece.SentencePieceProcessor:
    """The vocabulary in the bytes of a SentencePiece model file."""
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary)


def count_pieces(model: sentencepiece.SentencePieceProcessor, words: list[str], counts: np.ndarray) -> np.ndarray:
    """How often each piece occurs in words that occur ``counts`` times."""
    pieces = model.encode(words, out_type=int)
    times = np.repeat(counts, np.fromiter(map(len, pieces), np.int64, len(pieces)))
    ids = np.fromiter(chain.from_iterable(pieces), np.int64, len(times))
    return np.bincount(ids, weights=times, minlength=model.vocab_size()).astype(np.int64)


def learn_pieces(vocabulary: bytes, counts: np.ndarray, ends: int) -> PieceModel:
    """Probabilities of pieces from their counts in ``ends`` training texts.

    Each piece, and the end of a text, counts once more than it was seen. All
    bytes are pieces, so that every word has a probability.
    """
    model = read_pieces(vocabulary)
    seen = {bytes([b]): 1 for b in range(256)}
    for i, n in enumerate(counts.tolist()):
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            continue
        piece = bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        if piece and b" " not in piece[1:]:
            seen[piece] = seen.get(piece, 1) + n
    total = np.log(sum(seen.values()) + ends + 1)
    scores = {piece: float(np.log(n) - total) for piece, n in seen.items()}
    return PieceModel(scores, float(np.log(ends + 1) - total), max(map(len, scores)), _tables(scores))


def _one(model: PieceModel, word: bytes) -> float:
    word = b" " + word
    best = [0.0]
    for j in range(1, len(word) + 1):
        terms = [best[i] + s for i in range(max(0, j - model.longest), j) if (s := model.scores.get(word[i:j])) is not None]
        top = max(terms)
        best.append(top + float(np.log(sum(np.exp(np.array(terms) - top)))))
    return best[-1]


def log_probabilities(model: PieceModel, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Natural log of the marginal probability of each word data[start:end]."""
    out = np.zeros(len(start))
    length = end - start
    for i in np.flatnonzero(length > _LONG):
        out[i] = _one(model, data[start[i] : end[i]].tobytes())
    for n in np.unique(length[length <= _LONG]):
        rows = np.flatnonzero(length == n)
        # One line for each byte, so that a step reads neighbouring memory.
        text = np.concatenate([np.full((1, len(rows)), 32, np.uint8), data[start[rows] + np.arange(n)[:, None]]])
        forward = np.full((n + 2, len(rows)), -np.inf, dtype=np.float32)
        forward[0] = 0
        for j in range(1, n + 2):
            h = np.zeros(len(rows), dtype=np.uint64)
            for i in range(j - 1, max(-1, j - 1 - model.longest), -1):
                h = _extend(h, text[i])
                for level, (keys, logs) in enumerate(model.levels):
                    slot = mix(h + np.uint64(level)) >> np.uint64(64 - _SLOT_BITS)
                    hit = np.flatnonzero(keys[slot] == h)
                    if len(hit):
                        forward[j, hit] = np.logaddexp(forward[j, hit], forward[i, hit] + logs[slot[hit]])
        out[rows] = forward[n + 1]
    return out
