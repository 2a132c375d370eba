"""XXH64 of many short byte spans at once."""

from __future__ import annotations

import numpy as np
import xxhash

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))
#: Longer spans are hashed one by one.
SHORT = 256


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(lane: np.ndarray, value: np.ndarray) -> np.ndarray:
    return _turn(lane + value * P2, 31) * P1


def xxh64_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 with ``seed`` of ``data[start:start + length]`` for each span; spans of one length
    are hashed together, column by column."""
    result = np.empty(len(starts), np.uint64)
    if not len(starts):
        return result
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (len(data) + 1, 8), (1, 1))
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for members in np.split(order, cuts):
        length = int(lengths[members[0]])
        if length > SHORT:
            result[members] = [xxhash.xxh64_intdigest(data[s:s + length].tobytes(), seed)
                               for s in starts[members]]
        else:
            result[members] = _same_length(eights, starts[members], length, seed)
    return result


def _same_length(eights: np.ndarray, at: np.ndarray, length: int, seed: int) -> np.ndarray:
    word = lambda offset: eights[at + offset].view("<u8").ravel()
    first = np.uint64(seed)
    done = 0
    with np.errstate(over="ignore"):
        if length >= 32:
            lanes = [np.full(len(at), v, np.uint64) for v in (first + P1 + P2, first + P2, first, first - P1)]
            while done + 32 <= length:
                lanes = [_round(lane, word(done + 8 * k)) for k, lane in enumerate(lanes)]
                done += 32
            value = sum(_turn(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
            for lane in lanes:
                value = (value ^ _round(np.uint64(0), lane)) * P1 + P4
        else:
            value = np.full(len(at), first + P5, np.uint64)
        value = value + np.uint64(length)
        while done + 8 <= length:
            value = _turn(value ^ _round(np.uint64(0), word(done)), 27) * P1 + P4
            done += 8
        if done + 4 <= length:
            value = _turn(value ^ (word(done) & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
            done += 4
        while done < length:
            value = _turn(value ^ (word(done) & np.uint64(0xFF)) * P5, 11) * P1
            done += 1
        value = (value ^ (value >> np.uint64(33))) * P2
        value = (value ^ (value >> np.uint64(29))) * P3
    return value ^ (value >> np.uint64(32))
