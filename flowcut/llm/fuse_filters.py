"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key.

Every key has three places, in three neighbouring segments of a byte array, and the
bytes there combine to the key's fingerprint.  A key of the set is always found; any
other key is found with a chance of 1 in 256.  A filter can't be changed, so it suits
data that never change.
"""

from __future__ import annotations

import math
import struct
from itertools import count

import numpy as np

HEADER = struct.Struct("<QII")  # seed, segment length, segments that places start in
MIXERS = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def _hashes(keys: np.ndarray, seed: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for factor in MIXERS:
        mixed = (mixed ^ (mixed >> np.uint64(33))) * factor
    return mixed ^ (mixed >> np.uint64(33))


def _places(hashes: np.ndarray, length: int, segments: int) -> np.ndarray:
    """The three places of each hash, one row per segment offset."""
    start = ((hashes >> np.uint64(32)) * np.uint64(length * segments)) >> np.uint64(32)
    inside = np.uint64(length - 1)
    return np.stack(
        [start, (start + np.uint64(length)) ^ ((hashes >> np.uint64(18)) & inside), (start + np.uint64(2 * length)) ^ (hashes & inside)]
    ).astype(np.int64)


def _prints(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))).astype(np.uint8)


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, their own place), each key alone at its place once earlier rounds are gone; None if stuck."""
    keys = np.arange(places.shape[1])
    users = np.bincount(places.ravel(), minlength=size)
    combined = np.zeros(size, np.int64)  # the exclusive or of the keys at a place: the key itself once it is alone
    np.bitwise_xor.at(combined, places.ravel(), np.tile(keys, 3))
    rounds, left = [], len(keys)
    alone = np.flatnonzero(users == 1)
    while len(alone):
        free, first = np.unique(combined[alone], return_index=True)
        rounds.append((free, alone[first]))
        left -= len(free)
        touched = places[:, free].ravel()
        np.subtract.at(users, touched, 1)
        np.bitwise_xor.at(combined, touched, np.tile(free, 3))
        alone = np.unique(touched[users[touched] == 1])
    return None if left else rounds


def build_filter(keys: np.ndarray) -> bytes:
    """The filter of ``keys`` (64-bit integers, repeats allowed, at least one)."""
    keys = np.unique(keys)
    scale = math.log(max(len(keys), 3))
    length = 1 << int(scale / math.log(3.33) + 2.25)
    room = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / scale)
    segments = max(1, math.ceil(room / length) - 2)
    size = (segments + 2) * length
    for seed in count(1):
        hashes = _hashes(keys, seed)
        places = _places(hashes, length, segments)
        rounds = _peel(places, size)
        if rounds is not None:
            break
    slots, prints = np.zeros(size, np.uint8), _prints(hashes)
    for found, own in reversed(rounds):
        slots[own] = prints[found] ^ np.bitwise_xor.reduce(slots[places[:, found]], axis=0)
    return HEADER.pack(seed, length, segments) + slots.tobytes()


def filter_holds(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` may be in the filter; False is certain."""
    seed, length, segments = HEADER.unpack_from(data)
    slots = np.frombuffer(data, np.uint8, offset=HEADER.size)
    hashes = _hashes(keys, seed)
    return np.bitwise_xor.reduce(slots[_places(hashes, length, segments)], axis=0) == _prints(hashes)
