"""SHA-256 of many texts at once, with states that can be kept and resumed.

A digest in lower-case hex is 64 bytes long, just one block of SHA-256. So what a hash has taken in
after any number of digests is eight 32-bit words, which a table can hold. Blocks and states have
one row for each hash that is worked on.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


def _primes(n: int) -> list[int]:
    found: list[int] = []
    candidate = 2
    while len(found) < n:
        if all(candidate % p for p in found):
            found.append(candidate)
        candidate += 1
    return found


def _fraction(prime: int, root: int) -> int:
    """The first 32 bits behind the point of the prime's square (2) or cube (3) root."""
    scaled, low, high = prime << (32 * root), 0, 1 << 40
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if middle**root <= scaled else (low, middle)
    return low & 0xFFFFFFFF


START = np.array([_fraction(p, 2) for p in _primes(8)], np.uint32)
_ROUND_KEYS = np.array([_fraction(p, 3) for p in _primes(64)], np.uint32)


def _turn(x: np.ndarray, *bits: int) -> np.ndarray:
    """The exclusive or of the words turned right by each number of bits."""
    out = np.zeros_like(x)
    for b in bits:
        out ^= (x >> np.uint32(b)) | (x << np.uint32(32 - b))
    return out


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states (n, 8) after one more block each (n, 64 bytes)."""
    words = list(np.ascontiguousarray(blocks).view(">u4").astype(np.uint32).T)
    for i in range(16, 64):
        low, high = words[i - 15], words[i - 2]
        words.append(
            words[i - 16] + (_turn(low, 7, 18) ^ (low >> np.uint32(3))) + words[i - 7] + (_turn(high, 17, 19) ^ (high >> np.uint32(10)))
        )
    a, b, c, d, e, f, g, h = states.T
    for word, key in zip(words, _ROUND_KEYS, strict=True):
        add = h + _turn(e, 6, 11, 25) + ((e & f) ^ (~e & g)) + key + word
        a, b, c, d, e, f, g, h = add + _turn(a, 2, 13, 22) + ((a & b) ^ (a & c) ^ (b & c)), a, b, c, d + add, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], 1)


def finish(states: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """The digests, as rows of 64 hex characters, of hashes that have taken in ``n_blocks`` whole blocks."""
    closing = np.zeros((len(states), BLOCK), np.uint8)
    closing[:, 0] = 0x80
    closing[:, 56:] = (np.asarray(n_blocks, ">u8") * 8 * BLOCK).astype(">u8").view(np.uint8).reshape(-1, 8)
    digest = absorb(states, closing).astype(">u4").view(np.uint8)
    halves = np.stack([digest >> 4, digest & 15], 2).reshape(len(states), BLOCK)
    return np.frombuffer(b"0123456789abcdef", np.uint8)[halves]
