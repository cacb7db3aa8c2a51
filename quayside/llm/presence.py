"""Which n-grams of characters a text holds, as numbers of a fixed range."""

from __future__ import annotations

import numpy as np

_STEP, _SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)  # odd multipliers


def gram_buckets(text: str, longest: int, bits: int) -> np.ndarray:
    """Distinct hash buckets (below ``2**bits``) of all n-grams of 1 to ``longest`` characters, in order."""
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    seen = np.zeros(1 << bits, bool)
    shift = np.uint32(32 - bits)
    grams = np.zeros(len(characters) + 1, np.uint32)
    for n in range(1, min(longest, len(characters)) + 1):
        grams = grams[:-1] * _STEP + characters[n - 1 :] + np.uint32(n)
        seen[(grams * _SPREAD) >> shift] = True
    return np.flatnonzero(seen)
