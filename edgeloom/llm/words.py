"""Words of many texts as arrays of 64-bit hashes, for use inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd

#: A word is a run of characters other than ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Odd multipliers that mix the hashes of neighbouring words.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], "u8")


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    return text.encode().lower().decode()


def hash_words(words: Sequence[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(words):
        return np.empty(0, "u8")
    codes, distinct = pd.factorize(np.array(words, object))
    return pd.util.hash_array(distinct, categorize=False)[codes]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the others, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring words; there are ``n - 1`` fewer than words."""
    if len(hashes) < n:
        return np.empty(0, "u8")
    total = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        total = scramble(total * MIX[0] + MIX[1]) + hashes[k : len(hashes) - n + 1 + k]
    return scramble(total)


def inside(lengths: np.ndarray, n: int) -> np.ndarray:
    """Which runs of ``n`` words over joined documents of these lengths stay in one document."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner[: max(0, len(owner) - n + 1)] == owner[n - 1 :]


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each document's stretch of ``values``."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
