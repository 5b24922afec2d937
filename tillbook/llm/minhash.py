"""Word n-gram shingling, MinHash signatures and LSH banding."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import xxhash

# Number of n-grams hashed at a time for long texts.
_CHUNK_SIZE = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two texts are a candidate pair if all ``rows`` hashes match in at least one of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the most rows per band, to minimise false positives, and the fewest bands that reach the target recall."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def word_ngrams(text: str, n: int) -> Iterable[tuple[bytes, ...]]:
    """Return the lower-cased word n-grams. A text with fewer than ``n`` words, or none, yields one n-gram of all its words."""
    words = _words(text)
    return (
        zip(*(words[start:] for start in range(n)), strict=False)
        if len(words) >= n
        else [tuple(words)]
    )


def make_sketcher(
    n: int, banding: Banding
) -> Callable[[str], tuple[bytes, np.ndarray]]:
    """Build a function that maps a text to a 128-bit digest of its n-gram set and one hash per signature band."""
    rng = np.random.default_rng(0)
    shape = (banding.bands, banding.rows)
    # Multiplying by an odd number permutes the 32-bit integers.
    permutations = rng.integers(
        2**32, size=math.prod(shape), dtype=np.uint32
    ) | np.uint32(1)
    band_multipliers = rng.integers(2**64, size=shape, dtype=np.uint64)

    def sketch(text: str) -> tuple[bytes, np.ndarray]:
        ngram_hashes = _hash_ngrams(text, n)
        high_bits = (ngram_hashes >> np.uint64(32)).astype(np.uint32)[:, None]
        signature = (high_bits[:_CHUNK_SIZE] * permutations).min(axis=0)
        for start in range(_CHUNK_SIZE, len(high_bits), _CHUNK_SIZE):
            signature = np.minimum(
                signature,
                (high_bits[start : start + _CHUNK_SIZE] * permutations).min(axis=0),
            )
        band_hashes = (signature.reshape(shape) * band_multipliers).sum(axis=1)
        return xxhash.xxh3_128_digest(ngram_hashes.tobytes()), band_hashes.view(
            np.int64
        )

    return sketch


def _words(text: str) -> list[bytes]:
    return text.lower().encode().split()


def _hash_ngrams(text: str, n: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of :func:`word_ngrams` in ascending order."""
    words = _words(text)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    ngram_hashes = np.zeros(max(1, len(words) - n + 1), np.uint64)
    for start in range(min(n, len(words))):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER
            + word_hashes[start : start + len(ngram_hashes)]
        )
    ngram_hashes.sort()
    return ngram_hashes[np.concatenate(([True], ngram_hashes[1:] != ngram_hashes[:-1]))]
