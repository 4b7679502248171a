"""Vectorised tokenization of text batches into hashed words and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection from 64-bit integers to pseudorandom values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def run_indices(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(run_lengths)), run_lengths)


def run_offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given the lengths of consecutive runs."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, in order.

    Word i starts at ``data[starts[i]]``. Hashes are ASCII case-insensitive. `counts` holds the
    word count of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(
        cls, texts: Sequence[bytes], separators: bytes = WHITE_SPACE
    ) -> WordBatch:
        """Split texts into non-empty words delimited by spaces or any byte in `separators`."""
        joined = b" ".join([b"", *texts, b""])
        normalised = joined.lower().translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        byte_values = np.frombuffer(normalised, np.uint8)
        boundaries = np.flatnonzero(np.diff(byte_values != ord(" "))) + 1
        starts, ends = boundaries[::2], boundaries[1::2]

        # Polynomial hash of each word, rescaled by inverse powers to be position-independent.
        sums = np.add.reduceat(
            byte_values * _powers(GOLDEN_GAMMA, len(byte_values)), boundaries
        )[::2]
        sums *= _powers(_GAMMA_INVERSE, len(byte_values))[starts]
        hashes = mix64(mix64(sums) + (ends - starts).astype(np.uint64))

        text_ends = np.cumsum([len(text) + 1 for text in texts])
        counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        return cls(np.frombuffer(joined, np.uint8), starts, hashes, counts)

    def windows(self, width: int) -> np.ndarray:
        """Hash the `width`-word n-gram starting at each word, truncated at the end of its text."""
        padding = width - 1
        positions = np.arange(len(self.hashes)) + padding * run_indices(self.counts)
        padded = np.zeros(
            len(self.hashes) + padding * (len(self.counts) + 1), np.uint64
        )
        padded[positions] = self.hashes
        ngram_hashes = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(width):
            ngram_hashes = (
                ngram_hashes * GOLDEN_GAMMA
                + padded[offset : offset + len(ngram_hashes)]
            )
        return mix64(ngram_hashes[positions])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, count))
