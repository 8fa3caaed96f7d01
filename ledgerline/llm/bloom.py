"""Bloom filters that Spark builds in parallel and workers test with numpy."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ODD = np.uint64(0xBF58476D1CE4E5B9)
GOLDEN = 0x9E3779B97F4A7C15


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spreads 64-bit values evenly; each seed gives an independent-looking result."""
    values = values + np.uint64((seed + 1) * GOLDEN % 2**64)
    values = (values ^ (values >> np.uint64(30))) * ODD
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Bloom:
    """A bit array in 64-bit words; ``contains`` never misses a key that was put in."""

    words: np.ndarray
    hashes: int
    seed: int

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for bits in bit_positions(keys, len(self.words) * 64, self.hashes, self.seed):
            found &= (self.words[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1
        return found


def bit_positions(keys: np.ndarray, size: int, hashes: int, seed: int):
    """The bits of each key, one array per hash function."""
    for i in range(hashes):
        yield mix(keys.astype(np.uint64), seed * 64 + i) % np.uint64(size)


def build_bloom(keys: DataFrame, n_keys: int, error: float, seed: int = 0, most_bytes: int | None = None) -> Bloom:
    """A filter over the single bigint column of ``keys``, sized for ``n_keys`` and ``error``.

    ``most_bytes`` bounds the size; a smaller filter than needed lets more other keys through.
    Tasks set bits in parallel and the words they touch are combined before the driver sees them.
    """
    bits = max(64.0, n_keys * -math.log(error) / math.log(2) ** 2)
    words = math.ceil(min(bits, 8 * (most_bytes or math.inf)) / 64)
    hashes = max(1, min(16, round(words * 64 / max(1, n_keys) * math.log(2))))

    def touched(batches):
        own = np.zeros(words, np.uint64)
        for batch in batches:
            for at in bit_positions(batch.column(0).to_numpy().view(np.uint64), words * 64, hashes, seed):
                np.bitwise_or.at(own, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(own[at].view(np.int64))], ["word", "bits"])

    table = keys.mapInArrow(touched, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(words, np.uint64)
    filled[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return Bloom(filled, hashes, seed)
