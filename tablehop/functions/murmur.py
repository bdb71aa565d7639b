"""The legacy 31-bit row hash, vectorised with NumPy and exposed as a Pandas UDF.

The hash is MurmurHash3 (x86, 32 bit) as the JVM's Scala standard library applies it
to a string: the input is the string's UTF-16 code units, taken two at a time, with
the seed below. The signed result is folded onto the non-negative integers with
``-(h + 1)`` for negative ``h`` (that is ``~h``, not ``abs``), so every value fits a
Java ``int`` and a sum of them fits a ``bigint`` for up to 2**32 rows.

Spark's own ``hash()`` is Murmur3 over UTF-8 bytes with another seed, so it cannot
stand in. The UDF is Arrow-batched: each batch is hashed with whole-array NumPy
operations, looping only over the pair index of the longest string in the batch.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

try:
    from pyspark import cloudpickle

    # Ship this module's code with the UDF, so executors need not install the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

# Constants of MurmurHash3 x86_32 and the seed of the JVM's string hash.
STRING_SEED = 0xF7CA7FD2
C1 = 0xCC9E2D51
C2 = 0x1B873593
MIX_ADD = 0xE6546B64
FMIX1 = 0x85EBCA6B
FMIX2 = 0xC2B2AE35

_U32 = np.uint32


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << _U32(r)) | (x >> _U32(32 - r))


def _scramble(k: np.ndarray) -> np.ndarray:
    return _rotl(k * _U32(C1), 15) * _U32(C2)


def murmur31_array(strings) -> np.ndarray:
    """Hash a sequence of Python strings; returns an int64 array (-1 marks a null input)."""
    n = len(strings)
    out = np.full(n, -1, dtype=np.int64)
    if n == 0:
        return out
    present = np.fromiter((s is not None for s in strings), dtype=bool, count=n)
    idx_present = np.nonzero(present)[0]
    if idx_present.size == 0:
        return out
    encoded = [strings[i].encode("utf-16-le", "surrogatepass") for i in idx_present]
    units_per = np.fromiter((len(b) // 2 for b in encoded), dtype=np.int64, count=len(encoded))
    buf = np.frombuffer(b"".join(encoded), dtype="<u2").astype(np.uint32)
    starts = np.zeros(len(encoded), dtype=np.int64)
    if len(encoded) > 1:
        np.cumsum(units_per[:-1], out=starts[1:])

    h = np.full(len(encoded), STRING_SEED, dtype=np.uint32)
    pairs = units_per // 2
    order = np.argsort(-pairs, kind="stable")  # longest first: active rows form a prefix
    sorted_pairs = pairs[order]
    max_pairs = int(sorted_pairs[0]) if sorted_pairs.size else 0
    if max_pairs:
        # active[j] = number of strings with more than j pairs
        counts = np.bincount(sorted_pairs, minlength=max_pairs + 1)
        active = len(encoded) - np.cumsum(counts)
        ordered_starts = starts[order]
        for j in range(max_pairs):
            k = int(active[j])
            base = ordered_starts[:k] + 2 * j
            word = (buf[base] << _U32(16)) + buf[base + 1]
            rows = order[:k]
            hk = h[rows] ^ _scramble(word)
            h[rows] = _rotl(hk, 13) * _U32(5) + _U32(MIX_ADD)

    odd = (units_per % 2) == 1
    if odd.any():
        last = buf[starts[odd] + units_per[odd] - 1]
        h[odd] = h[odd] ^ _scramble(last)

    h ^= units_per.astype(np.uint32)
    h ^= h >> _U32(16)
    h *= _U32(FMIX1)
    h ^= h >> _U32(13)
    h *= _U32(FMIX2)
    h ^= h >> _U32(16)

    signed = h.view(np.int32).astype(np.int64)
    out[idx_present] = np.where(signed < 0, -(signed + 1), signed)
    return out


def murmur31_py(s: str) -> int:
    """Plain-Python form of the same hash, for one string (used to cross-check)."""
    units = np.frombuffer(s.encode("utf-16-le", "surrogatepass"), dtype="<u2").tolist()
    m = 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & m

    def scramble(k):
        return (rotl((k * C1) & m, 15) * C2) & m

    h = STRING_SEED
    n = len(units)
    for i in range(0, n - 1, 2):
        h = (rotl(h ^ scramble((units[i] << 16) + units[i + 1]), 13) * 5 + MIX_ADD) & m
    if n % 2:
        h ^= scramble(units[-1])
    h ^= n
    h ^= h >> 16
    h = (h * FMIX1) & m
    h ^= h >> 13
    h = (h * FMIX2) & m
    h ^= h >> 16
    if h >= 1 << 31:
        h -= 1 << 32
    return -(h + 1) if h < 0 else h


@F.pandas_udf(IntegerType())
def _murmur31_udf(s: pd.Series) -> pd.Series:
    values = s.to_numpy(dtype=object)
    hashed = murmur31_array([None if v is None or v is pd.NA else v for v in values])
    result = pd.Series(hashed, dtype="Int64")
    result[hashed < 0] = pd.NA
    return result.astype("Int32")


def murmur31(col: Column | str) -> Column:
    """The 31-bit legacy hash of a string column, as an ``int`` column (NULL stays NULL)."""
    return _murmur31_udf(F.col(col) if isinstance(col, str) else col)
