"""Random numbers made from a row's key.

Unlike ``rand``, they do not depend on how rows are ordered or partitioned, so a rerun or a
retried task draws the same numbers.
"""

import math
import sys
from collections.abc import Mapping

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    cos,
    get,
    lit,
    log1p,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

# Tasks receive this module's functions themselves, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FRACTION_BITS = 53
# The five primes of the XXH64 hash.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def uniform(seed: int, *key: Column | str) -> Column:
    """A number spread evenly over [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def normal(seed: int, *key: Column | str) -> Column:
    """A standard normal number, by the Box-Muller transform."""
    radius = sqrt(-2 * log1p(-uniform(seed, lit("radius"), *key)))
    return radius * cos(2 * math.pi * uniform(seed, lit("angle"), *key))


def weighted_choice(counts: Mapping[int, int], seed: int, *key: Column | str) -> Column:
    """One of the values, as often as its count says."""
    values, kept, aliases = build_alias_table(counts)
    draw = uniform(seed, *key) * len(counts)
    slot = draw.cast("int")
    is_own = draw - slot < get(lit(kept), slot)
    return when(is_own, get(lit(values), slot)).otherwise(get(lit(aliases), slot))


def build_alias_table(
    counts: Mapping[int, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walker's alias method: the values, the share of its slot that each keeps, and its alias.

    Each value owns an equal slot, and a rare one hands the rest of its slot to a common one.
    """
    values = np.array(list(counts), dtype=np.int32)
    total = sum(counts.values())
    kept = [count * len(counts) for count in counts.values()]
    aliases = values.copy()
    rare = [slot for slot, share in enumerate(kept) if share < total]
    common = [slot for slot, share in enumerate(kept) if share >= total]
    while rare:
        slot, donor = rare.pop(), common[-1]
        aliases[slot] = values[donor]
        kept[donor] -= total - kept[slot]
        if kept[donor] < total:
            rare.append(common.pop())
    return values, np.array(kept, dtype=float) / total, aliases


def key_hashes(seed: int, *key: Column | str) -> Column:
    """The start of a key, from which the functions below draw as those above do, but in NumPy."""
    parts = ([], [lit("radius")], [lit("angle")])
    return array(*(xxhash64(lit(seed), *part, *key) for part in parts))


def sample_normals(start: list[int], ends: np.ndarray) -> np.ndarray:
    """:func:`normal` for the keys with the ``key_hashes`` ``start`` and one of the ``ends``."""
    radius = np.sqrt(-2 * np.log1p(-_sample_uniforms(start[1], ends)))
    return radius * np.cos(2 * math.pi * _sample_uniforms(start[2], ends))


def sample_weighted_choices(
    table: tuple, start: list[int], ends: np.ndarray
) -> np.ndarray:
    """:func:`weighted_choice` from an ``alias_table``, for keys as in :func:`normals`."""
    values, kept, aliases = table
    draws = _sample_uniforms(start[0], ends) * len(values)
    slots = draws.astype(np.intp)
    return np.where(draws - slots < kept[slots], values[slots], aliases[slots])


def extend_key_hashes(start: int, ends: np.ndarray) -> np.ndarray:
    """``xxhash64`` of a key that hashes to ``start``, after one more 32-bit or 64-bit number."""
    seeded = np.uint64((start + _P5 + ends.itemsize) % 2**64)
    if ends.itemsize == 4:
        mixed = (
            _rotate_left(seeded ^ ends.view(np.uint32) * np.uint64(_P1), 23) * _P2 + _P3
        )
    else:
        mixed = (
            _rotate_left(
                seeded ^ _rotate_left(ends.view(np.uint64) * _P2, 31) * _P1, 27
            )
            * _P1
            + _P4
        )
    for shift, factor in ((33, _P2), (29, _P3)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ mixed >> 32


def _rotate_left(values: np.ndarray, places: int) -> np.ndarray:
    return values << places | values >> (64 - places)


def _sample_uniforms(start: int, ends: np.ndarray) -> np.ndarray:
    bits = extend_key_hashes(start, ends) >> (64 - _FRACTION_BITS)
    return bits.view(np.int64) * 2.0**-_FRACTION_BITS
