"""Deterministic random numbers derived by hashing a seed and a row's key columns.

Unlike ``rand()``, the values are stable across repartitioning and task retries. Draws with different seeds
are independent, so each caller adds its purpose to the seed: ``f"{seed}:noise"``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName

Seed = int | str
DEFAULT_SEED = 42

_RANDOM_BITS = 52


def uniform(seed: Seed, *key_cols: ColumnOrName) -> Column:
    """Draw a uniform random number from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(str(seed)), *key_cols), 64 - _RANDOM_BITS
    )
    return (bits + 0.5) / float(2**_RANDOM_BITS)


def uniform_integer(low: int, high: int, seed: Seed, *key_cols: ColumnOrName) -> Column:
    """Draw a uniform random integer between ``low`` and ``high``, inclusive."""
    return (F.floor(uniform(seed, *key_cols) * (high - low + 1)) + low).cast("int")


def normal(seed: Seed, *key_cols: ColumnOrName) -> Column:
    """Draw from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(F.log(uniform(f"{seed}:radius", *key_cols)) * -2)
    return radius * F.cos(uniform(f"{seed}:angle", *key_cols) * math.tau)


def weighted_random_key(
    entries: ColumnOrName, seed: Seed, *key_cols: ColumnOrName
) -> Column:
    """Sample one ``key`` from an array of entries, weighted by ``value``; null if no weight is positive.

    Each entry with a positive weight draws an exponential waiting time with that weight as its rate, and the
    entry with the minimum is selected.
    """

    def draw_waiting_time(entry: Column) -> Column:
        waiting_time = (
            -F.log(uniform(seed, *key_cols, entry["key"], entry["value"]))
            / entry["value"]
        )
        return F.struct(waiting_time.alias("waiting"), entry["key"].alias("key"))

    return F.array_min(
        F.transform(
            F.filter(entries, lambda entry: entry["value"] > 0), draw_waiting_time
        )
    )["key"]
