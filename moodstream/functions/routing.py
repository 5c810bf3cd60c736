"""Routing draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deployed routing shares: 20% Paris, 40% London, 40% New York.
DEFAULT_WEIGHTS = (("paris", 20), ("london", 40), ("nyc", 40))
DEFAULT_SEED = 42


def seeded_draw(value: Column, seed: int = DEFAULT_SEED, modulus: int = 100) -> Column:
    """Deterministic draw in [0, modulus) from a payload.

    The first 8 hex digits of md5 over the UTF-8 bytes of ``'<seed>:' + value``, read as
    an unsigned integer, modulo ``modulus``.  A payload delivered twice draws the same
    number, so retries land on the same topic.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), value))
    return F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint"), F.lit(modulus))


def weighted_topic(value: Column, weights=DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED) -> Column:
    """Topic chosen by cumulative weights over a seeded draw modulo their total."""
    total = sum(w for _, w in weights)
    if total <= 0:
        raise ValueError("routing weights must sum to a positive number")
    draw = seeded_draw(value, seed, total)
    expr = None
    upper = 0
    for city, weight in weights:
        if weight <= 0:
            continue
        upper += weight
        expr = F.when(draw < upper, F.lit(city)) if expr is None else expr.when(draw < upper, F.lit(city))
    return expr
