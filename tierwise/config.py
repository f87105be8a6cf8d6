"""Pools, thresholds, windows and defaults shared by all operators."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

UTC = _dt.timezone.utc

# Storage pool names; the tier label is the text after the last '.'.
DATA_POOL = "tierfs.pool.data"
WARM_POOL = "tierfs.pool.warm"
COLD_POOL = "tierfs.pool.cold"

# Mount point of the tiered file system; stored paths are relative to it.
MOUNT = "/tierfs"
MOUNT_PREFIX = "/tierfs/"

# Score weight and the frequency-policy thresholds on the score.
SCORE_WEIGHT = 0.9
HOT_SCORE = 9.0
COLD_SCORE = 4.5

# Normalised-score bands of the documented variant.
NORM_HOT = 0.7
NORM_COLD = 0.3

# Evaluation clock used when a caller gives none: the end of the observed
# activity day of the shipped sample tables.
DEFAULT_NOW = _dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


@dataclass(frozen=True)
class TieringConfig:
    """Parameters of the fold and the policies.

    Windows are in microseconds so that test scales (minutes standing for
    days) are a matter of parameters only.
    """

    data_pool: str = DATA_POOL
    warm_pool: str = WARM_POOL
    cold_pool: str = COLD_POOL
    eval_window_us: int = 3 * MICROS_PER_MINUTE
    hot_window_us: int = 3 * MICROS_PER_MINUTE
    cold_window_us: int = 6 * MICROS_PER_MINUTE
    backoff_us: int = 5 * MICROS_PER_MINUTE
    lease_us: int = 10 * MICROS_PER_MINUTE
    score_weight: float = SCORE_WEIGHT
    hot_score: float = HOT_SCORE
    cold_score: float = COLD_SCORE
    max_attempts_before_give_up: int = 2
    pools: tuple = field(default=(DATA_POOL, WARM_POOL, COLD_POOL))


DEFAULT = TieringConfig()
