"""Column functions: JVM-side expressions reused by the operators."""

from tierwise.functions.columns import (
    age_us, base_name, decode_name, due_by_age, epoch_us, is_hidden_path, lit_ts,
    long_of_key, minutes_between, score_of, strip_mount, tier_of, time_long_key)

__all__ = [
    "age_us", "base_name", "decode_name", "due_by_age", "epoch_us", "is_hidden_path", "lit_ts",
    "long_of_key", "minutes_between", "score_of", "strip_mount", "tier_of", "time_long_key"]
