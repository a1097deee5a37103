"""Rule sets for reading lookups and bounding taxes.

``CORRECTED`` is the default: lookup keys are trimmed of ASCII spaces,
percentages keep their sign and must use a comma decimal, amounts must use dot
thousands and a comma decimal, and a missing floor or cap means "unbounded".

``AS_WRITTEN`` reproduces the original job's value rules: keys are compared
exactly, percentages keep only digits and commas, amounts drop every dot and
comma, and a missing rate, floor or cap counts as zero.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    name: str
    # Trim ASCII spaces from category keys on both sides of the joins.
    trim_keys: bool
    # Validate the text of percentages and amounts; reject what does not fit.
    strict_formats: bool
    # A missing rate, floor or cap becomes 0 instead of null (unbounded).
    missing_bound_is_zero: bool


CORRECTED = Policy("corrected", trim_keys=True, strict_formats=True, missing_bound_is_zero=False)
AS_WRITTEN = Policy("as_written", trim_keys=False, strict_formats=False, missing_bound_is_zero=True)

PRESETS = {p.name: p for p in (CORRECTED, AS_WRITTEN)}
