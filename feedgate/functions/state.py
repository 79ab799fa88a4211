"""State-name clean-up applied when the clean view is published."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.config import STATE_CODES, STATE_NEW_PREFIX


def normalize_state(
    state: Column,
    codes: Mapping[str, str] = STATE_CODES,
    new_prefix: str = STATE_NEW_PREFIX,
) -> Column:
    """Exact, case-sensitive rewrite of a few long names; everything else unchanged.

    ``codes`` maps whole values to codes. A value starting with ``new_prefix``
    becomes its first letter plus the character right after the prefix.
    """
    out = None
    for name, code in codes.items():
        out = (F.when(state == name, F.lit(code)) if out is None else out.when(state == name, F.lit(code)))
    first = new_prefix[:1]
    nth = len(new_prefix) + 1
    rewritten = F.concat(F.lit(first), F.substring(state, nth, 1))
    out = (F.when(state.startswith(new_prefix), rewritten) if out is None
           else out.when(state.startswith(new_prefix), rewritten))
    return out.otherwise(state)
