"""Ordering operators that stay safe when one group holds a large share of the rows.

``top_row_per_key`` picks one row per key as an aggregate, so Spark combines
rows map-side before the shuffle and a hot key reaches the reducer as one row
per map task instead of all its rows.

``position_among_kept`` numbers the kept rows of a group without sending the
group to one task: it looks each row up in a small rank structure of 64-bit words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_row_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[str | Column]) -> DataFrame:
    """One row per distinct key: the row whose ``rank`` tuple is greatest.

    Rank terms are column names or expressions and compare left to right; give a
    full tie-break as the last ones if the choice must be reproducible. A column
    that is named travels once, as part of the rank. NULL keys form one group.
    """
    place = {r: f"r{i}" for i, r in enumerate(rank) if isinstance(r, str)}
    rest = [c for c in df.columns if c not in place]
    terms = [(F.col(r) if isinstance(r, str) else r).alias(f"r{i}") for i, r in enumerate(rank)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*terms, *(F.struct(c).alias(f"c{i}") for i, c in enumerate(rest)))).alias("_best"))
    return best.select(*(F.col(f"_best.{place[c]}" if c in place else f"_best.c{rest.index(c)}.{c}").alias(c) for c in df.columns))


def text_desc_nulls_high(col: str) -> list[str | Column]:
    """Rank terms for 'greatest text wins, NULL ranks above every text'."""
    return [F.col(col).isNull(), col]


def position_among_kept(df: DataFrame, group: str, order: str, kept: Column, out: str) -> DataFrame:
    """Keep the rows where ``kept`` holds and add ``out``: their 1-based rank in the group by ``order``.

    ``order`` numbers the rows of a group without repeats from 0 or more, with or
    without gaps. For each 64 numbers, one word has a bit for every kept row, beside the
    count of kept rows before it. A row's rank is that count plus the bits up to its own,
    so it takes the same time wherever the row stands and whatever was dropped. Only the
    words are ordered within a group, never its rows.
    """
    word, bit = F.floor(F.col(order) / 64), F.pmod(F.col(order), F.lit(64)).cast("int")
    rows = df.filter(kept).withColumn("_word", word)
    marks = rows.select(group, "_word", bit.alias("_bit")).groupBy(group, "_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    earlier = Window.partitionBy(group).orderBy("_word").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.bit_count("_marks")).over(earlier), F.lit(0))
    ranked = rows.withColumn("_bit", bit).join(marks.withColumn("_before", before), [group, "_word"])
    upto = F.bit_count(F.col("_marks").bitwiseAND(F.expr("shiftrightunsigned(-1L, 63 - _bit)")))
    return ranked.withColumn(out, (F.col("_before") + upto).cast("bigint")).select(*df.columns, out)
