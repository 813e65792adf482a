"""Type-2 history: apply a change feed to versioned rows.

Per key and change day only the latest recorded change counts.  Changes are
replayed in date order next to the starting version; a change equal to the
version in force, or dated before the first version, is a no-op.  Each kept
version ends the day before the next one starts, the last one stays open.
The window runs per key over at most one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.keys import dense_ids
from tillwright.settings import OPEN_END


def replay_changes(versions: DataFrame, changes: DataFrame, key: str, tracked: list[str],
                   changed_col: str = "changed_on", recorded_col: str = "recorded_at", open_end=OPEN_END) -> DataFrame:
    """(key, tracked columns, effective_from, effective_to): the versions of each key after the changes."""
    known = versions.select(key).distinct()
    latest = (changes.join(known, key, "left_semi")
              .groupBy(key, changed_col)
              .agg(F.max(F.struct(recorded_col, *tracked)).alias("_c"))
              .select(key, F.col(changed_col).alias("effective_from"), *[F.col(f"_c.{t}").alias(t) for t in tracked]))
    first = versions.groupBy(key).agg(F.min("effective_from").alias("_first"))
    latest = latest.join(first, key).where(F.col("effective_from") >= F.col("_first")).drop("_first")
    events = (versions.select(key, *tracked, "effective_from", F.col("effective_to").alias("_end"),
                              F.lit(0).alias("_seq"))
              .unionByName(latest.select(key, *tracked, "effective_from", F.lit(None).cast("date").alias("_end"),
                                         F.lit(1).alias("_seq"))))
    w = Window.partitionBy(key).orderBy("effective_from", "_seq")
    same = F.lit(True)
    for t in tracked:
        same = same & F.col(t).eqNullSafe(F.lag(t).over(w))
    kept = events.withColumn("_noop", F.coalesce(same, F.lit(False)) & (F.row_number().over(w) > 1)) \
        .where(~F.col("_noop"))
    end = F.coalesce(F.date_sub(F.lead("effective_from").over(w), 1),
                     F.when(F.col("_seq") == 0, F.col("_end")).otherwise(F.lit(open_end)))
    return (kept.withColumn("effective_to", end)
            .where(F.col("effective_to") >= F.col("effective_from"))
            .select(key, *tracked, "effective_from", "effective_to"))


def scd2_apply(versions: DataFrame, changes: DataFrame, key: str, tracked: list[str],
               version_col: str = "version_id") -> DataFrame:
    """The versions after the changes, numbered by key and start."""
    hist = replay_changes(versions, changes, key, tracked)
    return dense_ids(hist, [key, "effective_from"], version_col).select(
        version_col, key, *tracked, "effective_from", "effective_to")
