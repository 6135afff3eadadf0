"""Joining linked items to groups, for links held as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emlak.sources.tables import written


def linked_groups(links: DataFrame, work_dir: str) -> DataFrame:
    """For links (a, b), each linked item and the smallest one it can reach over them: (item, first).

    In each step an item takes the smallest name that its neighbours go by, and then the
    name that this one goes by itself, so that long chains shrink quickly. Every step is
    written to a folder of its own in `work_dir` before the next one.
    """
    both = links.union(links.select("b", "a")).toDF("item", "other").distinct()
    both = written(both, f"{work_dir}/links")
    names = written(both.groupBy("item").agg(F.least(F.col("item"), F.min("other")).alias("first")), f"{work_dir}/names-0")
    step, changed = 0, True
    while changed:
        step += 1
        heard = both.join(names.select(F.col("item").alias("other"), "first"), "other").groupBy("item").agg(F.min("first").alias("heard"))
        nearer = names.join(heard, "item").select("item", F.col("first").alias("before"), F.least("first", "heard").alias("via"))
        further = names.select(F.col("item").alias("via"), F.col("first").alias("beyond"))
        new = nearer.join(further, "via").select("item", "before", F.least("via", "beyond").alias("first"))
        new = written(new, f"{work_dir}/names-{step}")
        changed = bool(new.where("first != before").head(1))
        names = new.select("item", "first")
    return names
