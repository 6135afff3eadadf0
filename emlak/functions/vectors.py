"""Feature vectors as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_parts(vector: Column) -> Column:
    """A vector as struct(size, indices, values), listing only non-zero slots in ascending order."""
    v = F.unwrap_udt(vector)  # struct(type, size, indices, values); a dense vector has values only
    slot = lambda i, x: F.struct(i.cast("int").alias("index"), x.alias("value"))
    slots = F.when(v["indices"].isNull(), F.transform(v["values"], lambda x, i: slot(i, x))).otherwise(
        F.zip_with(v["indices"], v["values"], slot)
    )
    used = F.filter(slots, lambda s: s["value"] != F.lit(0.0))
    size = F.coalesce(v["size"], F.size(v["values"])).cast("int")
    return F.struct(size.alias("size"), used["index"].alias("indices"), used["value"].alias("values"))
