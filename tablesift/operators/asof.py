"""Latest-marker lookup ("as-of" within an ordered stream of lines).

Given probe rows and marker rows that share a grouping column (a log file)
and an order column (a line number), find for each probe the value of the
marker with the greatest order below (or at) the probe's order in the same
group.  A single window over a whole group would put a hot group in one task,
so the lookup runs on two levels:

1. Orders are cut into blocks of `block` lines.  Within a block, a window over
   the block's markers and probes finds markers of the same block.
2. Otherwise the probe takes the last marker of the nearest earlier block that
   has one.  It comes from a per-block `max_by` aggregate and a window over the
   group's block list, whose length is the group's size divided by `block`.

No task holds more than one block of events or one group's block list.
Probes must be unique by (group, order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BLOCK = 1 << 20


def latest_marker(probes: DataFrame, markers: DataFrame, group: str, order: str, value: str,
                  inclusive: bool = False, block: int = DEFAULT_BLOCK, out: str = "marker") -> DataFrame:
    """Probes plus `out` (the marker's value) and `<out>_order` (its order).

    With `inclusive`, a marker at the probe's own order counts."""
    m = markers.select(F.col(group).alias("__g"), F.col(order).alias("__o"), F.col(value).alias("__v")).withColumn(
        "__b", F.floor(F.col("__o") / F.lit(block)))
    p = probes.withColumn("__b", F.floor(F.col(order) / F.lit(block)))
    vtype = m.schema["__v"].dataType.simpleString()

    # Level 1: markers of the probe's own block.  At equal order a marker
    # sorts before the probe when inclusive, after it otherwise.
    events = p.select(F.col(group).alias("__g"), "__b", F.col(order).alias("__o"),
                      F.lit(None).cast(vtype).alias("__v"), F.lit(True).alias("__probe"),
                      F.lit(1 if inclusive else 0).alias("__k")).unionByName(
        m.select("__g", "__b", "__o", "__v", F.lit(False).alias("__probe"), F.lit(0 if inclusive else 1).alias("__k")))
    w = Window.partitionBy("__g", "__b").orderBy("__o", "__k").rowsBetween(Window.unboundedPreceding, 0)
    mark = F.when(~F.col("__probe"), F.struct(F.col("__o").alias("o"), F.col("__v").alias("v")))
    inblock = (events.withColumn("__m", F.last(mark, ignorenulls=True).over(w))
               .where(F.col("__probe"))
               .select("__g", "__o", F.col("__m.o").alias("__io"), F.col("__m.v").alias("__iv")))

    # Level 2: the last marker of the nearest earlier block.
    own = m.groupBy("__g", "__b").agg(F.max_by(F.struct(F.col("__o").alias("o"), F.col("__v").alias("v")),
                                               "__o").alias("__own"))
    blocks = p.select(F.col(group).alias("__g"), "__b").distinct().join(own, ["__g", "__b"], "full_outer")
    wb = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prev = blocks.select("__g", "__b", F.last("__own", ignorenulls=True).over(wb).alias("__prev"))

    res = (p.join(inblock, (p[group] == inblock["__g"]) & (p[order] == inblock["__o"]), "left").drop("__g", "__o")
           .join(prev, (F.col(group) == prev["__g"]) & (p["__b"] == prev["__b"]), "left"))
    found = F.col("__io").isNotNull()
    return res.select(
        *[F.col(f"`{c}`") for c in probes.columns],
        F.when(found, F.col("__iv")).otherwise(F.col("__prev.v")).alias(out),
        F.when(found, F.col("__io")).otherwise(F.col("__prev.o")).alias(f"{out}_order"),
    )


def next_marker(probes: DataFrame, markers: DataFrame, group: str, order: str, value: str,
                block: int = DEFAULT_BLOCK, out: str = "marker") -> DataFrame:
    """As `latest_marker`, but the nearest marker above the probe's order: with
    the order turned around, it is the latest below."""
    turned = lambda df: df.withColumn(order, -F.col(order))
    found = latest_marker(turned(probes), turned(markers), group, order, value, block=block, out=out)
    return turned(found).withColumn(f"{out}_order", -F.col(f"{out}_order"))
