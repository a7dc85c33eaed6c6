"""A key holding a third of all rows: the duplicate-key join is split by
adaptive execution and the reasons stay exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablesift.operators import cleanse as cl
from tablesift.operators import rules as ru

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_key_is_split_and_counted_exactly(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        n = 30000
        ids = spark.range(0, n).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("ID"),
            F.concat(F.lit("v"), F.col("id").cast("string")).alias("V"))
        a = ru.annotate(cl.cleanse(ids.repartition(8)), ru.RuleSettings(key=("ID",)))
        got = a.groupBy("REJECTION_REASON").count().collect()
        counts = {r["REJECTION_REASON"]: r["count"] for r in got}
        assert counts == {"DUPLICADO_EN_PK_ID | ": n // 3, "": n - n // 3}
        a.collect()  # runs this plan itself, so its adaptive plan is final
        plan = a._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan or "isSkewJoin=true" in plan, plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
