"""Keeping a user's table of service labels up to date from extractor flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcut.plans.tables import table
from flowcut.session import materialize, scratch_path

SERVICE = ["dest_ip", "dst_port", "proto"]
#: Label columns and the flow field each is learned from.
LEARNED = {"app_proto": "ndpi.proto", "category": "ndpi.category", "hostname": "ndpi.hostname", "encrypted": "ndpi.encrypted"}


def learned_labels(flows: DataFrame) -> DataFrame:
    """Per service, its number of ``flows`` and the most frequent value of each label (ties: the smallest).

    Values are counted by service, label and value first, so a server with a
    large share of all flows is combined map-side and no task holds its values.
    """
    known = flows.dropna(subset=["src_ip", *SERVICE])
    values = [
        F.struct(
            F.lit(name).alias("label"),
            (F.lit(None) if name == "encrypted" else F.col(field)).cast("string").alias("text"),
            (F.col(field) if name == "encrypted" else F.lit(None)).cast("bigint").alias("number"),
        )
        for name, field in LEARNED.items()
    ]
    every_flow = F.struct(F.lit("flows").alias("label"), F.lit("").alias("text"), F.lit(None).cast("bigint").alias("number"))
    counts = (
        known.select(*SERVICE, F.inline(F.array(every_flow, *values)))
        .where("text is not null or number is not null")
        .groupBy(*SERVICE, "label", "text", "number")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = F.struct((-F.col("n")).alias("rank"), "text", "number")
    best = [F.min(F.when(F.col("label") == name, ranked)).alias(name) for name in LEARNED]
    flow_count = F.max(F.when(F.col("label") == "flows", F.col("n"))).alias("flows")
    return counts.groupBy(*SERVICE).agg(flow_count, *best).select(
        *SERVICE, "flows", *[F.col(name)["number" if name == "encrypted" else "text"].alias(name) for name in LEARNED]
    )


def update_labels(labels: DataFrame, flows: DataFrame) -> DataFrame:
    """The label table with gaps filled and missing services added from ``flows``; the user's own entries stay."""
    own = labels.dropDuplicates(SERVICE).select(
        "dest_ip", F.col("dst_port").cast("bigint").alias("dst_port"), "proto",
        *[F.col(name).cast("bigint" if name == "encrypted" else "string").alias(f"own_{name}") for name in LEARNED],
    )
    return own.join(learned_labels(flows), SERVICE, "full").select(
        *SERVICE, *[F.coalesce(f"own_{name}", name).alias(name) for name in LEARNED],
        F.coalesce("flows", F.lit(0)).cast("bigint").alias("flows"),
    )


def update_service_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a working copy of the service labels up to date and return it as written.

    The new table is complete before it replaces the old one.
    """
    path = scratch_path(spark, "service-labels")
    table(spark, data_dir, "service_labels").write.parquet(path)
    updated = materialize(update_labels(spark.read.parquet(path), table(spark, data_dir, "flows")), "updated-labels")
    updated.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _most_frequent_sql(name: str, field: str) -> str:
    return f"""{name}_best AS (
  SELECT dest_ip, dst_port, proto, arg_min(v, (-n, v)) AS {name}
  FROM (SELECT dest_ip, dst_port, proto, {field} AS v, count(*) AS n FROM f WHERE {field} IS NOT NULL GROUP BY ALL)
  GROUP BY ALL)"""


UPDATE_SERVICE_LABELS_SQL = f"""
WITH f AS (SELECT dest_ip, dst_port, proto, ndpi FROM flows
           WHERE src_ip IS NOT NULL AND dest_ip IS NOT NULL AND dst_port IS NOT NULL AND proto IS NOT NULL),
g AS (SELECT dest_ip, dst_port, proto, count(*) AS flows FROM f GROUP BY ALL),
{", ".join(_most_frequent_sql(name, field) for name, field in LEARNED.items())}
SELECT dest_ip, dst_port, proto, coalesce(l.app_proto, a.app_proto) AS app_proto, coalesce(l.category, c.category) AS category,
       coalesce(l.hostname, h.hostname) AS hostname, CAST(coalesce(l.encrypted, e.encrypted) AS BIGINT) AS encrypted,
       coalesce(g.flows, 0) AS flows
FROM service_labels l FULL JOIN g USING (dest_ip, dst_port, proto)
LEFT JOIN app_proto_best a USING (dest_ip, dst_port, proto) LEFT JOIN category_best c USING (dest_ip, dst_port, proto)
LEFT JOIN hostname_best h USING (dest_ip, dst_port, proto) LEFT JOIN encrypted_best e USING (dest_ip, dst_port, proto)"""
