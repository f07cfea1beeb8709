"""A baseline classifier of the application protocol from flow feature records.

It shows how far the model input alone predicts the ground truth, and gives
a reference point for a language model's answers.  Features are the values
of the feature record (never a label field): ports, transport protocol,
encryption flag, host name tokens, duration, volumes, timings, lengths, bins
and TCP counters.  A random forest from Spark ML trains on the cluster; the
host name enters through feature hashing, so the vector size is fixed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcut.operators import features as FT

HOST_FEATURES = 256


def _group_columns(records: DataFrame) -> DataFrame:
    """The feature groups as columns, each built once."""
    return records.select(
        "capture", "seq",
        FT.label_proto().alias("proto"),
        FT.network_group().alias("n"), FT.context_group().alias("c"), FT.volume_group().alias("v"),
        FT.timing_group().alias("t"), FT.packet_group().alias("p"), FT.tcp_group().alias("tcp"),
    )


def _numeric_features() -> dict[str, Column]:
    n, c, v, t, p, tcp = (F.col(name) for name in ("n", "c", "v", "t", "p", "tcp"))
    cols = {
        "sp": n["sp"], "dp": n["dp"], "enc": n["enc"], "dur": c["dur"],
        "ratio": v["ratio"], "s2d_pkts": v["s2d_pkts"], "s2d_bytes": v["s2d_bytes"],
        "d2s_pkts": v["d2s_pkts"], "d2s_bytes": v["d2s_bytes"], "d2s_gp": v["d2s_gp"],
        "f_avg": t["f_avg"], "f_std": t["f_std"], "c2s_iat_avg": t["c2s"]["avg"],
        "c2s_iat_max": t["c2s"]["max"], "s2c_iat_avg": t["s2c"]["avg"],
        "c2s_len_avg": p["c2s"]["avg"], "c2s_len_std": p["c2s"]["std"],
        "s2c_len_avg": p["s2c"]["avg"], "s2c_len_std": p["s2c"]["std"],
        "win_c2s": tcp["wins"]["c2s"], "win_s2c": tcp["wins"]["s2c"],
    }
    for group in ("f_total", "f_s2d", "f_d2s"):
        for flag in ("ack", "psh", "syn"):
            cols[f"{group}_{flag}"] = tcp[group][flag]
    for i in range(48):
        cols[f"bin{i}"] = F.coalesce(F.element_at(p["bins"], F.lit(f"b{i}")), F.lit(0))
    return {name: F.coalesce(col.cast("double"), F.lit(0.0)) for name, col in cols.items()}


def model_frame(records: DataFrame) -> DataFrame:
    """``capture``, ``seq``, the label ``proto`` and the model's input columns."""
    numeric = _numeric_features()
    return _group_columns(records).select(
        "capture", "seq", "proto",
        F.col("n.proto").alias("l4"),
        F.split(F.lower(F.col("c.host")), r"[.\-]").alias("host_tokens"),
        *[col.alias(name) for name, col in numeric.items()],
    )


def protocol_pipeline(numeric_names: list[str], trees: int = 24, depth: int = 10, seed: int = 7) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="proto", outputCol="label", handleInvalid="keep"),
            StringIndexer(inputCol="l4", outputCol="l4_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["l4_index"], outputCols=["l4_vec"], handleInvalid="keep"),
            HashingTF(inputCol="host_tokens", outputCol="host_vec", numFeatures=HOST_FEATURES),
            VectorAssembler(inputCols=[*numeric_names, "l4_vec", "host_vec"], outputCol="features"),
            RandomForestClassifier(
                labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth,
                maxBins=64, seed=seed,
            ),
        ]
    )


def train_protocol_model(train_records: DataFrame) -> PipelineModel:
    """Fit the pipeline; the training frame is kept in executor memory (spilling to disk)
    while the forest reads it once per tree level."""
    frame = model_frame(train_records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return protocol_pipeline(list(_numeric_features())).fit(frame)
    finally:
        frame.unpersist()


def predict_protocol(model: PipelineModel, records: DataFrame) -> DataFrame:
    """``capture``, ``seq``, the true ``proto`` and ``predicted`` (a protocol seen in training)."""
    labels = model.stages[0].labels
    scored = model.transform(model_frame(records))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_text.transform(scored).select("capture", "seq", "proto", "predicted")


def accuracy(predictions: DataFrame) -> float:
    row = predictions.agg(F.avg((F.col("proto") == F.col("predicted")).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)
