"""Model-side jobs: a baseline protocol classifier and scoring answers per block."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcut.operators import features as FT
from flowcut.operators.classify import accuracy, predict_protocol, train_protocol_model
from flowcut.operators.dataset import build_blocks
from flowcut.operators.scoring import failed_blocks, score_answers
from flowcut.plans.tables import table
from flowcut.session import materialize, scratch_path
from flowcut.sinks.block_files import export_block_inputs
from flowcut.spec import BlockSpec

log = logging.getLogger(__name__)
TRAIN_CAPTURES = r"[13579]\z"
ANSWERED_BLOCK = BlockSpec("count", 20)


def split_by_capture(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training flows (captures whose name ends in an odd digit) and held-out flows (the rest)."""
    train = F.coalesce(F.col("capture").rlike(TRAIN_CAPTURES), F.lit(False))
    return records.filter(train), records.filter(~train)


def flow_label_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on odd-digit captures, predict the protocol of every held-out flow.

    The fitted model is saved under the shared folder and the held-out
    accuracy is logged.
    """
    kept = FT.records_from_table(table(spark, data_dir, "flows")).filter("keep")
    train, test = split_by_capture(kept)
    model = train_protocol_model(train)
    model.write().overwrite().save(scratch_path(spark, "protocol-model"))
    predictions = materialize(predict_protocol(model, test), "protocol-predictions")
    log.warning("held-out protocol accuracy: %.4f", accuracy(predictions))
    return predictions.select("capture", "seq", "predicted")


def score_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a language model's answers against the truth of the blocks it was asked about.

    The model was given blocks of ``ANSWERED_BLOCK`` consecutive flows.  Answers to
    blocks that do not exist count for nothing; flows of blocks without a usable
    answer count as not answered.
    """
    records = FT.records_from_table(table(spark, data_dir, "flows"))
    truth = build_blocks(records, ANSWERED_BLOCK).select("capture", "block_id", "truth_json")
    return score_answers(truth, table(spark, data_dir, "model_answers"))


def reask_failed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks that the model has not answered in full; their inputs are written again as files for another run."""
    records = FT.records_from_table(table(spark, data_dir, "flows"))
    failed = failed_blocks(build_blocks(records, ANSWERED_BLOCK), table(spark, data_dir, "model_answers"))
    failed = materialize(failed, "failed-blocks")
    folder = scratch_path(spark, "blocks-to-ask")
    written = export_block_inputs(failed, folder, ANSWERED_BLOCK).count()
    log.warning("%d blocks to ask again; their inputs are in %s", written, folder)
    return failed
