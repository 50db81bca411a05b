"""Shared model utilities: product name features, model persistence and evaluation reports."""

import logging
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.functions.text import terms
from ranklake.sinks.tables import write_table
from ranklake.workspace import materialize

logger = logging.getLogger(__name__)


def with_tokens(names: DataFrame) -> DataFrame:
    """Add ``terms`` and ``tokens`` (the terms plus their one- and two-character suffixes) and materialize the result.

    Korean compounds end in their head noun and sizes in their unit, so suffixes help generalize to unseen words.
    """

    def get_suffixes(length: int) -> Column:
        return F.transform(
            "terms",
            lambda term: F.concat(F.lit(" "), F.substring(term, -length, length)),
        )

    tokens = F.array_distinct(F.concat("terms", get_suffixes(1), get_suffixes(2)))
    return materialize(
        names.withColumn("terms", terms("name")).withColumn("tokens", tokens)
    )


def build_token_hasher(num_features: int) -> HashingTF:
    """Build a transformer that hashes ``tokens`` into ``features``, so model size doesn't grow with the vocabulary."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )


def save_model(model: PipelineModel, out_folder: str) -> str:
    """Save the model to a new folder under ``models``, alongside those of earlier runs, and return its path."""
    folder = f"{out_folder}/models/{datetime.now(UTC):%Y%m%dT%H%M%S}-{model.uid}"
    model.save(folder)
    logger.info("Saved the model to %s", folder)
    return folder


def report(metrics: DataFrame, out_folder: str) -> None:
    """Write one row of held-out metrics to the ``report`` table and log it."""
    logger.info(
        "Held-out figures: %s",
        write_table(metrics, f"{out_folder}/report").first().asDict(),
    )
