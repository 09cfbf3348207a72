"""Size-limited sampling of labelled texts for training the quality models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from offerloom.llm.texts import TextBatch, sanitize_text
from offerloom.sources.scratch import materialize

SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 16 * 1024 * 1024


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> tuple[TextBatch, np.ndarray]:
    """Sample whole texts with their binary labels from ``labels (doc_id, quality)``.

    The sample is limited to ``max_rows`` and ``max_bytes``. Documents are selected in order of a
    hash of their id, so the result doesn't depend on partitioning; any that would exceed
    ``max_bytes`` is skipped. Null labels, conflicting labels and labels without a matching document
    are ignored.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    sample = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(materialize(sampled_labels)), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min(sanitize_text("text")).alias("text"))
    )
    sizes = (
        sample.select("doc_id", octet_length("text")).orderBy(*sort_keys).head(max_rows)
    )
    skipped_ids = []
    for doc_id, size in sizes:
        if size > max_bytes:
            skipped_ids.append(doc_id)
        else:
            max_bytes -= size
    table = sample.filter(~col("doc_id").isin(skipped_ids)).toArrow().sort_by("doc_id")
    return TextBatch(table["text"]), table["quality"].to_numpy()


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing so the result is always finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
