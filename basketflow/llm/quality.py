"""Document quality by supervised subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from basketflow.llm.samples import labelled_sample
from basketflow.llm.subwords import Features, SubwordModel, train

#: Labelled documents that a model learns from at most.
MAX_DOCUMENTS = 6000
#: Least score of a document worth keeping.
KEEP_SCORE = 0.3


def train_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", max_documents: int = MAX_DOCUMENTS) -> SubwordModel:
    """Learn quality (label 1 good, 0 poor) from at most ``max_documents`` texts of ``labelled``.

    Equal texts count once. Null texts count as
    empty; rows with a null label don't count.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = labelled_sample(rows, ["label"], max_documents)
    return train([r["text"] for r in rows], [str(r["label"]) for r in rows], Features(letters_only=False, word_pairs=True), rate=0.1)


def quality_score(text: Column, model: SubwordModel) -> Column:
    """Calibrated probability (0 to 1) that a text is good; null texts count as empty.

    A model without labels gives 0.5; one that has only seen good or only poor texts expects no others.
    """

    @F.pandas_udf("double")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good = model.classes.index("1") if "1" in model.classes else None
        for batch in batches:
            yield pd.Series([(0.0 if model.classes else 0.5) if good is None else model.probabilities(t or "")[good] for t in batch], dtype=np.float64)

    return convert(text)
