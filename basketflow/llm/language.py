"""Language identification with calibrated rejection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from basketflow.llm.samples import labelled_sample
from basketflow.llm.subwords import Features, SubwordModel, letter_table, train

UNDETERMINED = "und"
#: Share of the calibration texts that the score threshold may reject; fewer wrong labels than that don't move it.
REJECTED_SHARE = 0.01
#: Labelled documents that a model learns from at most.
MAX_DOCUMENTS = 3000


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_documents: int = MAX_DOCUMENTS) -> SubwordModel:
    """Learn languages from at most ``max_documents`` texts of ``labelled``.

    Equal texts count once. Rows with a null text or language don't count. Texts score below the threshold if
    they are less likely to be in their language than all but a hundredth of the texts set aside
    for calibration, and less likely than not.
    """
    rows = labelled_sample(labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("label")), ["label"], max_documents)
    model = train([r["text"] for r in rows], [r["label"] for r in rows], Features(letters_only=True), epochs=3)
    truth = model.extra.pop("held_truth", np.ones(1))
    model.threshold = float(min(0.5, np.quantile(truth, REJECTED_SHARE)))
    return model


def identify_language(text: Column, model: SubwordModel) -> Column:
    """Struct of ``lang``, its calibrated probability ``score`` and ``accepted``.

    Texts that are null or have no letter are ``und`` with score 0 and are never accepted. A model
    that has learned no language gives ``und`` and 0 to all texts, and accepts the others, as it can't judge them.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            out = []
            for text in batch:
                if text is None or not letters[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
                    out.append((UNDETERMINED, 0.0, False))
                    continue
                if not model.classes:
                    out.append((UNDETERMINED, 0.0, True))
                    continue
                chance = model.probabilities(text)
                best = int(chance.argmax())
                out.append((model.classes[best], float(chance[best]), bool(chance[best] >= model.threshold)))
            yield pd.DataFrame(out, columns=["lang", "score", "accepted"])

    return convert(text)
