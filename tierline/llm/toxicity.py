"""Toxicity scoring that is robust to obfuscated spellings."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import apply_text_udf, sanitize_text
from tierline.llm.deobfuscation import CharacterModel
from tierline.llm.lexicon import Lexicon, fit_lexicon
from tierline.llm.tables import with_document_key, store, store_and_aggregate, without
from tierline.operators.joins import join_lookup

THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A character model that deobfuscates text, and a lexicon that scores the result."""

    spelling: CharacterModel
    lexicon: Lexicon

    def score(self, texts: pa.Array) -> pa.Array:
        return self.lexicon.score(self.spelling.restore(texts))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the lexicon on those with a ``toxic`` value in ``labels``.

    The lexicon is fitted on at most ``max_training_rows`` documents, sampled by id hash, and
    at most ``max_terms`` candidate terms. Rows are deduplicated, and an id with conflicting labels
    is treated as toxic. Label rows containing a null are ignored, as are those whose id maps to no text
    or to multiple distinct texts. With no usable labels, every text scores 0.1.
    """
    sample, sample_size = store_and_aggregate(
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("any(CAST(toxic AS boolean)) AS positive"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    labelled_docs = (
        join_lookup(
            docs.select("doc_id", sanitize_text().alias("text")),
            sample,
            ["doc_id"],
            sample_size,
        )
        .groupBy("doc_id", "positive")
        .agg(
            F.expr("first(text) AS text"),
            F.expr("min(xxhash64(text)) = max(xxhash64(text)) AS is_one_text"),
        )
        .filter("is_one_text")
    )
    char_model = CharacterModel.fit(docs)
    examples = store(
        labelled_docs.select(
            "positive", apply_text_udf(char_model.restore, "string").alias("text")
        )
    )
    return ToxicityModel(char_model, fit_lexicon(examples, max_terms))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the toxicity probability of the full text, for each row of ``docs``.

    Scores depend only on the text, so null ids and duplicate rows are scored normally. Null
    and empty texts get the model's baseline probability. Empty input produces no rows, and other
    columns are ignored.
    """
    return docs.select("doc_id", apply_text_udf(model.score, "double").alias("score"))


def restore_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the deobfuscated ``text`` for each row of ``docs``, to help explain its score."""
    return docs.select(
        "doc_id", apply_text_udf(model.spelling.restore, "string").alias("text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
    return without(
        docs,
        with_document_key(docs).filter(
            apply_text_udf(model.score, "double") >= threshold
        ),
    )
