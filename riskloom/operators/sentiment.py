"""Sentence tone from cached three-class model outputs.

Each model declares its own class order in ``labels``, so the score is taken
by class name: p(positive) - p(negative) of the softmax of the logits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text as tx

# Cached tone models in order of preference.
MODEL_PREFERENCE = ("tone-fin-2", "tone-base-1")


def best_outputs(outputs: DataFrame, preference=MODEL_PREFERENCE) -> DataFrame:
    """One cached output per text hash: the most preferred model, then the
    greatest logits compared element-wise (NULL lowest)."""
    rank = F.lit(None).cast("int")
    for i, m in enumerate(preference):
        rank = F.when(F.col("model") == m, F.lit(len(preference) - i)).otherwise(rank)
    # A plain IN filter reaches the Parquet scan; the rank expression would not.
    o = outputs.where(F.col("model").isin(list(preference))).withColumn("_pref", rank)
    g = o.groupBy("text_sha256").agg(
        F.max_by(F.struct("model", "labels", "logits"), F.struct("_pref", "logits")).alias("w")
    )
    return g.select("text_sha256", "w.model", "w.labels", "w.logits")


def tone_columns(labels: F.Column, logits: F.Column):
    """(score, label) columns from a label array and logit array."""
    lg = F.transform(logits, lambda x: x.cast("double"))
    mx = F.array_max(lg)
    ex = F.transform(lg, lambda x: F.exp(x - mx))
    tot = F.aggregate(ex, F.lit(0.0), lambda a, x: a + x)
    probs = F.transform(ex, lambda x: x / tot)

    def p_of(name):
        pos = F.array_position(labels, name)
        return F.coalesce(F.when(pos > 0, F.element_at(probs, pos.cast("int"))), F.lit(0.0))

    score = (p_of("positive") - p_of("negative")).cast("float")
    pmax = F.array_max(probs)
    n_top = F.size(F.filter(probs, lambda x: x == pmax))
    top = F.element_at(labels, F.array_position(probs, pmax).cast("int"))
    label = F.when(n_top == 1, top).otherwise(F.lit("neutral"))
    return score, label


def score_sentences(sentences: DataFrame, outputs: DataFrame,
                    preference=MODEL_PREFERENCE) -> DataFrame:
    """The sentence table plus sentiment_score (float), sentiment_label and model.

    One join on the text hash; no cached row, NULL logits or an empty
    sentence give 0.0, 'neutral' and a NULL model.
    """
    best = best_outputs(outputs, preference)
    s = sentences.withColumn("_h", tx.text_hash(sentences))
    j = s.join(best.withColumnRenamed("text_sha256", "_h"), "_h", "left")
    score, label = tone_columns(F.col("labels"), F.col("logits"))
    ok = F.col("logits").isNotNull() & (F.size("logits") > 0) & (F.length("sentence") > 0)
    return j.select(
        *[F.col(c) for c in sentences.columns],
        F.when(ok, score).otherwise(F.lit(0.0).cast("float")).alias("sentiment_score"),
        F.when(ok, label).otherwise(F.lit("neutral")).alias("sentiment_label"),
        F.when(ok, F.col("model")).alias("model"),
    )


def sentence_sentiment(sentences: DataFrame, outputs: DataFrame,
                       preference=MODEL_PREFERENCE) -> DataFrame:
    """One row per sentence: sentence_uid, sentiment_score, sentiment_label, model."""
    return score_sentences(sentences, outputs, preference).select(
        "sentence_uid", "sentiment_score", "sentiment_label", "model"
    )


def with_sentiment(sentences: DataFrame, outputs: DataFrame) -> DataFrame:
    """The sentence table with its ``sentiment_score`` column attached."""
    return score_sentences(sentences, outputs).drop("sentiment_label", "model")
