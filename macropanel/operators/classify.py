"""Naive Bayes for short texts. The model is a DataFrame, so it scales with vocabulary and labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.operators.lookups import lookup
from macropanel.operators.upsert import keep_first
from macropanel.storage.scratch import stage_to_parquet

# Additive smoothing: the pseudocount added to every (word, label) pair.
_SMOOTHING = 0.1


def predict_labels(training_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Train on ``(text, label)`` rows and return a ``prediction`` for each distinct ``text``.

    All words contribute, but earlier ones weigh more because titles state their subject before
    location and scope. Only labels that share a word with the text are candidates. A text with no
    known words gets the most frequent label, or null if there is no training data.
    """
    word_counts_df = stage_to_parquet(
        training_df.select("label", F.explode(_distinct_words()).alias("word"))
        .groupBy("word", "label")
        .count()
    )
    priors_df = training_df.groupBy("label").agg(F.count("*").alias("examples"))
    vocab_size = word_counts_df.agg(F.count_distinct("word")).scalar()
    label_stats_df = (
        word_counts_df.groupBy("label")
        .agg(F.sum("count").alias("mass"))
        .join(priors_df, "label")
    )
    unseen_log_prob = -F.log(F.col("mass") / _SMOOTHING + vocab_size)
    weights = F.transform(_distinct_words(), lambda _, position: 4 / (position + 2))
    total_weight = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    score = F.log("examples") + F.col("evidence") + total_weight * unseen_log_prob

    weighted_word = F.inline_outer(F.arrays_zip(_distinct_words(), weights)).alias(
        "word", "weight"
    )
    words_df = texts_df.select("text").distinct().select("text", weighted_word)
    evidence_df = (
        lookup(words_df, word_counts_df, ["word"])
        .groupBy("text", "label")
        .agg(
            F.sum(F.col("weight") * F.log1p(F.col("count") / _SMOOTHING)).alias(
                "evidence"
            )
        )
    )
    scores_df = lookup(evidence_df, label_stats_df, ["label"]).withColumn(
        "score", F.round(score, 9)
    )
    best_label_df = keep_first(
        scores_df, ["text"], ["score IS NULL", "-score", "label"]
    )
    most_frequent_label = priors_df.agg(
        F.min_by("label", F.struct(-F.col("examples"), "label"))
    ).scalar()
    return best_label_df.select(
        "text", F.coalesce("label", most_frequent_label).alias("prediction")
    )


def _distinct_words() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
