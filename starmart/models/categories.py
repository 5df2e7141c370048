"""Predict a product's category from the most predictive word in its name.

This is a decision list (Yarowsky, ACL 1994). The model is a table with one row per word, so neither
the vocabulary nor the set of categories has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.etl.cleaning import DEFAULT_RULES, CleaningRules, nullify_missing_values
from starmart.functions.nulls import not_null
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialise

# Added to the denominator so that a word seen in a single name does not get full confidence.
_CONFIDENCE_SMOOTHING = 1


def predict_categories(
    raw: DataFrame, holdout_modulus: int = 5, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each product name in a feed with its most frequent and predicted categories.

    Names whose length is a multiple of ``holdout_modulus`` are flagged ``held_out`` and excluded
    from training, so the model can be evaluated on unseen names. A name with no known word falls
    back to the most frequent category in the training set.
    """
    names = materialise(
        nullify_missing_values(raw, rules)
        .filter(not_null("product_name"))
        .groupBy("product_name", F.col("category").alias("known_category"))
        .count()
        .groupBy("product_name")
        .agg(_top_category_by("count").alias("known_category"))
        .withColumn("held_out", F.length("product_name") % holdout_modulus == 0)
    )
    training = names.filter(F.isnotnull("known_category") & ~F.col("held_out"))
    default_category = (
        training.groupBy("known_category")
        .count()
        .agg(_top_category_by("count"))
        .first()[0]
    )
    predictions = (
        lookup_join(
            _explode_words(names.select("product_name")),
            _learn_word_rules(training),
            ["word"],
        )
        .groupBy("product_name")
        .agg(_top_category_by("confidence").alias("predicted_category"))
    )
    return names.join(predictions, "product_name", "left").withColumn(
        "predicted_category", F.coalesce("predicted_category", F.lit(default_category))
    )


def _learn_word_rules(training: DataFrame) -> DataFrame:
    """Return each word's most frequent category and its smoothed ``confidence``."""
    confidence = F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)
    return materialise(
        _explode_words(training)
        .groupBy("word", "known_category")
        .count()
        .groupBy("word")
        .agg(
            _top_category_by("count").alias("known_category"),
            confidence.alias("confidence"),
        )
    )


def _explode_words(names: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return names.withColumn("word", F.explode(F.array_distinct(words)))


def _top_category_by(metric: str) -> Column:
    """Return a group's non-null category with the highest ``metric``, breaking ties by name."""
    candidate = F.when(
        F.isnotnull("known_category"), F.struct(-F.col(metric), "known_category")
    )
    return F.min(candidate)["known_category"]
