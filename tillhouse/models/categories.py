"""Product category prediction from product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import words
from tillhouse.operators.grouping import count_by_key, filter_not_null
from tillhouse.operators.joins import lookup, with_match_flag
from tillhouse.storage.scratch import materialize

# Labelled products whose id is a multiple of this are held out of training to measure accuracy.
_HOLDOUT_MODULUS = 5

# Additive smoothing: the pseudocount per word and category, scaled by category size, to down-weight rare words.
_SMOOTHING = 0.4


def predict_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return a ``predicted_category_id`` for every ``uncategorised`` product and a ``holdout`` of labelled ones."""
    named_products = (
        filter_not_null(products, "id", "name")
        .select(F.col("id").alias("product_id"), "name", "category_id")
        .distinct()
    )
    category_ids = categories.select(F.col("id").alias("category_id"))
    named_products = materialize(
        with_match_flag(named_products, category_ids, "category_id", "labelled")
    )
    is_training = F.col("labelled") & (F.col("product_id") % _HOLDOUT_MODULUS != 0)
    to_predict = named_products.filter(~is_training)
    predictions = lookup(
        to_predict,
        classify_names(
            named_products.filter(is_training), to_predict.select("name").distinct()
        ),
        "name",
        "left",
    )
    role = F.when(F.col("labelled"), "holdout").otherwise("uncategorised")
    return predictions.select(
        "product_id", "name", "category_id", role.alias("role"), "predicted_category_id"
    )


def classify_names(training_data: DataFrame, names: DataFrame) -> DataFrame:
    """Predict the category of each ``name`` using bag-of-words naive Bayes fitted on ``training_data``.

    The model is a DataFrame of word counts per category, so it scales to any vocabulary size. Only categories that
    share a word with the name are scored, plus the largest category, whose prior is at least that of all the rest.
    """
    category_sizes = materialize(count_by_key(training_data, "category_id", "size"))
    mean_size, largest_category_id = category_sizes.agg(
        F.avg("size"), _argmax_category("size")
    ).first()
    priors = category_sizes.select(
        "category_id", (F.col("size") / F.lit(mean_size)).alias("prior")
    )
    word_counts = count_by_key(
        training_data.withColumn("word", F.explode(words("name"))),
        ["word", "category_id"],
        "sightings",
    )

    candidates = lookup(
        names.withColumn("word", F.explode(words("name"))), word_counts, "word"
    ).drop("word")
    candidates = candidates.union(
        names.select("name", F.lit(largest_category_id), F.lit(0))
    ).join(priors, "category_id")
    # Decimal sums are order-independent, so identical names always get the same category.
    log_likelihood_ratio = F.log1p(
        F.col("sightings") / (_SMOOTHING * F.col("prior"))
    ).cast("decimal(8,6)")
    scores = candidates.groupBy("name", "category_id", "prior").agg(
        (F.log("prior") + F.sum(log_likelihood_ratio)).alias("score")
    )
    return scores.groupBy("name").agg(
        _argmax_category("score").alias("predicted_category_id")
    )


def _argmax_category(metric_col: str) -> Column:
    return F.min_by("category_id", F.struct(-F.col(metric_col), "category_id"))
