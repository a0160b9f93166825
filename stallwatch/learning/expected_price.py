"""Listing price prediction from attributes and text, to detect bait prices without a benchmark."""

import math
from datetime import datetime

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch.functions import times
from stallwatch.functions.scoring import price_flag
from stallwatch.learning.features import term, normalize_attribute
from stallwatch.operators.frames import with_evaluated
from stallwatch.operators.joins import lookup_join
from stallwatch.workspace import materialize

# Ridge penalty, expressed as the number of zero-effect pseudo-observations per term.
_PRIOR_EXAMPLES = 1
# Examples with a log-price residual above this threshold are downweighted as the residual grows.
_TYPICAL_LOG_ERROR = math.log(1.25)
# Frequent terms co-occur, so this many are fitted jointly, using a square matrix per task. The rest are fitted later.
_MAX_JOINT_TERMS = 512
# Number of leading attribute terms in every listing: category, subcategory and location.
_NUM_ATTRIBUTES = 3
_CORRECTED_PREDICTION_SQL = "prediction + zeroifnull(effect)"


def _price_terms() -> Column:
    """Build category-scoped terms for subcategory, location, title words and bucketed measurements like "120 sqm"."""
    category = normalize_attribute("category")

    def bucketize(measure: Column) -> Column:
        amount = F.substring_index(measure, " ", 1).cast("double")
        unit = F.substring_index(measure, " ", -1)
        return term("measure", category, unit, F.round(1.5 * F.log2(amount + 1)))

    attributes = F.array(
        term("category", category),
        term("kind", category, normalize_attribute("subcategory")),
        term("area", category, normalize_attribute("location")),
    )
    title_words = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\d]+"), 0)
    # Drop title words that repeat an attribute, since they would split its effect across collinear terms.
    words = F.array_except(
        title_words,
        F.split(
            F.concat_ws(
                " ", normalize_attribute("subcategory"), normalize_attribute("location")
            ),
            " ",
        ),
    )
    measures = F.regexp_extract_all(
        F.lower("description"), F.lit(r"\b\d{1,9} \p{L}+"), 0
    )
    return F.concat(
        attributes,
        F.transform(words, lambda word: term("word", category, word)),
        F.transform(measures, bucketize),
    )


def _fit_joint_encoder(df: DataFrame) -> CountVectorizerModel:
    counts = (
        df.filter("weight > 0")
        .select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    vocabulary = [
        row.term
        for row in counts.orderBy(F.desc("count"), "term").take(_MAX_JOINT_TERMS)
    ]
    return CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features", binary=True
    )


def _estimate_term_effects(df: DataFrame, share: Column) -> DataFrame:
    """Estimate each term's effect as the regularized weighted mean of its `share` of the residuals."""
    effect = F.sum(F.expr("weight * (label - prediction)") * share) / (
        F.sum("weight") + _PRIOR_EXAMPLES
    )
    return df.filter("weight > 0").groupBy("term").agg(effect.alias("effect"))


def _fit_and_predict(df: DataFrame, ridge: LinearRegression) -> DataFrame:
    """Add a `prediction` fitted on the frequent terms, then adjust it for every subcategory and location."""
    predictions = ridge.fit(df.filter("weight > 0")).transform(df)
    for attribute_index in range(1, _NUM_ATTRIBUTES):
        keyed = predictions.withColumn("term", F.col("terms")[attribute_index])
        with_effects = lookup_join(
            keyed, _estimate_term_effects(keyed, F.lit(1)), ["term"], "left"
        )
        predictions = materialize(
            with_effects.withColumn(
                "prediction", F.expr(_CORRECTED_PREDICTION_SQL)
            ).drop("term", "effect")
        )
    return predictions


def _apply_rare_term_effects(
    predictions: DataFrame, vocabulary: list[str]
) -> DataFrame:
    """Adjust `prediction` for out-of-vocabulary text terms, splitting each example's residual equally among them."""
    rare_terms = F.filter(
        F.slice("terms", _NUM_ATTRIBUTES + 1, F.size("terms")),
        lambda word: ~word.isin(vocabulary),
    )
    occurrences = materialize(
        with_evaluated(predictions, rare=F.array_distinct(rare_terms)).selectExpr(
            "listing_id",
            "label",
            "prediction",
            "weight",
            "1 / size(rare) AS share",
            "explode(rare) AS term",
        )
    )
    effects = lookup_join(
        occurrences.select("listing_id", "term"),
        _estimate_term_effects(occurrences, F.col("share")),
        ["term"],
    )
    totals = effects.groupBy("listing_id").agg(F.sum("effect").alias("effect"))
    return predictions.join(totals, "listing_id", "left").withColumn(
        "prediction", F.expr(_CORRECTED_PREDICTION_SQL)
    )


def predict_expected_prices(listings: DataFrame, train_before: datetime) -> DataFrame:
    """Return each listing's `expected_price` and `price_flag`, training on listings created before `train_before`.

    Log price is modeled as a sum of per-term effects. The model is fitted twice: the second fit downweights
    outliers from the first, because the training data contains bait prices.
    """
    is_holdout = F.col("created_at") >= times.timestamp_literal(train_before)
    label = F.when(~is_holdout & (F.col("price") > 0), F.log("price"))
    is_labeled = label.isNotNull().cast("int")
    columns = {
        "is_holdout": is_holdout,
        "terms": _price_terms(),
        "label": label,
        "weight": is_labeled,
    }
    dataset = materialize(
        listings.withColumns(columns).select("listing_id", "price", *columns)
    )
    num_examples, min_label, max_label = dataset.agg(
        F.count("label"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        predictions = dataset.withColumn("prediction", F.lit(min_label).cast("double"))
    else:
        encoder = _fit_joint_encoder(dataset)
        penalty = _PRIOR_EXAMPLES / num_examples
        ridge = LinearRegression(
            solver="normal", regParam=penalty, standardization=False, weightCol="weight"
        )
        abs_error = F.abs(F.col("label") - F.col("prediction"))
        weight = F.col("weight") * F.pow(
            _TYPICAL_LOG_ERROR / F.greatest(abs_error, F.lit(_TYPICAL_LOG_ERROR)), 2
        )
        first_pass = _apply_rare_term_effects(
            _fit_and_predict(encoder.transform(dataset), ridge), encoder.vocabulary
        )
        reweighted = materialize(
            first_pass.withColumn("weight", weight).drop("prediction", "effect")
        )
        predictions = _apply_rare_term_effects(
            _fit_and_predict(reweighted, ridge), encoder.vocabulary
        )
    expected_price = F.exp(
        F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    )
    return predictions.select(
        "listing_id", "is_holdout", "price", expected_price.alias("expected_price")
    ).withColumn("price_flag", price_flag(F.col("price"), F.col("expected_price")))
