"""Propensity model for whether a listing gets a lead in its first week, using features known at posting time."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.functions import times
from stallwatch.learning.features import term, normalize_attribute
from stallwatch.operators.joins import lookup_join
from stallwatch.workspace import materialize

# Ridge penalty, which shrinks the coefficients of rare terms.
_REGULARIZATION = 10
_TERM_BUCKETS = 1 << 16


def _with_lead_label(listings: DataFrame, interactions: DataFrame) -> DataFrame:
    leads = interactions.filter("interaction_type = 'lead'").selectExpr(
        "listing_id", "created_at AS lead_at"
    )
    first_week_leads = lookup_join(
        leads, listings.select("listing_id", "created_at"), ["listing_id"]
    ).filter("lead_at >= created_at AND lead_at < created_at + INTERVAL 7 DAYS")
    converted = first_week_leads.selectExpr("listing_id", "true AS got_lead").distinct()
    return listings.join(converted, "listing_id", "left").fillna(False, ["got_lead"])


def _with_terms(listings: DataFrame) -> DataFrame:
    """Build terms for category, subcategory, photo presence, description length and price relative to subcategory."""
    subcategory_term = term(
        "kind", normalize_attribute("category"), normalize_attribute("subcategory")
    )
    enriched = listings.withColumns(
        {"kind": subcategory_term, "log_price": F.log("price")}
    )
    # Average as decimals so that prices on a threshold are bucketed deterministically across runs.
    avg_log_prices = (
        enriched.filter("split = 'train'")
        .groupBy("kind")
        .agg(F.expr("avg(CAST(log_price AS decimal(9,6))) AS usual"))
    )
    attributes = F.array(
        term("category", normalize_attribute("category")),
        F.col("kind"),
        term("photo", F.col("image_phash").isNotNull()),
        term("length", F.expr("floor(log(4, length(description) + 1))")),
    )
    # Thermometer encoding: one term per threshold exceeded, so that adjacent price levels share coefficients.
    thresholds = F.expr("filter(sequence(-6, 6), step -> log_price - usual > step / 5)")
    terms = F.concat(
        attributes, F.transform(thresholds, lambda threshold: term("above", threshold))
    )
    return lookup_join(enriched, avg_log_prices, ["kind"], "left").select(
        "listing_id", "created_at", "split", terms.alias("terms")
    )


def predict_lead_probabilities(
    listings: DataFrame,
    interactions: DataFrame,
    train_before: datetime,
    test_before: datetime,
) -> DataFrame:
    """Fit on the train split and return each listing's `split` (by creation time), `got_lead` and `lead_probability`."""
    created_at = F.col("created_at")
    split = F.when(created_at < times.timestamp_literal(train_before), "train").when(
        created_at < times.timestamp_literal(test_before), "test"
    )
    with_terms = _with_terms(listings.withColumn("split", split.otherwise("recent")))
    dataset = materialize(_with_lead_label(with_terms, interactions))
    train_df = dataset.filter("split = 'train'").withColumn(
        "label", F.col("got_lead").cast("double")
    )
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("got_lead")
    ).first()
    if num_positives in (0, num_examples):
        predictions = dataset.withColumn(
            "lead_probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    else:
        encoder = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_TERM_BUCKETS,
            binary=True,
        )
        # There are few distinct term combinations, so pre-aggregate to avoid scanning all listings on each iteration.
        combination_counts = materialize(train_df.groupBy("terms", "label").count())
        regression = LogisticRegression(
            weightCol="count",
            regParam=_REGULARIZATION / num_examples,
            standardization=False,
        )
        model = regression.fit(encoder.transform(combination_counts))
        predictions = model.transform(encoder.transform(dataset))
        predictions = predictions.withColumn(
            "lead_probability", vector_to_array("probability")[1]
        )
    return predictions.select("listing_id", "split", "got_lead", "lead_probability")
