"""Data quality tests for warehouse models and constraint checks for source database exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwatch import rules, schemas
from stallwatch.operators.frames import create_local_df, sum_columns, union_all
from stallwatch.operators.joins import broadcast_if_small, lookup_join
from stallwatch.plans import core, marts
from stallwatch.plans.exports import DatabaseExport

# Each model's primary key column, which must be unique and non-null.
PRIMARY_KEYS = {
    "dim_listing": "listing_id",
    "dim_seller": "seller_id",
    "dim_category": "category_key",
    "dim_location": "location_key",
    "fact_listing_events": "listing_event_id",
    "fact_listing_interactions": "interaction_id",
    "fact_risk_events": "risk_event_id",
    "mart_seller_health": "seller_id",
    "mart_listing_quality": "listing_id",
    "mart_trust_metrics": "metric_hour",
}
ACCEPTED_VALUES = {
    ("fact_listing_events", "event_type"): core.EVENT_TYPES,
    ("fact_listing_interactions", "interaction_type"): schemas.INTERACTION_TYPES,
    ("fact_risk_events", "status"): rules.STATUSES,
    ("mart_seller_health", "health_status"): marts.HEALTH_STATUSES,
}
# Foreign keys and their parent models. Violations only warn because the two topics aren't archived in sync.
RELATIONSHIPS = {("fact_listing_interactions", "listing_id"): "dim_listing"}

_TEST_KEY = ["model", "column_name", "test"]


def run_data_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per data test on `models`, with its `failures` count and a `status` of pass, warn or fail."""
    key_columns = [key for key in PRIMARY_KEYS.items() if key[0] in models]
    accepted_values = {
        column: values
        for column, values in ACCEPTED_VALUES.items()
        if column[0] in models
    }
    relationships = {
        column: parent
        for column, parent in RELATIONSHIPS.items()
        if {column[0], parent} <= models.keys()
    }
    tests = [(*key, test) for key in key_columns for test in ("unique", "not_null")]
    tests += [(*column, "accepted_values") for column in accepted_values]
    tests += [(*column, "relationships") for column in relationships]

    def get_test_id(*test: str) -> Column:
        return F.lit(tests.index(test))

    def select_key_values(model: str, column: str) -> DataFrame:
        key = F.col(column)
        type_name = models[model].schema[column].dataType.typeName()
        test_id = F.nvl2(
            key,
            get_test_id(model, column, "unique"),
            get_test_id(model, column, "not_null"),
        )
        return models[model].select(
            test_id.alias("number"), key.alias(type_name), key.isNull().alias("is_null")
        )

    def find_invalid_values(
        model: str, column: str, accepted: Sequence[str]
    ) -> DataFrame:
        invalid = (
            models[model]
            .filter(~F.col(column).isin(*accepted))
            .select(column)
            .distinct()
        )
        return invalid.select(
            get_test_id(model, column, "accepted_values").alias("number"),
            F.lit(1).alias("failures"),
        )

    def find_orphaned_keys(model: str, column: str, parent: str) -> DataFrame:
        key_counts = (
            models[model]
            .groupBy(F.col(column).alias(PRIMARY_KEYS[parent]))
            .agg(F.count("*").alias("failures"))
            .dropna()
        )
        orphaned_keys = key_counts.join(models[parent], PRIMARY_KEYS[parent], "anti")
        return orphaned_keys.select(
            get_test_id(model, column, "relationships").alias("number"), "failures"
        )

    # All primary key tests share one shuffle. Keys keep their native types and tests are encoded as integer IDs.
    keys = union_all(select_key_values(*key) for key in key_columns)
    invalid_keys = keys.groupBy(*keys.columns).count().filter("is_null OR count > 1")
    failure_dfs = [
        invalid_keys.selectExpr("number", "if(is_null, count, 1) AS failures")
    ]
    failure_dfs += [
        find_invalid_values(*column, accepted)
        for column, accepted in accepted_values.items()
    ]
    failure_dfs += [
        find_orphaned_keys(*column, parent) for column, parent in relationships.items()
    ]

    test_rows = [(test_id, *test) for test_id, test in enumerate(tests)]
    test_metadata = create_local_df(
        keys.sparkSession,
        test_rows,
        "number int, model string, column_name string, test string",
    )
    report = union_all([test_metadata, *failure_dfs]).groupBy("number")
    report = report.agg(
        *(F.max(column).alias(column) for column in _TEST_KEY), *sum_columns("failures")
    ).drop("number")
    status = F.expr(
        "CASE WHEN failures = 0 THEN 'pass' WHEN test = 'relationships' THEN 'warn' ELSE 'fail' END"
    )
    return report.withColumn("status", status)


# Column constraints for each exported table. `has_parent` is true if the referenced parent row exists.
EXPORT_RULES = {
    "sellers": {"seller_type": f"seller_type IN {schemas.SELLER_TYPES}"},
    "listings": {
        "seller_id": "has_parent",
        "category": f"category IN {schemas.CATEGORIES}",
        "title": "char_length(title) BETWEEN 3 AND 200",
        "description": "char_length(description) BETWEEN 3 AND 5000",
        "price": "price > 0",
        "image_phash": "image_phash IS NULL OR image_phash >= 0",
    },
    "listing_interactions": {
        "listing_id": "has_parent",
        "interaction_type": f"interaction_type IN {schemas.INTERACTION_TYPES}",
    },
}


def find_export_violations(export: DatabaseExport) -> DataFrame:
    """Return one row for each combination of exported row and violated rule."""

    def with_parent_flag(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
        # Orphaned keys are usually few enough to broadcast, which avoids shuffling the child rows.
        orphaned_keys = broadcast_if_small(
            df.select(key).distinct().join(parent_df, key, "anti")
        )
        flagged = lookup_join(
            df, orphaned_keys.withColumn("has_parent", F.lit(False)), [key], "left"
        )
        return flagged.fillna(True, ["has_parent"])

    def find_table_violations(table_name: str, df: DataFrame) -> DataFrame:
        checks = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.expr(rule).alias("holds"),
            )
            for column, rule in EXPORT_RULES[table_name].items()
        ]
        invalid_rows = df.filter(
            " OR ".join(
                f"({rule}) IS NOT TRUE" for rule in EXPORT_RULES[table_name].values()
            )
        )
        return (
            invalid_rows.select(
                F.lit(table_name).alias("table_name"),
                df[0].alias("row_id"),
                F.inline(F.array(*checks)),
            )
            .filter("holds IS NOT TRUE")
            .drop("holds")
        )

    tables = {
        "sellers": export.sellers,
        "listings": with_parent_flag(export.listings, export.sellers, "seller_id"),
        "listing_interactions": with_parent_flag(
            export.listing_interactions, export.listings, "listing_id"
        ),
    }
    return union_all(find_table_violations(*table) for table in tables.items())


def summarize_violations(export: DatabaseExport, violations: DataFrame) -> DataFrame:
    """Count the rows checked and the violations found for each rule."""
    row_counts = union_all(
        getattr(export, table_name)
        .agg(F.count("*").alias("rows_checked"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.explode(F.lit(list(columns))).alias("column_name"),
            "rows_checked",
        )
        for table_name, columns in EXPORT_RULES.items()
    )
    violation_counts = violations.groupBy("table_name", "column_name").agg(
        F.count("*").alias("violations")
    )
    return row_counts.join(
        violation_counts, ["table_name", "column_name"], "left"
    ).fillna(0, ["violations"])
