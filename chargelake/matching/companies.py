"""Detect duplicate and misspelled company records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.assets import map_district_to_lot
from chargelake.functions.text import clean_phone, fuzzy_match_word, normalize_place
from chargelake.operators.components import build_shared_value_edges, label_components
from chargelake.operators.joins import join_on
from chargelake.operators.similarity import similar_pairs
from chargelake.sources.extracts import Extracts


def district_lot_coverage(
    spark: SparkSession, source_dir: str, max_edits: int = 2
) -> DataFrame:
    """Map each company's free-text district to a lot, suggesting a fuzzy match if unmapped."""
    accounts = Extracts(spark, source_dir)["accounts"]
    district = F.col("district")
    suggestion = fuzzy_match_word(district, rules.DISTRICT_LOTS, max_edits)
    district_lookup = (
        accounts.select("distrito__c")
        .distinct()
        .withColumn("district", normalize_place(F.col("distrito__c")))
        .withColumn("lote", map_district_to_lot(district))
        .withColumn(
            "suggestion",
            F.when(district.isNotNull() & F.col("lote").isNull(), suggestion),
        )
    )
    raw_districts = accounts.select("id", "distrito__c")
    return join_on(raw_districts, district_lookup, "distrito__c").drop("distrito__c")


def similar_company_names(
    spark: SparkSession, source_dir: str, max_edits: int = 2
) -> DataFrame:
    """Return pairs of companies with the same postal code and similar names, for review."""
    accounts = Extracts(spark, source_dir)["accounts"].where("postal_code__c <> ''")
    names = accounts.selectExpr(
        "id", "postal_code__c AS block", "lower(trim(name)) AS text"
    )
    return similar_pairs(names, max_edits).withColumnRenamed("block", "postal_code__c")


def group_duplicate_companies(accounts: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by a tax number, e-mail or phone number."""
    match_keys = F.array(
        F.trim("nipc__c"), F.lower(F.trim("email__c")), clean_phone(F.col("phone"))
    )
    account_keys = accounts.select(
        "id", F.posexplode(match_keys).alias("kind", "value")
    )
    edges = build_shared_value_edges(
        account_keys.where("value <> ''"), "id", ["kind", "value"]
    )
    return label_components(
        accounts.select("id"), "id", edges, "group_id", "group_size"
    )


def duplicate_company_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group company records by shared tax numbers, phone numbers and e-mail addresses."""
    return group_duplicate_companies(Extracts(spark, source_dir)["accounts"])
