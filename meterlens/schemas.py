"""Declared schemas and shared column names of the billing tables.

Reading with a declared schema (never type inference) keeps digit-valued codes
as text and makes every job see the same types whatever the files contain.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Billed consumption tiers of an invoice, in tier order.
TIERS = [
    "consommation_level_1",
    "consommation_level_2",
    "consommation_level_3",
    "consommation_level_4",
]

# Client register columns that describe the client (besides the key and label).
CLIENT_ATTRIBUTES = ["disrict", "client_catg", "region", "creation_date"]

# Text code columns that the encoded exports turn into one boolean per value.
ENCODED_CODE_COLUMNS = ["disrict", "client_catg", "region", "tarif_type", "counter_code"]

CLIENT_TRAIN = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("disrict", T.StringType()),
        T.StructField("client_catg", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("target", T.IntegerType()),
    ]
)

CLIENT_TEST = T.StructType([f for f in CLIENT_TRAIN.fields if f.name != "target"])

INVOICE = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("tarif_type", T.StringType()),
        T.StructField("counter_number", T.StringType()),
        T.StructField("counter_statue", T.StringType()),
        T.StructField("counter_code", T.StringType()),
        T.StructField("reading_remarque", T.IntegerType()),
        T.StructField("counter_coefficient", T.DoubleType()),
        T.StructField("consommation_level_1", T.DoubleType()),
        T.StructField("consommation_level_2", T.DoubleType()),
        T.StructField("consommation_level_3", T.DoubleType()),
        T.StructField("consommation_level_4", T.DoubleType()),
        T.StructField("old_index", T.DoubleType()),
        T.StructField("new_index", T.DoubleType()),
        T.StructField("months_number", T.IntegerType()),
        T.StructField("counter_type", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

AGGREGATION_SPEC = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("aggregation", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

COFFEE_LOTS = T.StructType(
    [
        T.StructField("lot_id", T.LongType()),
        T.StructField("country_of_origin", T.StringType()),
        T.StructField("harvest_year", T.IntegerType()),
    ]
    + [
        T.StructField(name, T.DoubleType())
        for name in [
            "aroma",
            "flavor",
            "aftertaste",
            "acidity",
            "body",
            "balance",
            "uniformity",
            "clean_cup",
            "sweetness",
            "moisture",
        ]
    ]
    + [
        T.StructField("category_one_defects", T.IntegerType()),
        T.StructField("category_two_defects", T.IntegerType()),
        T.StructField("quakers", T.DoubleType()),
        T.StructField("altitude_low_meters", T.DoubleType()),
        T.StructField("altitude_high_meters", T.DoubleType()),
        T.StructField("altitude_mean_meters", T.DoubleType()),
        T.StructField("quality_score", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "client_train": CLIENT_TRAIN,
    "client_test": CLIENT_TEST,
    "invoice_train": INVOICE,
    "invoice_test": INVOICE,
    "aggregation_spec": AGGREGATION_SPEC,
    "coffee_lots": COFFEE_LOTS,
}
