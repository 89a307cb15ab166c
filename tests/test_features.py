import pytest

from meterlens.plans import features as f
from tests.compare import assert_same

CASES = [
    (f.client_features_mean, f.CLIENT_FEATURES_MEAN_SQL),
    (f.client_features_sum, f.CLIENT_FEATURES_SUM_SQL),
    (f.client_features_normalised, f.CLIENT_FEATURES_NORMALISED_SQL),
    (f.client_features_max_change, f.CLIENT_FEATURES_MAX_CHANGE_SQL),
    (f.unlabelled_client_features, f.UNLABELLED_CLIENT_FEATURES_SQL),
    (f.clean_invoices_table, f.CLEAN_INVOICES_SQL),
    (f.invoice_features, f.INVOICE_FEATURES_SQL),
    (f.invoice_features_normalised, f.INVOICE_FEATURES_NORMALISED_SQL),
    (f.client_features_by_spec, f.CLIENT_FEATURES_BY_SPEC_SQL),
    (f.behaviour_features, f.BEHAVIOUR_FEATURES_SQL),
    (f.combined_features, f.COMBINED_FEATURES_SQL),
    (f.basic_features, f.BASIC_FEATURES_SQL),
    (f.client_modal_profile, f.CLIENT_MODAL_PROFILE_SQL),
    (f.consumption_changes_query, f.CONSUMPTION_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


def test_encoded_export_has_one_indicator_per_code(spark, sf_dir):
    from pyspark.sql import functions as F

    plain = f.client_features_mean(spark, sf_dir)
    enc = f.client_features_mean_encoded(spark, sf_dir)
    codes = ["disrict", "client_catg", "region", "tarif_type", "counter_code"]
    assert not set(codes) & set(enc.columns)
    joined = enc.join(plain.select("client_id", *[F.col(c).alias(f"raw_{c}") for c in codes]), "client_id")
    for c in codes:
        ind = [x for x in enc.columns if x.startswith(c + "_")]
        assert ind == sorted(ind) and ind
        hits = sum(F.col(x).cast("int") for x in ind)
        bad = joined.filter(F.when(F.col(f"raw_{c}").isNull(), hits != 0).otherwise(hits != 1)).count()
        assert bad == 0, c
