from pyspark.sql import functions as F

from meterlens.plans import features, snapshots
from meterlens.schemas import TIERS
from tests.compare import assert_same


def test_matches_reference_sql(spark, sf_dir, duck):
    assert_same(snapshots.client_feature_snapshots(spark, sf_dir), duck, snapshots.CLIENT_FEATURE_SNAPSHOTS_SQL)


def test_latest_year_is_the_mean_profile(spark, sf_dir):
    found = snapshots.client_feature_snapshots(spark, sf_dir)
    last = found.where(F.col("snapshot_year") == found.agg(F.max("snapshot_year")).first()[0])
    columns = ["client_id", "transactions_count", *(F.round(t, 6).alias(t) for t in TIERS)]
    profile = features.client_features_mean(spark, sf_dir).select(*columns)
    assert last.select(*columns).exceptAll(profile).isEmpty() and profile.exceptAll(last.select(*columns)).isEmpty()


def test_years_are_utc_years(spark):
    times = spark.sql("select timestamp'2009-12-31 23:59:59.999999Z' as t union all select timestamp'2010-01-01 00:00:00Z' union all select timestamp'1969-12-31 23:00:00Z'")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(r[0] for r in times.select(snapshots.utc_year(F.col("t"))).collect()) == [1969, 2009, 2010]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
