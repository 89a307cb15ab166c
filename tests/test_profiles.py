import pytest

from meterlens.plans import profiles as p
from tests.compare import assert_same

CASES = [
    (p.fraud_rate_by_segment, p.FRAUD_RATE_BY_SEGMENT_SQL),
    (p.segment_counts, p.SEGMENT_COUNTS_SQL),
    (p.signup_cohorts, p.SIGNUP_COHORTS_SQL),
    (p.non_null_counts_by_segment, p.NON_NULL_COUNTS_BY_SEGMENT_SQL),
    (p.table_info, p.TABLE_INFO_SQL),
    (p.describe_numeric, p.DESCRIBE_NUMERIC_SQL),
    (p.missing_report, p.MISSING_REPORT_SQL),
    (p.column_cardinality, p.COLUMN_CARDINALITY_SQL),
    (p.correlation_matrix, p.CORRELATION_MATRIX_SQL),
    (p.distinct_codes, p.DISTINCT_CODES_SQL),
    (p.label_crosstab, p.LABEL_CROSSTAB_SQL),
    (p.histogram, p.HISTOGRAM_SQL),
    (p.density_grid, p.DENSITY_GRID_SQL),
    (p.pairwise_density, p.PAIRWISE_DENSITY_SQL),
    (p.class_density, p.CLASS_DENSITY_SQL),
    (p.consumption_stats, p.CONSUMPTION_STATS_SQL),
    (p.tier_usage_counts, p.TIER_USAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


def test_meter_cardinality_within_five_percent(spark, sf_dir, duck):
    approx = {r["disrict"]: r["meters_approx"] for r in p.approx_meter_cardinality(spark, sf_dir).collect()}
    exact = dict(duck.execute(
        "SELECT c.disrict, count(DISTINCT i.counter_number) FROM invoice_train i JOIN client_train c "
        "ON c.client_id = i.client_id WHERE c.disrict IS NOT NULL GROUP BY 1").fetchall())
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_quantiles_are_actual_totals_near_their_rank(spark, sf_dir, duck):
    out = p.approx_consumption_quantiles(spark, sf_dir).collect()
    for r in out:
        totals = sorted(v for (v,) in duck.execute(
            "SELECT t FROM (SELECT DISTINCT i.*, c.client_catg, consommation_level_1 + consommation_level_2 + "
            "consommation_level_3 + consommation_level_4 AS t FROM invoice_train i JOIN client_train c "
            "ON c.client_id = i.client_id) WHERE t IS NOT NULL AND client_catg = ?", [r["client_catg"]]).fetchall())
        n = len(totals)
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            assert v in totals
            ranks = [i for i, t in enumerate(totals) if t == v]
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
