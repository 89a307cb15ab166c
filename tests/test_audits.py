import pytest

from meterlens.plans import audits as a
from tests.compare import assert_same

CASES = [
    (a.inconsistent_fraud_share, a.INCONSISTENT_FRAUD_SHARE_SQL),
    (a.cadence_check_mode, a.CADENCE_CHECK_MODE_SQL),
    (a.cadence_check_mean, a.CADENCE_CHECK_MEAN_SQL),
    (a.meters_per_client, a.METERS_PER_CLIENT_SQL),
    (a.multi_meter_clients, a.MULTI_METER_CLIENTS_SQL),
    (a.key_coverage, a.KEY_COVERAGE_SQL),
    (a.invoice_gaps, a.INVOICE_GAPS_SQL),
    (a.previous_invoice_values, a.PREVIOUS_INVOICE_VALUES_SQL),
    (a.client_timeline, a.CLIENT_TIMELINE_SQL),
    (a.top_discrepancy_invoices, a.TOP_DISCREPANCY_INVOICES_SQL),
    (a.invoice_meter_check, a.INVOICE_METER_CHECK_SQL),
    (a.inconsistent_readings, a.INCONSISTENT_READINGS_SQL),
    (a.repair_swapped_readings, a.REPAIR_SWAPPED_READINGS_SQL),
    (a.rows_with_missing_values, a.ROWS_WITH_MISSING_VALUES_SQL),
    (a.fuel_code_mapping, a.FUEL_CODE_MAPPING_SQL),
    (a.late_invoice_report, a.LATE_INVOICE_REPORT_SQL),
    (a.duplicate_invoice_report, a.DUPLICATE_INVOICE_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)
