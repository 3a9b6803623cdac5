"""Core jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from cardwatch.plans import core
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    ("stage_transactions", core.staged_payments, core.STAGE_TRANSACTIONS_SQL),
    ("stage_users", core.staged_users, core.STAGE_USERS_SQL),
    ("stage_rates", core.staged_rates, core.STAGE_RATES_SQL),
    ("user_dimension", core.user_dimension, core.USER_DIMENSION_SQL),
    ("previous_payment", core.previous_payment, core.PREVIOUS_PAYMENT_SQL),
    ("payment_movement", core.payment_movement, core.PAYMENT_MOVEMENT_OUTPUT_SQL),
    ("fraud_alerts", core.fraud_alerts, core.FRAUD_ALERTS_SQL),
    ("suspected_only", core.suspected_payments, core.SUSPECTED_ONLY_SQL),
    ("country_hop", core.country_hops, core.COUNTRY_HOP_SQL),
    ("trx_converted", core.trx_converted, core.TRX_CONVERTED_SQL),
    ("convert_same_day_one_per_day", core.convert_same_day_one_per_day, core.CONVERT_SAME_DAY_ONE_PER_DAY_SQL),
    ("convert_as_of", core.convert_as_of, core.CONVERT_AS_OF_SQL),
    ("fx_quote_latest", core.fx_quote_latest, core.FX_QUOTE_LATEST_SQL),
    ("rate_coverage_report", core.rate_coverage_report, core.RATE_COVERAGE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    tables_dir = os.path.join(data_root, folder)
    rows = assert_same_rows(job(spark, tables_dir), duckdb_over(tables_dir), sql)
    assert rows > 0
