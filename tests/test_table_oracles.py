"""Reports, checks and profiles over the loaded tables and the landing feed, checked against DuckDB.

Each query's reference SQL sits beside its code; here both engines run over
the same parquet tables, on the regular tables and on the odd copy that
carries extra nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, data_dir, duck
from loanbook.operators import credit_risk, quality


CREDIT_RISK_CASES = {
    "grade_default_rates": (credit_risk.grade_default_rates_job, credit_risk.GRADE_DEFAULT_RATES_SQL),
    "delinquency_vs_outcome": (credit_risk.delinquency_vs_outcome_job,
                               credit_risk.DELINQUENCY_VS_OUTCOME_SQL),
    "vintage_repayment_curve": (credit_risk.vintage_repayment_curve_job,
                                credit_risk.VINTAGE_REPAYMENT_CURVE_SQL),
    "state_exposure": (credit_risk.state_exposure_job, credit_risk.STATE_EXPOSURE_SQL),
    "purpose_default_rates": (credit_risk.purpose_default_rates_job, credit_risk.PURPOSE_DEFAULT_RATES_SQL),
    "interest_yield_by_grade": (credit_risk.interest_yield_by_grade_job,
                                credit_risk.INTEREST_YIELD_BY_GRADE_SQL),
    "affordability_default_rates": (credit_risk.affordability_default_rates_job,
                                    credit_risk.AFFORDABILITY_DEFAULT_RATES_SQL),
    "early_payoff_by_term": (credit_risk.early_payoff_by_term_job, credit_risk.EARLY_PAYOFF_BY_TERM_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CREDIT_RISK_CASES))
def test_credit_risk_matches_reference_sql(spark, folder, name):
    job, sql = CREDIT_RISK_CASES[name]
    tables = data_dir(folder)
    assert_matches_sql(job(spark, tables), duck(tables), sql)
