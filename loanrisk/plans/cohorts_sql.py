"""DuckDB reference queries for the ``cohorts`` jobs."""

from loanrisk.plans.common_sql import WITH_BOOK

STATUS_AUDIT = f"""{WITH_BOOK}
SELECT loan_status, cohort, outcome, count(*) AS n_rows, count(DISTINCT id) AS n_loans FROM book GROUP BY ALL
"""

CLASS_DISTRIBUTION = f"""{WITH_BOOK}
SELECT outcome AS loan_status, count(*) AS n FROM history GROUP BY outcome
"""

HISTORY_OUTCOMES = f"""{WITH_BOOK}
SELECT id, loan_status, outcome, label FROM coded WHERE cohort = 'history'
"""

RENAMED_COHORTS = f"""{WITH_BOOK}
SELECT cohort, id, coalesce(outcome, loan_status) AS loan_status, loan_amnt AS loan_amount,
    funded_amnt AS funded_amount, funded_amnt_inv AS investor_funds, int_rate AS interest_rate,
    annual_inc AS annual_income, delinq_2yrs AS delinquent_2_years, earliest_cr_line AS earliest_credit_line,
    inq_last_6mths AS inquiries_last_6_months, mths_since_last_delinq AS months_since_last_delinquent,
    open_acc AS open_account, pub_rec AS public_records
FROM book WHERE cohort <> 'dropped'
"""
