"""Names, column lists and thresholds shared by the jobs.

Every job takes these as parameters; this module only holds the defaults.
"""

from __future__ import annotations

import datetime as _dt

# Raw source tables, by the name a caller passes to the loaders.
LEDGER = "loan_daily"
ATTRIBUTES = "customer_attributes"
FINANCIALS = "customer_financials"
CLICKSTREAM = "feature_clickstream"
SOURCES = (LEDGER, ATTRIBUTES, FINANCIALS, CLICKSTREAM)

CUSTOMER = "Customer_ID"
DATE = "snapshot_date"
LOAN = "loan_id"
KEY = (CUSTOMER, DATE)
LEDGER_KEY = (CUSTOMER, DATE, LOAN)

# The eleven ledger columns in their delivered order.
LEDGER_COLUMNS = (
    "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num",
    "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance", "snapshot_date",
)
LEDGER_NUMERIC = (
    "tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance",
)
LEDGER_MONEY = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
LEDGER_INTEGER = ("tenure", "installment_num")
LEDGER_DATES = ("loan_start_date", "snapshot_date")

ATTRIBUTE_COLUMNS = ("Name", "Age", "SSN", "Occupation")

# The fifteen numeric financial fields, in the order the silver profile stores them.
FINANCIAL_NUMERIC = (
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
    "Changed_Credit_Limit", "Num_Credit_Inquiries", "Outstanding_Debt",
    "Credit_Utilization_Ratio", "Total_EMI_per_month", "Amount_invested_monthly",
    "Monthly_Balance",
)
FINANCIAL_TEXT = ("Loan_Purposes", "Credit_Mix")

# Column order of the silver customer profile after its key.
PROFILE_COLUMNS = ("Name", "Age", "SSN", "Occupation") + FINANCIAL_NUMERIC + FINANCIAL_TEXT

ACTIVITY_COLUMNS = tuple(f"fe_{i}" for i in range(1, 21))
ROLLING_DAYS = 90
ROLLING_COLUMNS = tuple(
    name for c in ACTIVITY_COLUMNS for name in (f"{c}_sum_90d", f"{c}_avg_90d")
)

# Columns each raw source must carry for the feature and label jobs.
REQUIRED_COLUMNS = {
    LEDGER: LEDGER_COLUMNS,
    ATTRIBUTES: ("Customer_ID", "snapshot_date", "Age", "SSN"),
    FINANCIALS: ("Customer_ID", "snapshot_date", "Annual_Income", "Num_of_Loan", "Outstanding_Debt"),
    CLICKSTREAM: ("Customer_ID", "snapshot_date") + ACTIVITY_COLUMNS,
}

# Profile quality rules: inclusive valid ranges (None means unbounded).
AGE_RANGE = (18, 100)
NUM_OF_LOAN_RANGE = (0, 50)
INCOME_RANGE = (0, None)
INCOME_CAP_PROBABILITY = 0.99

# Severity thresholds on the bad-row rate; both bounds are strict.
WARNING_RATE = 0.05
CRITICAL_RATE = 0.20

# Out-of-time split: snapshots on or after this date are out of time.
OOT_CUTOFF = _dt.date(2025, 5, 1)

# Label definition: days past due threshold and months on book.
LABEL_DPD = 30
LABEL_MOB = 6

# Model check.
TEST_SHARE = 0.2
MAX_ITER = 10
AUC_LEAKAGE = 0.99
AUC_RANDOM = 0.5
MODEL_EXCLUDE = ("label", "Customer_ID", "loan_id", "snapshot_date", "loan_start_date", "installment_num")
