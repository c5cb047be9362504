"""Point-in-time feature store and credit-risk labels on PySpark.

Raw customer and loan extracts land in bronze, are cleaned, audited and repaired into
silver, and become one leakage-aware feature row per loan snapshot in gold. Label jobs
turn the loan ledger into days-past-due and default labels; profiling and a baseline
classifier check the result. Everything is a lazy DataFrame operator on built-in
Spark functions.
"""

__version__ = "0.1.0"
