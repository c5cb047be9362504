"""Table-level jobs (bronze, silver, gold, labels, model check) and reports over them.

Each job function takes DataFrames or paths; the functions named after a report take
``(spark, sf_dir)``, read the raw tables from ``sf_dir`` and return a DataFrame.
"""
