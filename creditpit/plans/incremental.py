"""The gold feature store kept up to date: after a delivery only what it changed is rebuilt.

Silver is cleaned anew and compared with the silver tables of the last run. Whatever changed (late rows,
restatements, values repaired with a median that has moved) affects its customer from that date on and nobody
else, as features only look back. Those customers' later rows are rebuilt from their whole history, and only
the snapshot dates that hold such rows are written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.plans.gold import feature_store
from creditpit.plans.silver import silver_clickstream_table, silver_loans_table, silver_profile_table
from creditpit.sources.versions import latest_version, read_version, write_version

GOLD = "gold_feature_store"
SINCE = "_since"


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customer-dates whose rows differ between two states of a table.

    Rows are compared by the sum of their hashes, which combines before the shuffle. A table whose columns changed has
    changed everywhere.
    """
    def signed(df, sign):
        number = F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(38,0)")
        return df.select(*D.KEY, (number * sign).alias("number"), F.lit(sign).alias("rows"))

    if sorted(before.dtypes) != sorted(after.dtypes):
        return before.select(*D.KEY).union(after.select(*D.KEY)).distinct()
    both = signed(before, -1).union(signed(after, 1)).groupBy(*D.KEY).agg(F.sum("number").alias("number"), F.sum("rows").alias("rows"))
    return both.where("number <> 0 OR rows <> 0").select(*D.KEY)


def refresh_gold(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> list[str]:
    """Bring the stored gold table under ``root`` up to date with the raw tables; returns the snapshot
    dates that were written. The result equals a full build."""
    tables = {"silver_loan_ledger": silver_loans_table(raw[D.LEDGER]),
              "silver_customer_profile": silver_profile_table(raw[D.ATTRIBUTES], raw[D.FINANCIALS]),
              "silver_clickstream": silver_clickstream_table(raw[D.CLICKSTREAM])}
    gold = f"{root}/{GOLD}"
    # The gold table notes which silver versions it was built from, so a stopped run is made up for by the next.
    built = read_version(spark, f"{root}/built").first().asDict() if latest_version(spark, f"{root}/built") else {}
    versions = {name: write_version(df, f"{root}/{name}") for name, df in tables.items()}
    silver = {name: read_version(spark, f"{root}/{name}", v) for name, v in versions.items()}
    if not built:
        write_version(feature_store(*silver.values()), gold, by=D.DATE)
        dates = None
    else:
        changed = reduce(DataFrame.union, [changed_keys(read_version(spark, f"{root}/{name}", built[name]), df) for name, df in silver.items()])
        write_version(changed.groupBy(D.CUSTOMER).agg(F.min(D.DATE).alias(SINCE)), f"{root}/affected")
        affected = read_version(spark, f"{root}/affected")
        dates = _rebuild(spark, silver, affected, gold, built["gold"])
    done = versions | {"gold": latest_version(spark, gold)}
    write_version(spark.createDataFrame([tuple(done.values())], ", ".join(f"{name} int" for name in done)), f"{root}/built")
    return sorted(dates if dates is not None else [str(r[0]) for r in read_version(spark, gold).select(D.DATE).distinct().collect()])


def _rebuild(spark: SparkSession, silver: dict[str, DataFrame], affected: DataFrame, gold: str, version: int) -> list[str]:
    """Write the snapshot dates on which affected customers have or had rows; returns them."""
    late = F.col(D.DATE) >= F.col(SINCE)
    parts = [df.join(affected.select(D.CUSTOMER), D.CUSTOMER, "left_semi") for df in silver.values()]
    renewed = feature_store(*parts)
    columns = renewed.columns
    renewed = renewed.join(affected, D.CUSTOMER).where(late).select(*columns)
    before = read_version(spark, gold, version)
    keys = silver["silver_loan_ledger"].select(*D.KEY).union(before.select(*D.KEY))
    dates = [r[0] for r in keys.join(affected, D.CUSTOMER).where(late).select(D.DATE).distinct().collect()]  # bounded by the calendar
    if dates:
        same = read_version(spark, gold, version, dates).join(affected, D.CUSTOMER, "left").where(F.col(SINCE).isNull() | ~late)
        write_version(same.select(*before.columns).unionByName(renewed, allowMissingColumns=True), gold, by=D.DATE, values=dates)
    return [str(d) for d in dates]
