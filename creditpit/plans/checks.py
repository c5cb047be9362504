"""Source checks: required columns, unkeyable rows, unreadable values, repeats and conflicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpit import defaults as D
from creditpit.functions import clean_identifier, clean_int, clean_number, parse_date, plain_int, plain_number, to_double
from creditpit.operators.linking import linked_groups
from creditpit.operators.quality import Rule, rule_counts, with_rates
from creditpit.plans.silver import income_rule, loan_count_rule, scrubbed_attributes, scrubbed_financials
from creditpit.sources.sinks import write_table
from creditpit.sources.tables import read_source, read_sources, read_table, table_path
from creditpit.workspace import run_folder

NATURAL_KEYS = {
    D.LEDGER: D.LEDGER_KEY,
    D.ATTRIBUTES: D.KEY,
    D.FINANCIALS: D.KEY,
    D.CLICKSTREAM: D.KEY,
}


class MissingColumnsError(ValueError):
    """A raw source lacks columns that the jobs need."""


def schema_rows(tables: dict, required=D.REQUIRED_COLUMNS) -> list[tuple]:
    """``(table_name, column_name, present, text_type)`` for each required column."""
    rows = []
    for name, cols in required.items():
        df = tables.get(name)
        fields = {} if df is None else {f.name: f.dataType for f in df.schema.fields}
        for c in cols:
            rows.append((name, c, c in fields, isinstance(fields.get(c), T.StringType)))
    return rows


def require_columns(tables: dict, required=D.REQUIRED_COLUMNS) -> list[tuple]:
    """Schema rows of the sources; raises ``MissingColumnsError`` when one is missing."""
    rows = schema_rows(tables, required)
    missing = [f"{t}.{c}" for t, c, present, _ in rows if not present]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    return rows


def source_schema_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each raw source has the columns the feature and label jobs need, as text."""
    rows = require_columns(read_sources(spark, sf_dir, D.SOURCES))
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean, text_type boolean")


def quarantine_reason(df: DataFrame):
    """``null_customer``, ``bad_date`` or null for a keyable row."""
    return (F.when(F.col(D.CUSTOMER).isNull(), "null_customer")
            .when(parse_date(D.DATE).isNull(), "bad_date"))


def split_quarantine(name: str, df: DataFrame, root: str) -> tuple[str, str]:
    """Write a source's keyable rows and its unkeyable rows to two separate tables."""
    tagged = df.withColumn("_reason", quarantine_reason(df))
    clean_path = table_path(root, f"clean_{name}")
    bad_path = table_path(root, f"quarantine_{name}")
    write_table(tagged.where(F.col("_reason").isNull()).drop("_reason"), clean_path)
    write_table(tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), D.CUSTOMER, D.DATE), bad_path)
    return clean_path, bad_path


def null_key_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set aside raw rows without a customer or an exact date; returns the quarantined rows."""
    root = run_folder(spark, "quarantine")
    parts = []
    for name, df in read_sources(spark, sf_dir, D.SOURCES).items():
        _, bad = split_quarantine(name, df, root)
        parts.append(read_table(spark, bad))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _readings(name: str) -> list[tuple]:
    """Per parsed column: (column, reading as given, reading under the column's rule)."""
    out = []
    if name == D.LEDGER:
        out += [(c, plain_number(c), clean_number(c)) for c in D.LEDGER_NUMERIC]
        out += [(c, parse_date(c), parse_date(c)) for c in D.LEDGER_DATES]
    elif name == D.FINANCIALS:
        out += [(c, plain_number(c), clean_number(c)) for c in D.FINANCIAL_NUMERIC]
        out += [(D.DATE, parse_date(D.DATE), parse_date(D.DATE))]
    elif name == D.ATTRIBUTES:
        out += [("Age", plain_int("Age"), clean_int("Age"))]
        out += [(D.DATE, parse_date(D.DATE), parse_date(D.DATE))]
    elif name == D.CLICKSTREAM:
        out += [(c, to_double(c), to_double(c)) for c in D.ACTIVITY_COLUMNS]
        out += [(D.DATE, parse_date(D.DATE), parse_date(D.DATE))]
    return out


def unparseable_values(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, non_null, scrubbed, unreadable)`` in one pass over a source."""
    specs = _readings(name)
    aggs = []
    for i, (c, as_given, rule) in enumerate(specs):
        raw = F.col(c)
        aggs += [F.count(raw).alias(f"n{i}"),
                 F.count_if(raw.isNotNull() & as_given.isNull() & rule.isNotNull()).alias(f"s{i}"),
                 F.count_if(raw.isNotNull() & rule.isNull()).alias(f"u{i}")]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}, s{i}, u{i}" for i, (c, _, _) in enumerate(specs))
    return one.selectExpr(
        f"'{name}' as table_name", f"stack({len(specs)}, {stack}) as (column_name, non_null, scrubbed, unreadable)"
    ).select("table_name", "column_name", *[F.col(c).cast("bigint") for c in ("non_null", "scrubbed", "unreadable")])


def unparseable_value_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per parsed raw column: values that needed scrubbing and values that could not be read."""
    parts = [unparseable_values(n, df) for n, df in read_sources(spark, sf_dir, D.SOURCES).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _keyed(df: DataFrame, key) -> DataFrame:
    ok = F.lit(True)
    for k in key:
        ok = ok & (parse_date(k).isNotNull() if k == D.DATE else F.col(k).isNotNull())
    return df.where(ok)


def content_groups(df: DataFrame, key) -> DataFrame:
    """Per key: the number of distinct row contents and the number of rows.

    Identical rows collapse in a map-side aggregation first, so a key with many copies
    never reaches one task as raw rows.
    """
    contents = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return contents.groupBy(*key).agg(F.count(F.lit(1)).alias("contents"), F.sum("_copies").alias("rows"))


def duplicate_keys(name: str, df: DataFrame) -> DataFrame:
    """Keyed rows, keys, exact repeats and conflicting keys of one source."""
    key = NATURAL_KEYS[name]
    groups = content_groups(_keyed(df, key), key)
    return groups.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("keyed_rows"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.coalesce(F.sum(F.col("rows") - F.col("contents")), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("contents") >= 2).cast("bigint").alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), "*")


def duplicate_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per raw source: exact repeats and keys whose rows disagree."""
    parts = [duplicate_keys(n, df) for n, df in read_sources(spark, sf_dir, D.SOURCES).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scorecard_checks(name: str, df: DataFrame) -> DataFrame:
    """``(rule, table_name, bad_rows, total_rows)`` for the key, repeat and conflict checks."""
    key = NATURAL_KEYS[name]
    total = df.agg(F.count(F.lit(1))).scalar()
    nk = F.lit(False)
    for k in key:
        nk = nk | (parse_date(k).isNull() if k == D.DATE else F.col(k).isNull())
    null_key = df.agg(F.count_if(nk).alias("bad"))
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("bad"))
    groups = content_groups(_keyed(df, key), key)
    conflicting = groups.agg(F.coalesce(F.sum(F.when(F.col("contents") >= 2, F.col("rows"))), F.lit(0)).alias("bad"))
    parts = []
    for check, bad in (("null_key", null_key), ("repeated_row", repeated), ("conflicting_key", conflicting)):
        parts.append(bad.select(
            F.lit(check).alias("rule"), F.lit(name).alias("table_name"),
            F.col("bad").cast("bigint").alias("bad_rows"), total.cast("bigint").alias("total_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One scorecard over all four sources: key gaps, repeats, conflicts and range rules."""
    raw = read_sources(spark, sf_dir, D.SOURCES)
    parts = [scorecard_checks(n, df) for n, df in raw.items()]
    if D.ATTRIBUTES in raw:
        a = scrubbed_attributes(raw[D.ATTRIBUTES])
        parts.append(rule_counts(a, [Rule("age_out_of_range", D.ATTRIBUTES,
                                          F.col("Age").isNull() | (F.col("Age") < 18) | (F.col("Age") > 100))]))
    if D.FINANCIALS in raw:
        parts.append(rule_counts(scrubbed_financials(raw[D.FINANCIALS]), [loan_count_rule(), income_rule()]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_rates(out).select(
        "table_name", F.col("rule").alias("check_name"), "bad_rows", "total_rows", "bad_rate", "severity")


def link_customer_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which customer identifiers belong to one person: they differ only in spaces around them, or share a
    valid identifier number."""
    from creditpit.plans.layers import write_and_read

    tables = {name: read_source(spark, sf_dir, name) for name in D.SOURCES}
    every = reduce(DataFrame.union, [t.select(F.col(D.CUSTOMER).alias("id")) for t in tables.values()]).where("id IS NOT NULL").distinct()
    number = clean_identifier("SSN")
    numbers = tables[D.ATTRIBUTES].where(number.rlike(r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z")).select(
        F.col(D.CUSTOMER).alias("id"), F.concat(F.lit("number "), number).alias("value"))
    names = every.select("id", F.concat(F.lit("id "), F.trim("id")).alias("value"))
    linked = linked_groups(names.union(numbers), lambda df, name: write_and_read(spark, df, name))
    sizes = linked.groupBy("least").agg(F.count(F.lit(1)).alias("ids"))
    return linked.join(sizes, "least").select(F.col("id").alias(D.CUSTOMER), F.col("least").alias("person_id"), "ids")
