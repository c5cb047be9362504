"""Streaming jobs over raw source files that keep arriving.

Each raw table is a folder that new Parquet files land in. Every job reads it with
Spark's file stream source, keeps its progress in a checkpoint folder, and can be
stopped and restarted at any point: a restarted job resumes after the last committed
batch and no row is lost or counted twice.

* ``land_bronze_stream`` appends each batch to bronze with the batch's load time
  (file sink, exactly once);
* ``silver_ledger_stream`` stores the typed ledger, late rows included; ``streamed_ledger``
  reads it with one row per key;
* ``label_stream`` labels ledger rows on arrival and appends them per snapshot date;
* ``rolling_activity_stream`` keeps trailing 90-day aggregates current, recomputing
  only the windows a batch's rows fall into; ``streamed_rolling`` reads them;
* ``quality_count_stream`` keeps running rule counts in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditpit import defaults as D
from creditpit.operators.quality import with_rates
from creditpit.operators.temporal import rolling_aggregates
from creditpit.plans.labels import DAY, label_store, loan_delinquency, snapshot_rows
from creditpit.plans.silver import (
    age_rule,
    income_rule,
    loan_count_rule,
    scrubbed_attributes,
    scrubbed_financials,
    silver_clickstream_table,
    silver_loans_table,
)
from creditpit.streaming.batches import newest_rows, smallest_rows, write_batch


def raw_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A raw table as a stream of the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def land_bronze_stream(stream: DataFrame, bronze_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append every arriving row to bronze unchanged, stamped with its batch's load time."""
    stamped = stream.select(*[F.col(c).cast("string") for c in stream.columns]).withColumn(
        "ingestion_timestamp", F.current_timestamp())
    writer = stamped.writeStream.format("parquet").outputMode("append").option("path", bronze_path)
    return _start(writer, checkpoint, available_now)


def silver_ledger_stream(stream: DataFrame, silver_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Store each batch's typed ledger rows; ``streamed_ledger`` merges them by key."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(silver_loans_table(batch), silver_path, batch_id)

    return _start(stream.writeStream.foreachBatch(store), checkpoint, available_now)


def streamed_ledger(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver ledger streamed so far: per key the row that a batch run would keep."""
    return smallest_rows(spark, silver_path, D.LEDGER_KEY, ["loan_start_date", *D.LEDGER_NUMERIC]).select(*D.LEDGER_COLUMNS)


def label_stream(stream: DataFrame, label_path: str, checkpoint: str, dpd: int = D.LABEL_DPD,
                 mob: int = D.LABEL_MOB, available_now: bool = True) -> StreamingQuery:
    """Label ledger rows as they arrive and append them under their snapshot date."""
    labels = label_store(loan_delinquency(snapshot_rows(stream).drop(DAY)), dpd, mob)
    writer = (labels.writeStream.format("parquet").outputMode("append")
              .option("path", label_path).partitionBy(D.DATE))
    return _start(writer, checkpoint, available_now)


def rolling_activity_stream(stream: DataFrame, silver_path: str, rolling_path: str, checkpoint: str,
                            days: int = D.ROLLING_DAYS, available_now: bool = True) -> StreamingQuery:
    """Keep the trailing-window aggregates of every activity date current.

    A row dated ``t`` changes the windows of its customer's dates in ``[t, t + days]``;
    those are recomputed from the stored rows in ``[t - days, t + days]`` and stored again.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(silver_clickstream_table(batch), silver_path, batch_id)
        own = spark.read.parquet(f"{silver_path}/batch_id={batch_id}")
        span = own.groupBy(D.CUSTOMER).agg(F.min(D.DATE).alias("_t0"), F.max(D.DATE).alias("_t1"))
        lo, hi = own.agg(F.min(D.DATE), F.max(D.DATE)).first()
        # The batch's reach is a plain filter on dates, which the scan uses to skip row groups.
        activity = smallest_rows(spark, silver_path, D.KEY, D.ACTIVITY_COLUMNS, within=D.CUSTOMER).where(
            F.col(D.DATE).between(F.date_sub(F.lit(lo).cast("date"), days), F.date_add(F.lit(hi).cast("date"), days)))
        context = activity.join(span, D.CUSTOMER).where(
            F.col(D.DATE).between(F.date_sub("_t0", days), F.date_add("_t1", days)))
        rolled = rolling_aggregates(context.drop("_t0", "_t1"), days=days).join(span, D.CUSTOMER).where(
            F.col(D.DATE).between(F.col("_t0"), F.date_add("_t1", days))).drop("_t0", "_t1")
        write_batch(rolled, rolling_path, batch_id)

    return _start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def streamed_rolling(spark: SparkSession, rolling_path: str) -> DataFrame:
    """The trailing-window aggregates streamed so far, one row per activity date."""
    return newest_rows(spark, rolling_path, D.KEY, within=D.CUSTOMER)


def quality_rule_rows(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """One ``(rule, table_name, bad)`` row per raw row and rule of the two profile streams."""
    parts = []
    for df, rules in ((scrubbed_attributes(attributes), [age_rule()]),
                      (scrubbed_financials(financials), [loan_count_rule(), income_rule()])):
        for r in rules:
            parts.append(df.select(F.lit(r.name).alias("rule"), F.lit(r.table).alias("table_name"),
                                   r.bad.cast("int").alias("bad")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_count_stream(attributes: DataFrame, financials: DataFrame, report_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running bad-row counts, rates and severities; the report is replaced every batch."""
    counts = quality_rule_rows(attributes, financials).groupBy("rule", "table_name").agg(
        F.sum("bad").cast("bigint").alias("bad_rows"), F.count(F.lit(1)).cast("bigint").alias("total_rows"))

    rules = [(r.name, r.table) for r in (age_rule(), loan_count_rule(), income_rule())]

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A table without rows yet has its rules in the report too. They are added as zeros and not by a join,
        # which leaves tasks of the batch unread where no rule meets them; their state would then not be stored.
        every = batch.sparkSession.createDataFrame(rules, "rule string, table_name string").select(
            "*", F.lit(0).cast("bigint").alias("bad_rows"), F.lit(0).cast("bigint").alias("total_rows"))
        counted = every.unionByName(batch).groupBy("rule", "table_name").agg(
            F.sum("bad_rows").alias("bad_rows"), F.sum("total_rows").alias("total_rows"))
        report = with_rates(counted).select("rule", "table_name", "bad_rows", "total_rows", "bad_rate", "severity")
        report.write.mode("overwrite").parquet(report_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)
