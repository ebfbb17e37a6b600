"""Each loan's repayment totals, kept current from ledger entries as they arrive.

Entries may come in any order and come again at any later time. The stream's
state holds the set of entries of each loan that bear on its totals, so a repeated
one changes nothing, whenever it comes. A loan has a few hundred at most; for
very many loans let the session keep state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).

Every batch writes the loans it changed to a folder named by the batch. A batch
retried after a failure replaces its own folder, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.plans import workspace

ENTRY_TYPE = "loan_id long, entry_no long, booked_on date, kind string, amount_cents long"
TOTALS_TYPE = "loan_id long, paid_cents long, recovered_cents long, last_payment_on date, last_payment_cents long"


def loan_totals(entries: DataFrame) -> DataFrame:
    """Per loan with a payment: paid_cents (less reversals), recovered_cents, and its last payment's day and sum.

    Works on tables and on streams of ledger entries. Of payments on one day the
    one with the greatest entry_no is the last.
    """
    entry = F.struct("booked_on", "entry_no", "amount_cents", "kind")
    loans = (entries.where(F.col("kind").isin("payment", "reversal", "recovery"))
             .groupBy("loan_id").agg(F.collect_set(entry).alias("entries")))
    of_kind = lambda kind: F.filter("entries", lambda e: e["kind"] == kind)
    total = lambda kind: F.aggregate(of_kind(kind), F.lit(0).cast("long"), lambda sum_, e: sum_ + e["amount_cents"])
    last = F.array_max(of_kind("payment"))
    return loans.where(last.isNotNull()).select(
        "loan_id", (total("payment") - total("reversal")).alias("paid_cents"), total("recovery").alias("recovered_cents"),
        last["booked_on"].alias("last_payment_on"), last["amount_cents"].alias("last_payment_cents"))


def start_totals(entries: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Start to keep the totals below ``folder`` current from a stream of ledger entries.

    Started again with the same folder, it goes on where it stopped. With
    ``available_now`` it takes what is there and stops; otherwise it runs on.
    """
    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch}")

    writer = (loan_totals(entries).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{folder}/progress").queryName("payment_totals"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals table: one row per loan, from the last batch that changed it."""
    try:
        changes = spark.read.schema(f"{TOTALS_TYPE}, batch long").parquet(f"{folder}/changes")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TOTALS_TYPE)  # no batch yet
    columns = [c for c in changes.columns if c not in ("loan_id", "batch")]
    return (changes.groupBy("loan_id").agg(F.max_by(F.struct(*columns), "batch").alias("totals"))
            .select("loan_id", "totals.*"))


def ledger_stream(spark: SparkSession, location: str, files_per_batch: int = 100) -> DataFrame:
    """The ledger's parquet files at ``location`` as a stream."""
    return (spark.readStream.schema(ENTRY_TYPE).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d").parquet(location))


def update_totals(spark: SparkSession, location: str, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Take in the ledger files that came to ``location`` since the last run over ``folder``; the current totals."""
    start_totals(ledger_stream(spark, location, files_per_batch), folder).awaitTermination()
    return current_totals(spark, folder)


def payment_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A stream reads folders or patterns; this pattern also fits a table that is one file.
    return update_totals(spark, f"{tables_dir.rstrip('/')}/loan_ledger.{{parquet}}",
                         workspace.fresh_folder(spark, "payment-totals"))
