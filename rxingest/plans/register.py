"""The pharmacy register over time, and where each dispense took place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxingest.functions.timeutil import utc_instant
from rxingest.operators.dedup import keep_latest
from rxingest.operators.upsert import read_table, upsert
from rxingest.plans import feeds
from rxingest.plans import messages as M
from rxingest.sources import storage

STATE = ("name", "street", "postcode", "city")


def _periods(entries: DataFrame) -> DataFrame:
    """Entries (and starts of known periods) to periods: equal neighbours merge, each ends where the next begins."""
    one_per_time = keep_latest(entries.drop("valid_to"), ["nihii", "valid_from"], ["line"])
    in_time = Window.partitionBy("nihii").orderBy("valid_from")
    state = F.struct(*STATE)
    before = F.lag(state).over(in_time)
    starts = one_per_time.withColumn("_repeats", F.coalesce(before == state, F.lit(False))).where(~F.col("_repeats"))
    return starts.drop("_repeats").withColumn("valid_to", F.lead("valid_from").over(in_time))


def load_register_history(lines: DataFrame, table_dir: str) -> DataFrame:
    """Merge side-feed lines into the lasting history of pharmacy entries.

    Files are loaded in the order in which they landed: new entries close open periods and
    add new ones.  Only key buckets with a pharmacy of the new lines are rewritten, and
    loading the same lines again leaves the periods as they are.  Returns the whole history.
    """
    landed = utc_instant(F.col("_landed.file_time"), lines.schema["file_time"].dataType)
    entries = feeds.register_entries(lines).where(F.col("nihii").isNotNull()).select(
        "nihii", landed.alias("valid_from"), *STATE, F.col("_landed.line").alias("line"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    upsert(table_dir, entries, ["nihii"], lambda rows: _periods(rows).select(*entries.columns))
    return read_table(lines.sparkSession, table_dir)


def pharmacy_register_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each pharmacy's register entry, with the period in which it held."""
    history = load_register_history(
        feeds.side_feed_lines(spark, tables_dir), storage.new_run_dir(spark, "register")
    )
    return history.select("nihii", "valid_from", "valid_to", *STATE)


def dispense_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dispense with the name and address its pharmacy had at the time of the session.

    Periods of one pharmacy never overlap, so a dispense meets at most one and none is repeated.
    """
    d = M.dispenses(spark, tables_dir, "nihiiPharmacyNumber", "sessionDateTime")
    return at_their_pharmacy(d, pharmacy_register_history(spark, tables_dir)).select(
        "messageID", "sessionID", "dispensationGUID", "nihiiPharmacyNumber", "sessionDateTime", "register_name", "postcode", "city"
    )


def at_their_pharmacy(dispenses: DataFrame, periods: DataFrame) -> DataFrame:
    """``dispenses`` with the register's name, postcode and city of their pharmacy at the time."""
    then = [
        F.col("nihiiPharmacyNumber") == F.col("nihii"),
        F.col("sessionDateTime") >= F.col("valid_from"),
        F.col("valid_to").isNull() | (F.col("sessionDateTime") < F.col("valid_to")),
    ]
    places = periods.select("nihii", "valid_from", "valid_to", F.col("name").alias("register_name"), "postcode", "city")
    return dispenses.join(places, then, "left").drop("nihii", "valid_from", "valid_to")
