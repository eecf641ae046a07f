"""The live site from landed feed files: one published arrivals board per hub, from which all pages are served."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyboard.config import new_work_dir
from skyboard.plans.live import ARRIVALS_BOARD_COLUMNS, arrival_board_columns, number_board, published_on
from skyboard.sinks import schema_of, write_board_json, write_partitioned_parquet
from skyboard.sources.feed_files import integer_text, landed_files, with_reason
from skyboard.sources.schemas import FEED_ARRIVALS
from skyboard.stored import read_or_empty

#: Feeds write these numbers as text at times.
NUMBERS = ("incustoms", "international")
LISTED = T.StructType([
    T.StructField(f.name, T.StringType() if f.name in NUMBERS else f.dataType)
    for f in FEED_ARRIVALS.fields if f.name not in ("snapshot_id", "seq")
])
SITE_COLUMNS = ["file_name", "landed_at", *ARRIVALS_BOARD_COLUMNS]


def arrivals_of_files(files: DataFrame) -> DataFrame:
    """One row per element of each file's ``arrivals``; ``seq`` is its place there."""
    listed = F.from_json("body", T.StructType([T.StructField("arrivals", T.ArrayType(LISTED))]))["arrivals"]
    rows = files.select("file_name", "hub", "landed_at", F.posexplode(listed).alias("seq", "f"))
    fields = [integer_text(F.col(f"f.{c}")).alias(c) if c in NUMBERS else f"f.{c}" for c in LISTED.fieldNames()]
    return rows.select("file_name", "hub", "landed_at", F.col("seq").cast("bigint").alias("seq"), *fields)


def file_boards(arrivals: DataFrame) -> DataFrame:
    """The arrivals board of each hub's latest file that lists a flight of its own day, timed at its landing."""
    day = F.to_date("landed_at")
    today = published_on(arrivals, day)
    newest = today.groupBy("hub").agg(F.max(F.struct("landed_at", "file_name")).alias("last"))
    chosen = newest.select(F.col("last.file_name").alias("file_name"))  # one row per hub
    rows = today.join(chosen, "file_name", "left_semi").withColumn("snapshot_id", F.lit(None).cast("bigint"))
    board = arrival_board_columns(rows, F.col("landed_at"), keep=("file_name", "landed_at")).withColumn("service_date", day)
    return number_board(board, ["file_name"], ("seq",)).select(*SITE_COLUMNS)


def archive_listings(files: DataFrame, out_dir: str) -> None:
    """The raw arrivals and departures of each file as one line of JSON, apart and by day of landing."""
    for part in ("arrivals", "departures"):
        listing = F.get_json_object("body", f"$.{part}").alias("value")
        lines = files.select(F.to_date("landed_at").alias("day"), listing).filter("value is not null")
        lines.write.mode("overwrite").partitionBy("day").text(f"{out_dir}/{part}")


def page_rows(board: DataFrame) -> DataFrame:
    """The arrivals page and both customs-hall pages of published boards: one row per page and flight shown."""
    pages = F.array_compact(F.array(
        F.lit("arrivals"), F.when(F.col("iab"), F.lit("iab")), F.when(F.col("fis"), F.lit("fis"))
    ))

    def text(c: str | Column) -> Column:
        return F.coalesce(c, F.lit(""))

    whole = F.col("page") == "arrivals"
    status = F.when(whole, F.col("status")).otherwise(F.regexp_replace("status", "^Customs ", ""))
    return board.withColumn("page", F.explode(pages)).select(
        "hub", "page", "index", "file_name", text("ArrivalTime").alias("time"),
        F.concat(text("IATA"), text("flightnumber")).alias("flight"), text("city").alias("city"),
        text(status).alias("status"), F.when(whole, text("gate")).alias("gate"),
        F.when(F.col("page") != "fis", text("baggage_claim")).alias("bag"),
    )


def publish_site(spark: SparkSession, landed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the boards of landed feed files and return the pages served from them.

    Files that don't parse are written apart. A hub's published board is only
    replaced by that of a later file, so files may be read in any order and
    in any number of runs.
    """
    root = out_dir or new_work_dir(spark, "site")
    files = with_reason(landed_files(spark, landed_dir)).persist()
    try:
        write_partitioned_parquet(files.filter("reason is not null").drop("body"), f"{root}/quarantine", [])
        good = files.filter("reason is null")
        archive_listings(good, f"{root}/archive")
        boards = file_boards(arrivals_of_files(good))
        schema, path = schema_of(boards, SITE_COLUMNS), f"{root}/boards"
        out = read_or_empty(spark, path, schema, "json").groupBy("hub").agg(F.max(F.struct("landed_at", "file_name")).alias("last"))
        known = F.broadcast(spark.createDataFrame(out.collect(), out.schema))  # one row per hub
        later = F.col("last").isNull() | (F.struct("landed_at", "file_name") >= F.col("last"))
        fresh = boards.join(known, "hub", "left").filter(later).drop("last")
        write_board_json(fresh.repartition("hub").sortWithinPartitions("hub", "index"), path, ["hub"])
    finally:
        files.unpersist()
    return page_rows(read_or_empty(spark, path, schema, "json"))
