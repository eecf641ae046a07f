"""Search the boards of all past days, reading only boards that can match.

Beside the boards lies an index of letters: the three characters that start
at each place of any field, fewer at a field's end, with the boards that hold
them. A board can only match a term if it holds all of the term's letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyboard.config import new_work_dir
from skyboard.plans.history import end_of_day_frame, feed_with_snapshots
from skyboard.plans.live import ARRIVALS_BOARD_COLUMNS, BOARD_KEYS, arrivals_board_frame
from skyboard.plans.views import matches_any_column, searched_texts
from skyboard.sinks import computed_once, read_board_json, schema_of, write_board_json
from skyboard.sources import tables
from skyboard.stored import StoredTable

LETTERS = 3
INDEX = T.StructType().add("letters", "string").add("board", "string")
FOUND_COLUMNS = [*BOARD_KEYS, "index", "IATA", "flightnumber", "city", "status"]


def board_name() -> Column:
    """The name of a board's folder; there is one for each, so that a search can leave out any of them."""
    return F.concat_ws(" ", *BOARD_KEYS).alias("board")


def board_letters(boards: DataFrame) -> DataFrame:
    """One row for each board and each group of letters in any of its fields."""

    def groups(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.substr(text, k, F.lit(LETTERS)))

    texts = F.array_compact(searched_texts(boards))
    letters = F.explode(F.array_distinct(F.flatten(F.transform(texts, groups))))
    return boards.select(letters.alias("letters"), board_name()).distinct()


def board_schema(spark: SparkSession) -> T.StructType:
    now = F.current_timestamp()
    rows = tables.empty_feed(spark, "arrival")
    return schema_of(arrivals_board_frame(rows, now, F.to_date(now)), ARRIVALS_BOARD_COLUMNS).add("board", "string")


def store_boards(boards: DataFrame, archive_dir: str) -> None:
    """Add finished arrivals boards to the archive; a board that is stored already is replaced.

    The index is extended first, and what it says of a replaced board stays:
    it may then name a board too many, which the search reads in vain, but
    never one too few, wherever a job stops.
    """
    boards = computed_once(boards.select(*ARRIVALS_BOARD_COLUMNS), "finished-boards")
    # In order of letters, so that a search skips most of the index.
    StoredTable(boards.sparkSession, f"{archive_dir}/letters", INDEX).append(board_letters(boards).orderBy("letters"))
    rows = boards.select("*", board_name()).repartition("board").sortWithinPartitions("board", "index")
    write_board_json(rows, f"{archive_dir}/boards", ["board"])


def boards_that_may_match(spark: SparkSession, archive_dir: str, term: str) -> DataFrame:
    """Names of the boards that hold all letters of ``term``."""
    term = term.lower()
    needed = sorted({term[k : k + LETTERS] for k in range(len(term) - LETTERS + 1)})
    letters = F.col("letters")
    hits = StoredTable(spark, f"{archive_dir}/letters", INDEX).rows().filter(letters.isin(needed) if needed else letters.startswith(term))
    return hits.groupBy("board").agg(F.count_distinct("letters").alias("n")).filter(F.col("n") >= max(1, len(needed))).select("board")


def find_in_boards(spark: SparkSession, archive_dir: str, term: str) -> DataFrame:
    """Rows of archived boards with ``term`` in any field, in any case; files of other boards stay unread."""
    boards = read_board_json(spark, f"{archive_dir}/boards", board_schema(spark))
    possible = boards.join(boards_that_may_match(spark, archive_dir, term), "board", "left_semi")
    return possible.filter(matches_any_column(boards, term, ARRIVALS_BOARD_COLUMNS)).select(*ARRIVALS_BOARD_COLUMNS)


def search_past_boards(spark: SparkSession, tables_dir: str, term: str = "UA2", archive_dir: str | None = None) -> DataFrame:
    """Archive the final board of every hub and day, and return the rows that hold ``term``."""
    root = archive_dir or new_work_dir(spark, "past-boards")
    store_boards(end_of_day_frame(feed_with_snapshots(spark, tables_dir, "arrival")), root)
    return find_in_boards(spark, root, term).select(*FOUND_COLUMNS)
