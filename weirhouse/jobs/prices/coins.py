"""Build a history of the top coins by market cap from snapshot files, each containing one JSON array."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from weirhouse.operators.json_decoding import decode_array
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.sources.files import WholeFiles
from weirhouse.sources.formats import CSV
from weirhouse.warehouse.edits import find_new_rows
from weirhouse.warehouse.stored import StoredTable

COIN_SCHEMA = """
    id string, symbol string, name string, current_price double, market_cap double, total_volume double,
    last_updated timestamp_ntz
"""
REQUIRED_FIELDS = ("id", "symbol", "name")


def get_coin_history_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the coin history table under ``folder``."""
    return StoredTable(spark, f"{folder}/history")


@temporary_steps()
def load_snapshots(files: WholeFiles, folder: str, top: int = 10) -> int:
    """Append the top coins from each new snapshot to the history table, and return the number of rows added.

    Each load also writes its rows to ``transformed/`` and its invalid entries to ``rejected/``, as CSV.
    A load first records its file paths in the ``loaded_files`` table, without reading their contents, so that each file
    is processed once and an interrupted load is completed before the next one starts.
    """
    history = get_coin_history_table(files.sparkSession, folder)
    loaded_files = StoredTable(files.sparkSession, f"{folder}/loaded_files")

    def run_load(load_id: int) -> int:
        batch_files = files.join(
            loaded_files.read().filter(col("load") == load_id), "file_path", "left_semi"
        )
        snapshots = materialise(
            decode_array(batch_files, "file_text", COIN_SCHEMA, "coins").drop(
                "file_text"
            ),
            "coins",
        )
        CSV.write(get_rejected_entries(snapshots), f"{folder}/rejected/load={load_id}")
        return history.append(
            CSV.store(
                get_top_coins(snapshots, top), f"{folder}/transformed/load={load_id}"
            ),
            load_id,
        )

    last_load_id = loaded_files.last_batch or 0
    rows_added = (
        run_load(last_load_id)
        if last_load_id and not history.has_batch(last_load_id)
        else 0
    )
    new_paths = find_new_rows(loaded_files, files.select("file_path"), ["file_path"])
    if last_load_id and new_paths.isEmpty():
        return rows_added
    loaded_files.append(
        new_paths.withColumn("load", lit(last_load_id + 1)), last_load_id + 1
    )
    return rows_added + run_load(last_load_id + 1)


def get_top_coins(snapshots: DataFrame, top: int) -> DataFrame:
    """Return each snapshot's ``top`` valid entries by market cap. A snapshot is one row, so no shuffle is needed."""

    def with_sort_key(coin: Column, position: Column) -> Column:
        market_cap = coin["market_cap"]
        return struct(
            market_cap.isNull().alias("unvalued"),
            (-market_cap).alias("deficit"),
            position.alias("at"),
            coin.alias("coin"),
        )

    ranked = sort_array(
        transform(F.filter("coins", _has_required_fields), with_sort_key)
    )
    return snapshots.select(
        "*", posexplode(F.slice(ranked, 1, top)).alias("place", "entry")
    ).select(
        "file_path",
        (col("place") + 1).alias("rank_no"),
        "entry.coin.*",
        col("landed_at").alias("loaded_at"),
    )


def get_rejected_entries(snapshots: DataFrame) -> DataFrame:
    """Return the entries that are missing a required field, with their file path and array position."""
    entries = snapshots.select(
        "file_path", posexplode("coins").alias("position", "coin")
    )
    return entries.filter(~_has_required_fields(col("coin"))).select(
        "file_path", "position", "coin.*"
    )


def _has_required_fields(coin: Column) -> Column:
    return concat(*(coin[name] for name in REQUIRED_FIELDS)).isNotNull()
