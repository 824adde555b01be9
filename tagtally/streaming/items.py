"""Keep the item table current while listing rows arrive as a stream.

Workbooks are dealt over a fixed number of folders by a hash of their names, so the number of files does not
grow with the number of workbooks. The table has two parts. The cells of each micro-batch are cleaned and landed
once, under its batch id (``batch_id=.../folder=...``; a replayed batch overwrites its own rows, so a restart
neither loses nor repeats any). The item ids change whenever earlier rows of a workbook arrive late: they are stored
apart, and each batch replaces those of the folders it touched, reading only the positions landed there. So a
late row costs new ids, not a new copy of all texts of its folder. Ids depend only on a workbook's own rows, so
rows of one workbook may arrive in any number of batches and in any order. Sheet ids depend on the whole catalog and
are attached when the table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tagtally.functions.joins import maybe_broadcast
from tagtally.functions.numbering import DENSE, LO, group_order_stats, number_within_groups
from tagtally.functions.steps import written
from tagtally.operators.items import ITEM_COLUMNS, clean_cells
from tagtally.sources.listings import LISTING_SCHEMA

LISTING_COLUMNS = LISTING_SCHEMA.fieldNames()
FOLDER = "folder"
_LANDED_SCHEMA = StructType([*LISTING_SCHEMA.fields, StructField("batch_id", LongType()), StructField(FOLDER, IntegerType())])
#: Where the ids of a workbook's items start. One whose positions have no gaps or repeats needs a single row, as
#: its ids follow from the first; any other has a row for each position.
_IDS_SCHEMA = f"sheet_name string, row_index int, item_id int, whole boolean, {FOLDER} int"

#: Folders that the workbooks of a table are dealt over.
FOLDERS = 128


def listing_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Listing rows arriving as Parquet files in ``source_dir``, read by the declared schema.

    A batch takes at most ``files_per_batch`` files, so a backlog is worked off in steps.
    """
    return (spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def replace_folders(rows: DataFrame, path: str) -> None:
    """Write ``rows`` in place of those in the same folders under ``path``; other folders stay as they are.

    A folder's rows are brought together first, so it gets few files, however many tasks had some.
    """
    (rows.hint("rebalance", FOLDER).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(FOLDER).parquet(path))


class ItemStream:
    """The item table under ``out_dir``, maintained from a stream of listing rows.

    ``folders`` must stay the same for the life of the table.
    """

    def __init__(self, spark: SparkSession, out_dir: str, folders: int = FOLDERS):
        self.spark = spark
        self.folders = folders
        self.root = out_dir.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.stored = f"{self.root}/items"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch, then renew the item ids in the folders it touched."""
        landed = f"{self.landing}/batch_id={batch_id}"
        rows = clean_cells(batch.select(*LISTING_COLUMNS)).withColumn(FOLDER, self.folder_of("sheet_name"))
        rows.hint("rebalance", FOLDER).write.mode("overwrite").partitionBy(FOLDER).parquet(landed)
        touched = self.spark.read.schema(_LANDED_SCHEMA).parquet(landed).select(FOLDER).distinct()
        self.rebuild([r[FOLDER] for r in touched.collect()])

    def folder_of(self, name: str) -> Column:
        """The folder that a workbook's rows lie in."""
        return F.pmod(F.xxhash64(name), F.lit(self.folders)).cast("int")

    def landed(self, folders: list[int] | None = None) -> DataFrame:
        """All rows landed so far, or those in some ``folders``."""
        rows = self.spark.read.schema(_LANDED_SCHEMA).parquet(self.landing).drop("batch_id")
        return rows if folders is None else rows.where(F.col(FOLDER).isin(folders))

    def rebuild(self, touched: list[int]) -> None:
        """Replace the item ids in the ``touched`` folders by those of all positions landed there."""
        keys = self.landed(touched).select("sheet_name", "row_index")
        stats = written(group_order_stats(keys, "sheet_name", "row_index"), "positions")
        ids = stats.where(DENSE).select("sheet_name", F.col(LO).alias("row_index"), F.lit(1).alias("item_id"),
                                        F.lit(True).alias("whole"))
        others = stats.where(~F.col(DENSE))
        if not others.isEmpty():
            numbered = number_within_groups(keys.join(maybe_broadcast(others), "sheet_name"), "sheet_name", "row_index",
                                            "item_id", any_sparse=True)
            ids = ids.unionByName(numbered.withColumn("whole", F.lit(False)))
        replace_folders(ids.withColumn(FOLDER, self.folder_of("sheet_name")), self.stored)

    def items(self, folders: list[int] | None = None) -> DataFrame:
        """The stored items, of some ``folders`` or all: listing cells, ``item_id`` and folder, without sheet ids."""
        kept = self.landed(folders).where(F.col("category").isNotNull())
        ids = self.spark.read.schema(_IDS_SCHEMA).parquet(self.stored)
        if folders is not None:
            ids = ids.where(F.col(FOLDER).isin(folders))
        first = ids.where("whole").select("sheet_name", F.col("row_index").alias(LO))
        items = (kept.join(maybe_broadcast(first), "sheet_name")
                 .withColumn("item_id", F.col("row_index") - F.col(LO) + 1).drop(LO))
        single = ids.where(~F.col("whole")).select("sheet_name", "row_index", "item_id")
        if single.isEmpty():
            return items
        key = ["sheet_name", "row_index"]
        return items.unionByName(kept.join(single, key).dropDuplicates(key))

    def start(self, stream: DataFrame, checkpoint_dir: str, available_now: bool = False,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the query; progress is checkpointed in ``checkpoint_dir``."""
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint_dir))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def current_items(self, catalog: DataFrame) -> DataFrame:
        """The item table now: stored items of catalog workbooks with their sheet ids."""
        return self.items().join(maybe_broadcast(catalog), "sheet_name").select(*ITEM_COLUMNS)
