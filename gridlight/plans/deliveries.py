"""Keep the collection of ratio documents up to date with further deliveries of overlay shapefiles.

The collection is a folder of deliveries.  Each holds the names of its shapefiles
and the documents these yield.  The newest delivery that names a file has that
file's documents, so an update writes only what was delivered and rewrites
nothing.  A delivery counts once it is complete; until then, readers see the
collection as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.plans import common
from gridlight.plans.etl import documents
from gridlight.session import bounded_broadcast
from gridlight.sinks.documents import commit_version, committed_versions, new_version_path
from gridlight.sources import features
from gridlight.sources.files import file_name, is_direct_child
from gridlight.sources.shapefiles import tile_of
from gridlight.tables import DEFAULT_LAYOUT, InputLayout, InputTables


def file_documents(tables: InputTables) -> DataFrame:
    """The ratio documents, each with the name of the shapefile it comes from as ``overlay_file``."""
    records = common.overlay_records(tables).withColumn("overlay_file", file_name(F.col("src_file")))
    return documents(
        tables.spark,
        features.fragments(records, keep=("overlay_file",)),
        common.pop_cells(tables),
        common.light_cells(tables),
        key_source=common.fragment_keys(tables),
    )


def add_delivery(tables: InputTables, collection: str) -> None:
    """Replace the documents of the delivered shapefiles, also of those that yield none.

    The delivery is the overlay folder of ``tables``; its listing says which files came.
    """
    common.check_input_folders(tables)
    path = F.col("path")
    came = tables.folder_files().where(is_direct_child(path, tables.layout.overlay) & path.endswith(".shp"))
    delivery = new_version_path(collection)
    for name, rows in (("documents", file_documents(tables)), ("files", came.select(file_name(path).alias("overlay_file")))):
        rows.withColumn("delivery", F.lit(delivery.rsplit("/", 1)[-1])).write.parquet(f"{delivery}/{name}")
    commit_version(tables.spark, delivery)


def read_collection(spark: SparkSession, collection: str) -> DataFrame:
    """The current documents, with the tile number in their shapefile's name as ``overlay_tile``."""
    deliveries = committed_versions(spark, collection)
    if not deliveries:
        raise FileNotFoundError(f"no complete delivery at {collection}")
    docs, files = (spark.read.parquet(*[f"{d}/{name}" for d in deliveries]) for name in ("documents", "files"))
    newest = files.groupBy("overlay_file").agg(F.max("delivery").alias("delivery"))
    current = docs.join(bounded_broadcast(newest), ["overlay_file", "delivery"], "left_semi")
    return current.select(tile_of(F.col("overlay_file")).alias("overlay_tile"), *current.drop("overlay_file", "delivery").columns)


def overlay_delivery_update(
    spark: SparkSession, tables_dir: str, collection: str | None = None, delivered: str = "/data/overlay_raw"
) -> DataFrame:
    """Apply the raw shapefiles of the folder ``delivered`` to the collection and return it read back.

    A collection that holds nothing yet starts with the documents of the stored
    overlay records.  Shapefiles that cannot be decoded are an error that names
    them and leave the collection as it was.
    """
    collection = common.output_location(spark, "overlay_deliveries", collection)
    stored = common.open_tables(spark, tables_dir)
    if not committed_versions(spark, collection):
        add_delivery(stored, collection)
    layout = InputLayout(delivered, DEFAULT_LAYOUT.light, DEFAULT_LAYOUT.pop)
    add_delivery(common.raw_tables(spark, stored.overlay_files(), stored.light_lines(), stored.pop_lines(), layout), collection)
    return read_collection(spark, collection)
