"""The light-population job run incrementally as inputs land.

One stream takes decoded overlay records and the CSV tiles of both folders.
Each micro-batch stores the typed fragments and cells that arrived in tables of
their own, then writes the documents that these arrivals complete: a document
belongs to the batch in which the last of its three rows came.  So each is
written once, in whatever order fragments and statistics arrive.

What waits for a match lies in those tables on shared storage, not in the memory
of the stream, so statistics may be weeks late.  A batch repeated after a
stop replaces its own earlier attempt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridlight.functions.ratios import RATIO_SPECS
from gridlight.plans.etl import documents
from gridlight.sinks.batches import BatchTable
from gridlight.sources import features
from gridlight.sources.csv_tiles import LIGHT_COLUMNS, POP_COLUMNS
from gridlight.streaming.ingest import MAX_FILE_AGE, cells_from_files, triggered


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Streaming rows of the Parquet files landing in ``folder``."""
    return (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
        .parquet(folder)
    )


def typed_arrivals(records: DataFrame, pop_files: DataFrame, light_files: DataFrame) -> dict[str, DataFrame]:
    """Fragments, population cells and light cells (only the measures that the ratios use)."""
    measures = list(dict.fromkeys(light for _, light, _ in RATIO_SPECS))
    return {
        "fragments": features.fragments(records),
        "pop": cells_from_files(pop_files, POP_COLUMNS),
        "light": cells_from_files(light_files, LIGHT_COLUMNS).select("obs", *measures, "part"),
    }


def completed_documents(tables: dict[str, BatchTable], batch: int) -> DataFrame:
    """Documents of which at least one row arrived in ``batch`` and none later.

    They fall into three parts, by the first of fragment, population cell and
    light cell that is new.  Tables before it then hold older rows only.
    """
    new, old, held = (
        {name: table.read(first, last) for name, table in tables.items()}
        for first, last in ((batch, batch), (0, batch - 1), (0, batch))
    )
    names = list(tables)
    parts = []
    for k, name in enumerate(names):
        rows = [old[n] for n in names[:k]] + [new[name]] + [held[n] for n in names[k + 1:]]
        if k == 0 or not any(df.isEmpty() for df in rows):
            parts.append(documents(tables[name].spark, *rows))
    return reduce(DataFrame.unionByName, parts)


def start_documents_stream(
    records: DataFrame,
    pop_files: DataFrame,
    light_files: DataFrame,
    output: str,
    state: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start writing documents to ``output`` as inputs land.

    The inputs are streams of overlay records and of tile files (``src_file,
    text``).  ``state`` is the folder of the tables that hold what arrived.
    """
    arrivals = typed_arrivals(records, pop_files, light_files)
    schemas = {name: df.schema for name, df in arrivals.items()}
    tagged = [
        df.select(F.lit(name).alias("kind"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name))
        for name, df in arrivals.items()
    ]

    def take(arrived: DataFrame, batch: int) -> None:
        spark = arrived.sparkSession
        tables = {name: BatchTable(spark, f"{state}/{name}", schema) for name, schema in schemas.items()}
        for name, table in tables.items():
            table.write(arrived.where(F.col("kind") == name).select(f"{name}.*"), batch)
        docs = completed_documents(tables, batch)
        BatchTable(spark, output, docs.schema).write(docs, batch)

    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    return triggered(stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint), available_now).start()


def read_documents_output(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    return BatchTable(spark, output, schema).read()
