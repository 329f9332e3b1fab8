"""File listings of the input folders, and tile ids taken from file names.

A listing is a DataFrame with at least a ``path`` column (full path).  It can
come from the stored ``folder_files`` table or from a live folder through
``list_folder``, which uses Spark's ``binaryFile`` source without reading any
file content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.session import require_rows

# Digits immediately before '.csv' at the end of the file name.
TILE_ID_PATTERN = r"(\d+)\.csv$"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path, size, modified`` of every file under ``folder``, at any depth.

    Content is never selected, so Spark lists and stats the files only.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.regexp_replace(F.col("path"), "^file:", "").alias("path"),
            F.col("length").alias("size"),
            F.col("modificationTime").alias("modified"),
        )
    )


def full_path(spark: SparkSession, folder: str) -> str:
    """``folder`` as the paths of the files in it begin: with its file system, unless that is the local one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.makeQualified(path).toString().removeprefix("file:")


def _prefix(folder: str) -> str:
    folder = folder.rstrip("/")
    return folder[len("file:"):] if folder.startswith("file:") else folder


def is_direct_child(path: Column, folder: str) -> Column:
    """True for a path directly inside ``folder`` (not in a subfolder)."""
    prefix = _prefix(folder) + "/"
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & (F.length(rest) > 0) & ~rest.contains("/")


def is_under(path: Column, folder: str) -> Column:
    return path.startswith(_prefix(folder) + "/")


def is_input_csv(path: Column, folder: str) -> Column:
    """Direct child of ``folder`` whose name ends in '.csv', case-sensitive."""
    return is_direct_child(path, folder) & path.endswith(".csv")


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def tile_id(path: Column, strict: bool = True) -> Column:
    """Tile id: the digits just before '.csv' in the file name, as a long.

    Leading zeros vanish ('..._00712.csv' gives 712).  With ``strict`` a name
    without such digits raises an error naming the path; otherwise it gives
    NULL.
    """
    digits = F.regexp_extract(file_name(path), TILE_ID_PATTERN, 1)
    if not strict:
        return F.when(digits != "", digits.cast("long"))
    return F.when(digits != "", digits.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("no tile id in CSV file name: "), path))
    ).cast("long")


def tile_digits(path: Column) -> Column:
    """The tile id as written in the file name (leading zeros kept), '' if none."""
    return F.regexp_extract(file_name(path), TILE_ID_PATTERN, 1)


def tile_manifest(listing: DataFrame, folder: str, pattern: str = r".+\.csv$") -> DataFrame:
    """Files of ``folder`` (direct children only) whose whole path matches ``pattern``.

    Matching is case-sensitive and anchored at both ends.  An empty result
    raises an error naming the folder, because a job run on no input would
    silently replace its output with nothing.
    """
    anchored = f"^(?:{pattern})$"
    files = listing.where(is_direct_child(F.col("path"), folder) & F.col("path").rlike(anchored))
    files = files.select("path")
    require_rows(files, f"no input file in folder {folder} matches {pattern}")
    return files


def tile_ids(listing: DataFrame, folders: list[str]) -> DataFrame:
    """``path, part`` for every input CSV file of the given folders."""
    cond = None
    for folder in folders:
        c = is_input_csv(F.col("path"), folder)
        cond = c if cond is None else cond | c
    return listing.where(cond).select("path", tile_id(F.col("path")).alias("part"))


# Extensions each input folder reads; everything else in it is stray.
SHAPEFILE_PARTS = (".shp", ".shx", ".dbf", ".prj", ".cpg")


def stray_files(listing: DataFrame, overlay: str, light: str, pop: str) -> DataFrame:
    """Files under the input folders that no job reads, with the folder they lie in."""
    path = F.col("path")
    folder = (
        F.when(is_under(path, overlay), F.lit(_prefix(overlay)))
        .when(is_under(path, light), F.lit(_prefix(light)))
        .when(is_under(path, pop), F.lit(_prefix(pop)))
    )
    overlay_read = is_direct_child(path, overlay)
    ext_ok = None
    for ext in SHAPEFILE_PARTS:
        c = path.endswith(ext)
        ext_ok = c if ext_ok is None else ext_ok | c
    read = (
        (overlay_read & ext_ok)
        | is_input_csv(path, light)
        | is_input_csv(path, pop)
    )
    return listing.select("path", folder.alias("folder")).where(
        F.col("folder").isNotNull() & ~read
    )
