"""Spreadsheets: every sheet of every workbook → one typed Parquet table per sheet.

Sheets are read as text cells (see :mod:`strata.sources.workbooks`), written
as headered CSV per sheet, read back with type inference from a recursive CSV
scan that skips files directly inside an excluded folder, pruned of filler
columns (``Column*``) and written as Parquet, one table per sheet name (sheets
of the same name in several workbooks go to one table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.columns import drop_columns
from strata.sinks.files import overwrite_table
from strata.sources.files import read_csv_tree
from strata.sources.workbooks import CELL_SCHEMA, read_workbooks

FILLER_PREFIX = "Column"


def sheets_to_csv(spark: SparkSession, cells: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write each ``(file, sheet)`` as headered CSV under ``folder/<sheet>/<file>/``.

    The parsed cells are stored once, partitioned by sheet and file, so each
    sheet's pass reads only its own partition (workbooks are parsed once). The
    sheet list is metadata; the rows of each sheet are written by the executors.
    """
    staged = f"{folder}/_cells"
    cells.withColumn("_file", F.regexp_replace("file", r"[^A-Za-z0-9_.-]", "_")) \
        .write.mode("overwrite").partitionBy("sheet", "_file").parquet(staged)
    # Sheet names stay text: 01 and 1 are two sheets.
    stored = spark.read.schema(T.StructType(
        [*CELL_SCHEMA, T.StructField("_file", T.StringType())])).parquet(staged)
    sheets = [(r.sheet, r._file) for r in stored.select("sheet", "_file").distinct().collect()]
    for sheet, file in sheets:
        rows = stored.where((F.col("sheet") == sheet) & (F.col("_file") == file))
        first_row = rows.agg(F.min("row")).first()[0]
        header = rows.where(F.col("row") == first_row).select("cells").first()
        names = [h if h is not None else f"{FILLER_PREFIX}{i + 1}"
                 for i, h in enumerate(header.cells)] if header else []
        body = rows.where(F.col("row") > first_row)
        table = body.select(*[F.col("cells")[i].alias(n) for i, n in enumerate(names)])
        (table.write.mode("overwrite").option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{folder}/{sheet}/{file}"))
    return sheets


def sheets_to_parquet(spark: SparkSession, csv_root: str, dst: str,
                      skip_dir: str | None = None) -> DataFrame:
    """One typed Parquet table per sheet folder of ``csv_root``, filler columns dropped.

    Returns ``(sheet, path, columns, rows)`` per table written.
    """
    listing = read_csv_tree(spark, csv_root, skip_dir, infer=False) \
        .select(F.regexp_extract("source_file", r"/([^/]+)/[^/]+/[^/]+\.csv$", 1).alias("sheet")) \
        .where(F.col("sheet") != "").distinct().collect()
    written = []
    for (sheet,) in listing:
        typed = spark.read.option("header", True).option("inferSchema", True) \
            .option("recursiveFileLookup", True).option("multiLine", True).option("escape", '"') \
            .csv(f"{csv_root}/{sheet}")
        typed = drop_columns(typed, prefixes=[FILLER_PREFIX])
        target = f"{dst}/{sheet}"
        overwrite_table(typed, target, sources=[csv_root])
        stored = spark.read.parquet(target)
        written.append((sheet, target, ",".join(f"{n}:{t}" for n, t in stored.dtypes),
                        stored.count()))
    return spark.createDataFrame(written, "sheet string, path string, columns string, rows long")


def workbooks_to_parquet(spark: SparkSession, workbooks: str, folder: str) -> DataFrame:
    """Convert every sheet of every workbook below ``workbooks`` into its own Parquet table."""
    cells = read_workbooks(spark, workbooks)
    sheets_to_csv(spark, cells, f"{folder}/csv")
    return sheets_to_parquet(spark, f"{folder}/csv", f"{folder}/parquet")
