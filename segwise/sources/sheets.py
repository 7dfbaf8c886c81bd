"""Sheets exported to files: one or more CSV or Parquet files per sheet, each under its own header row.

Files are read as text and grouped by their header row, so each group is one
scan whatever the number of sheets, and no file's cells land under another
file's headers. Blank cells become "" (a blank is not a missing column).
Headers are mapped onto the library's column names and the groups are then
combined by name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwise.config import HEADER_COLUMNS
from segwise.functions.cleaning import clean_source_label
from segwise.session import matching_paths, run_folder, write_table

#: Columns that tell where a row comes from; a sheet's own columns can't take their names.
LINEAGE = ("sheet", "row_num", "source", "source_row", "_file", "_place")


class RepeatedHeaderError(ValueError):
    """A sheet's header row names a column twice."""


class NoSourceLoadedError(RuntimeError):
    """None of the requested sheets could be read."""


def sheet_files(spark: SparkSession, path: str) -> list[str]:
    """The files of a sheet in name order; ``path`` is a file, a folder or a pattern with wildcards."""
    files = [f for p in matching_paths(spark, path) for f in matching_paths(spark, f"{p}/*") or [p]]
    return sorted(f for f in files if not f.rsplit("/", 1)[1].startswith(("_", ".")))


def _csv(spark: SparkSession, header: bool):
    return spark.read.option("header", header).option("multiLine", True).option("escape", '"')


def header_row(spark: SparkSession, file: str, fmt: str = "csv") -> tuple[str, ...]:
    """The headers of one file, as written; none for an empty file."""
    if fmt != "csv":
        return tuple(spark.read.format(fmt).load(file).columns)
    first = _csv(spark, header=False).csv(file).limit(1).collect()
    return tuple(c or "" for c in first[0]) if first else ()


def _column_places(header: tuple[str, ...], names: Mapping[str, str]) -> dict[str, int]:
    """Column name -> place of its header. Of a repeated header the last place counts."""
    known = {names[h]: i for i, h in enumerate(header) if h in names}
    taken = {c.lower() for c in (*LINEAGE, *names.values())}
    other = {h: i for i, h in enumerate(header) if h and h.lower() not in taken and h not in names}
    spelled = {h.lower(): h for h in other}  # names that differ in case only are one column to Spark
    return known | {h: i for h, i in other.items() if spelled[h.lower()] == h}


def _read_group(spark: SparkSession, files: list[str], header: tuple[str, ...], fmt: str, places: dict[str, int], blank: set[str]) -> DataFrame:
    """Rows of files with one header row, and each row's file and place in it."""
    if fmt == "csv":
        # A CSV file is read by one task from top to bottom, so its rows get rising ids without a gap.
        rows = _csv(spark, header=True).schema(", ".join(f"c{i} string" for i in range(len(header)))).csv(files)
        cells, place = [F.col(f"c{i}") for i in range(len(header))], F.monotonically_increasing_id()
    else:
        rows = spark.read.format(fmt).load(files)
        cells, place = [F.col("`" + c.replace("`", "``") + "`").cast("string") for c in header], F.col("_metadata.row_index")
    return rows.select(
        *[F.coalesce(cells[i], F.lit("")).alias(name) for name, i in places.items()],
        *[F.lit("").alias(name) for name in sorted(blank)],
        F.col("_metadata.file_path").alias("_file"),
        place.alias("_place"),
    )


def read_sheets(spark: SparkSession, sheets: Mapping[str, str], fmt: str = "csv", names: Mapping[str, str] = HEADER_COLUMNS,
                allow_repeated: bool = True) -> tuple[DataFrame | None, DataFrame]:
    """Rows of all sheets that can be read, and a report with one row per sheet.

    ``sheets`` maps each label to the sheet's file, folder or file pattern. A
    sheet goes on over its files in name order; ``row_num`` counts its rows
    from 2 and ``sheet`` holds the label. A column is null in sheets without
    its header, and "" where only some of a sheet's files lack it. The report
    has (sheet, status, rows), with the status 'loaded', 'empty' (no cells at
    all) or 'unreadable'; a sheet with a repeated header is unreadable unless
    ``allow_repeated``. The rows are None when nothing was loaded.
    """
    files = {label: sheet_files(spark, path) for label, path in sheets.items()}

    def header(file: str) -> tuple[str, ...] | None:
        try:
            found = header_row(spark, file, fmt)
            return found if allow_repeated or len(set(found)) == len(found) else None
        except PySparkException:
            return None

    flat = [f for of_sheet in files.values() for f in of_sheet]
    with ThreadPoolExecutor(8) as pool:  # each takes one small job that reads the file's first row
        headers = dict(zip(flat, pool.map(header, flat)))

    status, groups, order = {}, defaultdict(list), []
    for label, of_sheet in files.items():
        filled = [f for f in of_sheet if headers[f] != ()]
        status[label] = "unreadable" if not of_sheet or None in [headers[f] for f in of_sheet] else "loaded" if filled else "empty"
        if status[label] == "loaded":
            columns = {name for f in filled for name in _column_places(headers[f], names)}
            for place, file in enumerate(filled):
                groups[headers[file], frozenset(columns)].append(file)
                order.append((file, label, place))

    rows, counts = None, spark.createDataFrame([], "sheet string, rows long")
    if order:
        for (found, columns), of_group in groups.items():
            places = _column_places(found, names)
            group = _read_group(spark, of_group, found, fmt, places, columns - places.keys())
            rows = group if rows is None else rows.unionByName(group, allowMissingColumns=True)
        rows, sizes = _number_rows(rows, spark.createDataFrame(order, "_file string, sheet string, _order int"))
        counts = sizes.groupBy("sheet").agg(F.sum("_rows").alias("rows"))
    report = spark.createDataFrame(list(status.items()), "sheet string, status string").join(counts, "sheet", "left")
    return rows, report.select("sheet", "status", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def _number_rows(rows: DataFrame, order: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their sheet and number, and the files with their sheets and sizes.

    The parsed rows are stored once; files are then counted from there, and
    each sheet's files, one small row each, are added up on their own.
    """
    rows = write_table(rows, run_folder(rows.sparkSession, "sheet_rows"))
    sizes = rows.groupBy("_file").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("sheet").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    files = order.join(sizes, "_file").withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    number = F.col("_before") + F.col("_place") - F.col("_first") + 2
    own = [F.col("`" + c.replace("`", "``") + "`") for c in rows.columns if c not in LINEAGE]
    return rows.join(files, "_file").select("sheet", number.cast("bigint").alias("row_num"), *own), files


def read_sheet(spark: SparkSession, path: str, fmt: str = "csv", headers: Mapping[str, str] = HEADER_COLUMNS) -> DataFrame:
    """One sheet as text columns named by ``headers``; blanks as "". Rejects a repeated header."""
    for file in sheet_files(spark, path):
        found = header_row(spark, file, fmt)
        repeated = sorted({h for h in found if found.count(h) > 1})
        if repeated:
            raise RepeatedHeaderError(f"{file} repeats headers: {', '.join(repeated)}")
    rows, _ = read_sheets(spark, {path: path}, fmt, headers)
    if rows is None:
        raise NoSourceLoadedError(f"no rows could be read from {path}")
    return rows


def _as_source(rows: DataFrame) -> DataFrame:
    """Rows with the clean label as ``source`` and their number as ``source_row``."""
    own = [F.col("`" + c.replace("`", "``") + "`") for c in rows.columns if c not in LINEAGE]
    return rows.select(*own, clean_source_label("sheet").alias("source"), F.col("row_num").alias("source_row"))


def scan_sources(spark: SparkSession, sources: Mapping[str, str], fmt: str = "csv") -> dict[str, DataFrame]:
    """Each named sheet read under its own headers, tagged with label and row number."""
    return {
        label: _as_source(read_sheet(spark, path, fmt).withColumn("sheet", F.lit(label))) for label, path in sources.items()
    }


def load_sources(spark: SparkSession, sources: Mapping[str, str], fmt: str = "csv") -> tuple[DataFrame, DataFrame]:
    """Read every sheet that can be read; report each one.

    Returns the by-name union of the loaded sheets and a report with one row
    per requested sheet: (source, status, rows). Sheets with a repeated header
    count as unreadable. Fails only when no sheet loads.
    """
    rows, report = read_sheets(spark, sources, fmt, allow_repeated=False)
    if rows is None:
        raise NoSourceLoadedError("no sheet could be loaded")
    return _as_source(rows), report.select(clean_source_label("sheet").alias("source"), "status", "rows")


def conform_columns(df: DataFrame, columns: Mapping[str, str] | list[str]) -> DataFrame:
    """Select ``columns`` in order: renamed from a mapping (source -> new), added as "" when missing."""
    pairs = list(columns.items()) if isinstance(columns, Mapping) else [(c, c) for c in columns]
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{src}`") if src in present else F.lit("")).alias(dst) for src, dst in pairs
    ])
