"""Read and write reports as JSON files."""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise import files
from reelwise.operators.frames import column
from reelwise.scratch import scratch_folder, scratch_scope

_INDEXES_PER_WRITE = 100_000
# A tab is a safe row terminator: it is whitespace between JSON values and is escaped within them.
_ROW_TERMINATOR = "\t"


def _write_rows(report: DataFrame, folder: str) -> list[str]:
    """Write rows as comma-prefixed JSON arrays and return the non-empty part files in order."""
    spark = report.sparkSession
    cells = F.array([column(name).cast("variant") for name in report.columns])
    json_rows = report.select(F.concat(F.lit(","), F.to_json(cells)))
    json_rows.write.text(folder, compression="none", lineSep=_ROW_TERMINATOR)
    names = [
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    ]
    names.sort(key=lambda name: (int(name.split("-")[1]), len(name), name))
    paths = [posixpath.join(folder, name) for name in names]
    return [path for path in paths if files.size_in_bytes(spark, path)]


def _write_split_json(report: DataFrame, path: str) -> None:
    spark = report.sparkSession
    with scratch_scope(spark):
        folder = posixpath.join(scratch_folder(spark, "report"), "rows")
        part_files = _write_rows(report, folder)
        indexes = range(spark.read.text(folder, lineSep=_ROW_TERMINATOR).count())
        with files.staged_file(spark, path) as file:
            file.write(f'{{"columns": {json.dumps(report.columns)}, "data": [')
            for i, part_file in enumerate(part_files):
                file.copy(part_file, skip=0 if i else len(","))
            file.write('], "index": [')
            for start in indexes[::_INDEXES_PER_WRITE]:
                index_chunk = ",".join(
                    map(str, indexes[start : start + _INDEXES_PER_WRITE])
                )
                file.write(f",{index_chunk}" if start else index_chunk)
            file.write("]}\n")


def write_report(report: DataFrame, path: str, layout: str = "split") -> None:
    """Write an ordered report with numeric and string columns.

    ``split`` writes a single JSON object with ``columns``, ``index`` and ``data``, matching pandas'
    ``orient="split"``. The executors write the rows, and the concatenated output replaces the
    previous file only once it is complete. It is meant for aggregates. ``lines`` writes a new
    folder of JSON Lines files, for results of any size.
    """
    if layout == "lines":
        report.write.json(path, ignoreNullFields=False)
    elif layout == "split":
        _write_split_json(report, path)
    else:
        raise ValueError(f"layout must be 'split' or 'lines', not {layout!r}")


def read_report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``split`` reports as one row per cell, with a text or numeric value."""
    documents = spark.read.json(
        folder,
        "columns array<string>, data array<array<variant>>",
        pathGlobFilter="*.json",
    )
    report_rows = documents.select(
        F.regexp_replace(F.col("_metadata.file_name"), r"\.json\z", "").alias("report"),
        "columns",
        F.posexplode("data").alias("row_index", "cells"),
    )
    is_text = F.schema_of_variant("cell") == "STRING"
    return report_rows.select(
        "*", F.posexplode("cells").alias("position", "cell")
    ).select(
        "report",
        "row_index",
        F.get("columns", "position").alias("column_name"),
        F.when(is_text, F.col("cell").cast("string")).alias("text_value"),
        F.when(~is_text, F.col("cell").cast("double")).alias("number_value"),
    )
