"""Read and write reports as folders of ordered CSV files with a bounded row count.

The layout is ``<hash prefix>/<report>/<file number>.csv``. The 256 hash prefixes prevent any one
folder from holding millions of entries, and let readers list the folders in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    regexp_replace,
    sha2,
    substring,
    substring_index,
)

from slicepost.functions.sql import concat_in_order, literal
from slicepost.rendering import csv
from slicepost.rendering.parts import render_parts
from slicepost.reports.bursting import SlicedReport
from slicepost.reports.definition import SLICE_ID
from slicepost.sources.storage import Folder
from slicepost.sources.tables import STRING, Table
from slicepost.sources.task_files import write_files

# With any other line ending, Spark's CSV reader would alter line breaks inside values.
_LINE_END = "\n"

_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "lineSep": _LINE_END}

_MAX_SLUG_LENGTH = 40


def write_csv_folders(sliced: SlicedReport, target: Folder, rows_per_file: int) -> None:
    """Write the source columns of every requested slice. The report must include all of them."""
    fields = sliced.report.source.fields
    renderer = csv.rendering(fields, line_end=_LINE_END)
    parts = render_parts(sliced, part_rows=rows_per_file, csv=renderer)
    # A file that spans a range partition boundary of a large slice is rendered in several parts.
    file_no = expr(f"(first_line - 1) DIV {rows_per_file} + 1 AS file_no")
    content = f"{literal(csv.header(fields, _LINE_END))} || {concat_in_order('csv', 'first_line')}"
    files = parts.groupBy(SLICE_ID, file_no).agg(expr(content).alias("content"))
    path = format_string("%s/%09d.csv", _folder_path(col(SLICE_ID)), "file_no")
    write_files(files.withColumn("path", path), target)


def read_csv_folders(table: Table, source: Folder) -> DataFrame:
    """Read the output of ``write_csv_folders``, adding each row's ``file_no``."""
    reader = source.spark.read.schema(table.schema).options(
        **_CSV_OPTIONS, recursiveFileLookup=True
    )
    file_no = substring_index("_metadata.file_name", ".", 1).cast("int")
    # Spark reads empty strings as null. Required columns cannot be null, so restore the empty string.
    required_string_columns = [
        name for name in table.required_columns if table.schema[name].dataType == STRING
    ]
    return (
        reader.csv(source.path)
        .withColumn("file_no", file_no)
        .fillna("", required_string_columns)
    )


def _folder_path(slice_id: Column) -> Column:
    """Build a filesystem-safe path from a readable slug and a digest that keeps it unique."""
    slug = substring(
        regexp_replace(slice_id, "[^A-Za-z0-9]+", "_"), 1, _MAX_SLUG_LENGTH
    )
    digest = sha2(slice_id, 256)
    return format_string("%.2s/report-%s-%s", digest, slug, digest)
