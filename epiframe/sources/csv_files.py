"""CSV files in the layout in which public case trackers publish their tables.

Names may hold commas, quotes, line breaks and outer white space. Quotes inside
a quoted value are doubled, and an empty text is written as two quotes, a
missing one as nothing. A file is read by one task, since a line break may be
inside a value.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, types as T

FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False}


def read_by_header(spark: SparkSession, path: str, declare: Callable[[list[str]], T.StructType]) -> DataFrame:
    """Read a CSV file or a folder of them, each file under its own header.

    ``declare`` turns a file's column names into its schema, in the same order.
    Files are put together by the declared names, so their columns may come in
    any order; a column that a file lacks is null there.
    """
    # The reader takes for null what equals its null value, so that must not be the empty text.
    reader = lambda: spark.read.options(**FORMAT, multiLine=True, mode="FAILFAST", nullValue="\0", emptyValue="")
    files = spark.read.format("binaryFile").load(path).select("path").collect()  # names only, no contents
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(f.path for f in files):
        header = tuple(c.removeprefix("\ufeff") for c in reader().csv(file).columns)
        if header:
            by_header.setdefault(header, []).append(file)
    frames = [reader().schema(declare(list(header))).csv(same) for header, same in by_header.items()]
    if not frames:
        return spark.createDataFrame([], declare([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header, to a new folder."""
    df.write.options(**FORMAT).csv(path)
