"""What a landing file holds before it is loaded: each column's name, the type its values fit, and its first values.

Types widen from int over decimal to string, and from timestamp to string.  Each task
counts how many of its values fit each type; the counts add up, whatever lines a task
has seen, and the narrowest type that fits all values of a file follows from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.casts import TIMESTAMP_TEXT
from tripyard.session import stored
from tripyard.sources.landing import data_lines, field_count

SHOWN = 5
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _fields(line: Column, width: int) -> Column:
    """The first ``width`` CSV fields of a line, null where it has fewer or an empty one."""
    names = [f"f{i}" for i in range(width)]
    row = F.from_csv(line, ", ".join(f"{n} STRING" for n in names), {"mode": "PERMISSIVE"})
    return F.array(*[F.nullif(row[n], F.lit("")) for n in names])


def _fits(field: Column) -> dict[str, Column]:
    text = F.trim(field)
    return {
        "filled": text != "",
        "int": text.rlike(WHOLE_NUMBER) & text.try_cast(T.LongType()).isNotNull(),
        "decimal": text.rlike(NUMBER),
        "timestamp": text.rlike(TIMESTAMP_TEXT) & text.try_cast(T.TimestampNTZType()).isNotNull(),
    }


def column_types(lines: DataFrame) -> DataFrame:
    """Per landing file and header field: position from 1, column_name, column_type and first_values.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  Fields beyond a file's
    header are ignored and missing ones are empty.  A column without any value is
    a string.  ``first_values`` are those of the first five data rows.
    """
    header = F.col("line_no") == 1
    width = lines.where(header).agg(F.max(field_count(F.col("line")))).first()[0] or 1
    data = ~header & (F.trim("line") != "")
    fields = lines.select("file_name", "line", header.alias("header"), data.alias("data"), _fields(F.col("line"), width).alias("fields"))
    counts = [
        F.struct(*[F.count_if(F.col("data") & fits).alias(kind) for kind, fits in _fits(F.get("fields", F.lit(i))).items()])
        for i in range(width)
    ]
    files = stored(
        fields.groupBy("file_name").agg(
            F.max(F.when(F.col("header"), F.col("fields"))).alias("names"),
            F.max(F.when(F.col("header"), field_count(F.col("line")))).alias("width"),
            F.array(*counts).alias("counts"),
            F.count_if(~F.col("header") & ~F.col("data")).alias("blanks"),
        ),
        "column-types",
    )
    # The first rows of data lie within the first lines, however many of these are blank.
    blanks = files.agg(F.max("blanks")).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    first = data_lines(lines.where(F.col("line_no") <= 1 + SHOWN + blanks)).withColumn("place", place).where(F.col("place") <= SHOWN)
    row = F.struct("place", _fields(F.col("line"), width).alias("fields"))
    rows = first.groupBy("file_name").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    fit = F.col("fit")
    narrowest = F.when(fit["filled"] == 0, "string")
    for kind in ("int", "decimal", "timestamp"):
        narrowest = narrowest.when(fit[kind] == fit["filled"], kind)
    each = files.join(rows, "file_name", "left").select("file_name", "names", "width", "rows", F.posexplode("counts").alias("at", "fit"))
    return each.where("at < width").select(
        "file_name",
        (F.col("at") + 1).alias("position"),
        F.get("names", "at").alias("column_name"),
        narrowest.otherwise("string").alias("column_type"),
        F.transform(F.coalesce("rows", F.array()), lambda r: F.get(r["fields"], F.col("at"))).alias("first_values"),
    )
