"""Raw order export files: CSV text parsed with the declared nine-field schema.

Each export row holds one whole CSV file.  Files are split into numbered lines
inside the task holding the row; each line is split into fields by one regular
expression, JVM-side:

- the first line is the header and is skipped; fields bind by position;
- empty lines are skipped (they still count in line numbers);
- a field is either ``"..."`` (a doubled quote inside is one quote) or text
  without commas; an unquoted empty field is NULL, ``""`` is empty text;
- a field that is not a valid value of its type is NULL and the row stays;
  missing trailing fields are NULL and extra fields are dropped.

The same parse feeds the typed table, the quarantine of bad lines and the
per-file summary, so they always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse_bigint, parse_decimal, parse_int, parse_timestamp_text
from orderlens.operators import split_lines
from orderlens.sources.tables import ORDER_CSV_SCHEMA

# One CSV field after its leading comma (a comma is put before the line's first field):
# a quoted field that ends at a comma or the line end, or plain text without commas.
# Every match consumes a comma, so empty fields are never skipped.  The quoted part never
# gives characters back, so its length is not limited by the stack.
CSV_FIELD = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'

# The standard header, compared with case ignored and spaces around names removed.
STANDARD_HEADER = "order_id,customer_id,product_id,quantity,price,discount,country,order_date,total_amount"


def csv_fields(line="line") -> Column:
    """The line's fields as an array of text: quotes removed, unquoted empty fields NULL."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).when(f == "", F.lit(None).cast("string")).otherwise(f)

    return F.transform(raw, unquote)


def _typed(field: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return parse_bigint(field)
    if dtype == "int":
        return parse_int(field)
    if dtype == "double":
        return parse_decimal(field, strip=False)
    if dtype == "timestamp":
        return parse_timestamp_text(field)
    return field


_TYPES = {"LongType()": "bigint", "IntegerType()": "int", "DoubleType()": "double",
          "TimestampType()": "timestamp", "StringType()": "string"}


def _field_types() -> list[tuple[str, str]]:
    return [(f.name, _TYPES[repr(f.dataType)]) for f in ORDER_CSV_SCHEMA.fields]


def export_lines(exports: DataFrame) -> DataFrame:
    """Every line of every export file: ``file``, 1-based ``line_no`` (header is 1), ``line``."""
    return split_lines(exports, "text", ("file",), first_line_no=1)


def _judged(lines: DataFrame) -> DataFrame:
    """Lines with raw fields, typed values and a bad-line flag, as if all were data lines."""
    with_fields = lines.withColumn("__f", csv_fields())
    typed = []
    invalid = []
    for i, (name, dtype) in enumerate(_field_types()):
        raw = F.get(F.col("__f"), i)
        value = _typed(raw, dtype)
        typed.append(value.alias(name))
        if dtype != "string":
            invalid.append(raw.isNotNull() & (raw != "") & value.isNull())
    bad = F.size("__f") != len(typed)
    for cond in invalid:
        bad = bad | cond
    return with_fields.select("file", "line_no", "line", *typed, bad.alias("bad"))


def parsed_lines(exports: DataFrame) -> DataFrame:
    """Data lines (after the header, not empty) with raw fields, typed values and a bad-line flag."""
    return _judged(export_lines(exports).where((F.col("line_no") > 1) & (F.col("line") != "")))


def orders_from_exports(exports: DataFrame) -> DataFrame:
    """The typed orders table: one row per data line, the nine declared fields plus ``file``."""
    names = [f.name for f in ORDER_CSV_SCHEMA.fields]
    return parsed_lines(exports).select(*names, "file")


def bad_export_lines(exports: DataFrame) -> DataFrame:
    """Data lines with a field count other than nine or a non-empty field invalid for its type."""
    return parsed_lines(exports).where("bad").select("file", "line_no", "line")


def export_file_summary(exports: DataFrame) -> DataFrame:
    """Per export file: standard header or not, data lines, empty lines and bad lines.

    The files are read once.  A file without any line counts as one with a single
    empty header line.
    """
    text = F.when(F.coalesce(F.length("text"), F.lit(0)) == 0, "\n").otherwise(F.col("text"))
    lines = _judged(export_lines(exports.select("file", text.alias("text"))))
    header = F.regexp_replace(F.regexp_replace(F.lower(F.col("line")), r"(?U)\s*,\s*", ","),
                              r"(?U)^\s+|\s+$", "")
    body, data = F.col("line_no") > 1, F.col("line") != ""
    return lines.groupBy("file").agg(
        F.coalesce(F.max(F.when(~body, header == F.lit(STANDARD_HEADER))), F.lit(False)).alias("header_standard"),
        F.count_if(body & data).alias("data_lines"),
        F.count_if(body & ~data).alias("empty_lines"),
        F.count_if(body & data & F.col("bad")).alias("bad_lines"))
