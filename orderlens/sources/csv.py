"""CSV files on any Hadoop file system.

``read_csv`` binds a declared schema by position and never infers types, so
no extra pass over the data is needed; ``read_csv_inferred`` lets Spark infer
types with one extra pass, as the category job does for its measurement files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.sources.tables import ORDER_CSV_SCHEMA

# Written timestamps carry microseconds so that they read back unchanged.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Timestamps are read with or without a fraction of a second.
READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Null marker for reading: the CSV parser hands back this text for an unquoted empty
# field, which Spark turns into NULL, while a quoted empty field ("") stays empty text.
_UNQUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType = ORDER_CSV_SCHEMA,
             timestamp_format: str = READ_FORMAT, multiline: bool = False) -> DataFrame:
    """Headed CSV with a declared schema; unparsable fields are NULL and the row stays.

    Large files are split over tasks, unless ``multiline`` says that quoted
    fields may hold line ends.
    """
    return (spark.read
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("nullValue", _UNQUOTED_EMPTY)
            .option("emptyValue", "")
            .option("timestampFormat", timestamp_format)
            .option("timestampNTZFormat", timestamp_format)
            .schema(schema)
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headed CSV with column types inferred by Spark (one extra pass over the files).

    An empty field is NULL and a quoted empty one is empty text; ``multiline`` is that of :func:`read_csv`.
    """
    return (spark.read
            .option("header", True)
            .option("inferSchema", True)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("nullValue", _UNQUOTED_EMPTY)
            .option("emptyValue", "")
            .csv(path))
