"""Read and write CSV files with a header row and RFC 4180 quoting (embedded quotes are doubled).

Commas, quotes, backslashes, line breaks and leading or trailing whitespace survive a round trip.
Empty strings are read back as null. Multiline CSV files are not splittable, so the writer keeps
each file small enough for a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField, StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default name for a first column with an empty header.
UNNAMED_FIRST_COLUMN = "_c0"

ROWS_PER_FILE = 500_000
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    infer_types: bool = False,
    check_header: bool = False,
) -> DataFrame:
    """Read a CSV file, or all files under a directory recursively.

    A ``schema`` is applied by position, and ``check_header`` rejects files whose header does not
    match it. Without a schema, column names come from the header, which all files must share.
    Columns are then strings unless ``infer_types`` enables an extra pass to infer numeric types.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, recursiveFileLookup=True)
    if schema is not None:
        return reader.csv(path, schema=schema, enforceSchema=not check_header)
    inferred_schema = reader.csv(path, inferSchema=infer_types).schema
    # Spark validates each header against the schema, so an unnamed column needs an empty name.
    header_fields = [
        StructField(
            "" if field.name == UNNAMED_FIRST_COLUMN else field.name,
            field.dataType if isinstance(field.dataType, NumericType) else StringType(),
        )
        for field in inferred_schema
    ]
    return reader.csv(path, StructType(header_fields), enforceSchema=False).toDF(
        *inferred_schema.names
    )


def write_csv(
    df: DataFrame,
    output_dir: str,
    single_file: bool = False,
    split_by: str | None = None,
) -> None:
    """Write ``df`` as CSV to ``output_dir``, which must not already exist.

    Reading the part files in name order preserves row order. Spark pads part numbers to five
    digits, so sort them numerically beyond 100,000 files. ``single_file`` coalesces to one
    partition and is meant for small results. ``split_by`` partitions the output by a column, with
    one subdirectory per value.
    """
    writer = (df.coalesce(1) if single_file else df).write.options(
        **CSV_OPTIONS,
        lineSep="\n",
        timestampFormat=TIMESTAMP_FORMAT,
        maxRecordsPerFile=0 if single_file else ROWS_PER_FILE,
    )
    (writer.partitionBy(split_by) if split_by else writer).csv(output_dir)
