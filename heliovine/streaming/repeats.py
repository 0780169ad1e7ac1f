"""Streaming deduplication that handles arbitrarily late duplicates and heavily skewed keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key. The state store holds only the keys.

    Spark's streaming deduplication shuffles all rows with the same key to one task, and a stream
    cannot be aggregated before it. To limit skew, duplicates are first dropped map-side, reducing
    a hot key to one row per Arrow batch. Only the key columns are sent to the Python worker.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        keys_pdf = pa.RecordBatch.from_struct_array(keys).to_pandas(
            integer_object_nulls=True
        )
        return pa.array(~keys_pdf.duplicated())

    flagged_df = stream.withColumn(
        "_is_first", is_first_in_batch.asNondeterministic()(struct(*key_columns))
    )
    return (
        flagged_df.where("_is_first")
        .drop("_is_first")
        .dropDuplicates(list(key_columns))
    )
