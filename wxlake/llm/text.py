"""Shared helpers: run a small Python function over whole texts in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.session import new_run_dir

#: The white space between words (space, tab, line feed, vertical tab, form feed, carriage
#: return).  ``bytes.split()`` splits at exactly these, and ``bytes.lower()`` changes A-Z only.
SPACE = b" \t\n\v\f\r"

#: Bytes of text whose results a task holds as Python objects before it passes them on.
PART = 1 << 20

KINDS = {
    "long": (T.LongType(), pa.int64()),
    "int": (T.IntegerType(), pa.int32()),
    "double": (T.DoubleType(), pa.float64()),
    "string": (T.StringType(), pa.string()),
    "boolean": (T.BooleanType(), pa.bool_()),
    "binary": (T.BinaryType(), pa.binary()),
    "longs": (T.ArrayType(T.LongType()), pa.list_(pa.int64())),
    "doubles": (T.ArrayType(T.DoubleType()), pa.list_(pa.float64())),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fresh(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    return name if name.lower() not in taken else f"{name}_{uuid.uuid4().hex[:8]}"


def map_texts(df: DataFrame, text: str, keep: list[str], fields: dict[str, str],
              make: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """The columns ``keep`` of each row, and ``fields`` computed from its whole text.

    ``make`` runs once per task and returns the function that maps the UTF-8 bytes of a text
    (none for NULL) to one value per field.  ``fields`` maps names to keys of ``KINDS``.
    """
    schema = T.StructType([T.StructField(df.schema[c].name, df.schema[c].dataType) for c in keep]
                          + [T.StructField(n, KINDS[k][0]) for n, k in fields.items()])
    kinds, names, width = [KINDS[k][1] for k in fields.values()], schema.names, len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for whole in batches:
            step = max(1, whole.num_rows * PART // max(whole.column(width).nbytes, 1))
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                made = zip(*[work(t or b"") for t in batch.column(width).cast(pa.binary()).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:width], *(pa.array(c, k) for c, k in zip(made, kinds))], names=names)

    return df.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text}`").cast("string").alias("_text")).mapInArrow(run, schema)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table under the shared work folder and read back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
