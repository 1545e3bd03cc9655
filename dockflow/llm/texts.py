"""Run a function over the text column of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import ship_package

# Every byte that is no ASCII letter or digit becomes a space; A-Z becomes a-z.
# Bytes of characters beyond ASCII stay, so words keep their accents.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

_TEXT = "__text"
ROW_KEY = ["__key", "__check"]


def fold_words(text: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and characters beyond ASCII."""
    return text.translate(_FOLD).split()


def quoted(name: str) -> str:
    """A column name that may hold dots or backticks, quoted for Spark."""
    return "`" + name.replace("`", "``") + "`"


def map_texts(df: DataFrame, process: Callable[..., list], fields: list[T.StructField],
              keep: list[str], text_col: str = "text", many: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns of every row, with the columns that ``process`` makes of its whole text.

    ``process`` gets the UTF-8 texts of one batch (null stays None) and
    returns one list or array per field.  It gets the ``also`` columns as Arrow
    arrays behind the texts.  With ``many`` it makes any number of
    rows per text and returns the text's number for each of them first.  A
    kept column whose name a new field has is replaced.  Batches hold 10,000 rows or 64 MB by Spark's
    settings, so memory is bounded and no row waits for another task.
    """
    ship_package(df.sparkSession)
    new = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in kept] + fields)
    arrow = to_arrow_schema(schema)
    source = df.select(*(F.col(quoted(c)) for c in kept), F.col(quoted(text_col)).cast("binary").alias(_TEXT),
                       *(F.col(quoted(c)).alias(f"__also_{c}") for c in also))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = process(batch.column(len(kept)).to_pylist(), *batch.columns[len(kept) + 1 :])
            columns = [batch.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
            if many:
                rows = pa.array(made.pop(0), pa.int64())
                columns = [c.take(rows) for c in columns]
            columns += [pa.array(values, type=arrow.field(len(kept) + i).type) for i, values in enumerate(made)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text with a 96-bit key of both, by which results find their rows again.

    It stands in for the id where that may be null or repeated: rows that share
    the key are copies in id and text, and whatever holds for one holds for all.
    """
    i, t = F.col(quoted(id_col)), F.col(quoted(text_col))
    return docs.withColumns({ROW_KEY[0]: F.xxhash64(i, t), ROW_KEY[1]: F.hash(t, i)})
