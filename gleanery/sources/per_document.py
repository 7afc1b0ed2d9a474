"""Apply a lightweight Python parser to a column of documents."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gleanery.functions.columns import ColumnOrName

DOCUMENTS_PER_CHUNK = 32


def map_documents(
    parse_fn: Callable, documents: ColumnOrName, result_type: str
) -> Column:
    """Apply `parse_fn` to each document, including nulls, using an Arrow UDF.

    Parsed cells use far more memory than their source documents, so results are yielded in small
    chunks instead of being buffered for a whole batch.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_PER_CHUNK):
                chunk = batch.slice(start, DOCUMENTS_PER_CHUNK).to_pylist()
                yield pa.array(map(parse_fn, chunk), arrow_type)

    return F.arrow_udf(read_batches, data_type)(documents)
