"""Keeping the rows whose text passes a test that needs numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrays import byte_slices


def where_text(docs: DataFrame, accept: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, whose texts ``accept`` maps to true.

    Only the texts go to Python and only the answers come back, so no row is copied there.
    """

    @F.arrow_udf("boolean")
    def accepted(texts: pa.Array) -> pa.Array:
        slices = byte_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 1 << 18)
        return pa.array(np.concatenate([np.zeros(0, bool), *(accept(x.column("text")) for x in slices)]))

    return docs.where(accepted("text"))
