"""What the operators on embeddings have in common."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from skyledger.llm.frames import quoted_col


def valid_vector_or_null(rows: DataFrame, name: str) -> Column:
    """A vector column as floats or doubles; null where it is empty, zero, or has a null or non-finite component."""
    declared = rows.select(quoted_col(name)).schema[0].dataType
    is_single = isinstance(declared, ArrayType) and isinstance(
        declared.elementType, FloatType
    )
    vector = quoted_col(name).cast("array<float>" if is_single else "array<double>")
    # NaN sorts above infinity.
    largest = F.greatest(F.array_max(vector), -F.array_min(vector))
    return F.when(
        (largest > 0) & (largest < float("inf")) & ~F.exists(vector, F.isnull), vector
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Some lists of equal length as rows of doubles."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
