"""ML vector columns as SQL values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _entries(stored: Column) -> Column:
    # Vectors are stored with type 0 = sparse, 1 = dense; a dense one keeps only its values.
    values = stored["values"]
    indices = (
        F.when(stored["type"] == 0, stored["indices"])
        .when(F.size(values) == 0, F.array().cast("array<int>"))
        .otherwise(F.sequence(F.lit(0), F.size(values) - 1))
    )
    return F.map_filter(F.map_from_arrays(indices, values), lambda k, v: v != 0.0)


def vector_entries(vec: Column) -> Column:
    """The non-zero entries of an ML vector as ``map<int,double>`` (index -> value).

    The vector is read in its stored (indices, values) form, so the work is
    proportional to the stored entries rather than to the vector's size; dense
    vectors are handled as well.  That form is bound once through a one-element
    ``transform``.
    """
    return F.transform(F.array(F.unwrap_udt(vec)), _entries)[0]
