"""Names for columns that an operator adds to a caller's table for a while."""

from pyspark.sql import DataFrame


def unused_name(rows: DataFrame, stem: str) -> str:
    """``stem``, with as many underscores after it as make it differ from all columns of ``rows``."""
    taken = {column.lower() for column in rows.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
