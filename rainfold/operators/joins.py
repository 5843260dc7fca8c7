"""The load's lookup joins.

Only daily tables are broadcast, as the calendar bounds them.  For all others
Spark picks the join from the sizes it sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup_key(df: DataFrame, dim: DataFrame, on: str | list[str], key: str, key_as: str,
               dim_on: str | list[str] | None = None) -> DataFrame:
    """Swap a natural value for a dimension's surrogate key (inner join).

    Rows without a match drop out; a value held by several dimension rows
    gives one row per match.
    """
    on = [on] if isinstance(on, str) else list(on)
    dim_on = on if dim_on is None else ([dim_on] if isinstance(dim_on, str) else list(dim_on))
    side = dim.select(*[F.col(d).alias(f"_k{i}") for i, d in enumerate(dim_on)], F.col(key).alias(key_as))
    cond = [df[o] == side[f"_k{i}"] for i, o in enumerate(on)]
    return df.join(side, cond, "inner").drop(*[f"_k{i}" for i in range(len(on))])


def enrich_by_day(df: DataFrame, day_col: str, temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Attach the ids of the temperature and precipitation rows of each event's day.

    The day must be in both series; a date present twice in a series
    multiplies rows.  Both series are daily tables and broadcast, so the event side is never shuffled.
    """
    t = F.broadcast(temperature.select(F.col("date").alias("_t_date"), F.col("id").alias("temperature_id")))
    p = F.broadcast(precipitation.select(F.col("date").alias("_p_date"), F.col("id").alias("precipitation_id")))
    out = df.join(t, df[day_col] == t["_t_date"], "inner").drop("_t_date")
    return out.join(p, out[day_col] == p["_p_date"], "inner").drop("_p_date")
