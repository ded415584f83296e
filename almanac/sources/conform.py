"""One typed table from deliveries whose columns changed over time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from almanac.functions.clean import safe_cast
from almanac.operators.relational import stack


def _converted(column: Column, given: DataType, wanted: DataType) -> Column:
    """The value in the wanted type, or NULL where that type cannot hold it exactly."""
    if given == wanted:
        return column
    value = safe_cast(column, wanted.simpleString())
    if isinstance(given, StringType) or isinstance(wanted, StringType):
        return value
    if isinstance(given, NumericType) and isinstance(wanted, NumericType):
        return F.when(safe_cast(value, given.simpleString()).eqNullSafe(column), value)
    return value


def conform(delivery: DataFrame, schema: StructType) -> DataFrame:
    """The delivery's rows with the columns and types of ``schema``, and ``lost``.

    Columns are matched by name, whatever their order; missing ones are NULL
    and unknown ones are left out.  A value that its new type cannot hold is
    NULL, never rounded, and ``lost`` names its column; ``lost`` is NULL for
    rows that lose nothing.
    """
    given = {f.name: f.dataType for f in delivery.schema}
    # The converted values stand beside the delivered ones until they are compared.
    new = {f.name: _converted(F.col(f"`{f.name}`"), given[f.name], f.dataType) if f.name in given
           else F.lit(None).cast(f.dataType) for f in schema}
    both = delivery.select(F.struct("*").alias("old"), F.struct(*[c.alias(name) for name, c in new.items()]).alias("new"))
    changed = [name for name in new if name in given and given[name] != schema[name].dataType]
    lost = F.array_join(F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(F.col("old")[name].isNotNull() & F.col("new")[name].isNull(), F.lit(name)) for name in changed])), ",")
    return both.select("new.*", F.nullif(lost, F.lit("")).alias("lost"))


def merge_deliveries(deliveries: Mapping[str, DataFrame], schema: StructType) -> DataFrame:
    """All deliveries as one table of the given schema, repeats kept."""
    return stack([conform(delivery, schema) for delivery in deliveries.values()])


def delivery_changes(deliveries: Mapping[str, DataFrame], schema: StructType) -> DataFrame:
    """(delivery, added, missing, moved, retyped, lost_values): how each delivery departs from the schema."""
    wanted = {f.name: f.dataType for f in schema}

    def report(name: str, delivery: DataFrame) -> DataFrame:
        given = {f.name: f.dataType for f in delivery.schema}
        shared, order = [c for c in wanted if c in given], [c for c in given if c in wanted]
        lists = {"added": [c for c in given if c not in wanted], "missing": [c for c in wanted if c not in given],
                 "moved": [a for a, b in zip(shared, order, strict=True) if a != b],
                 "retyped": [c for c in shared if given[c] != wanted[c]]}
        lost = F.coalesce(F.sum(F.size(F.split("lost", ","))), F.lit(0)).alias("lost_values")
        return conform(delivery, schema).where("lost is not null").agg(lost).select(
            F.lit(name).alias("delivery"),
            *[F.array(*map(F.lit, names)).cast("array<string>").alias(kind) for kind, names in lists.items()], "lost_values")
    return stack([report(name, delivery) for name, delivery in deliveries.items()])
