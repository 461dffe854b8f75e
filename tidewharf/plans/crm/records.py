"""Normalize matrix and mirror rows for comparison."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.operators.groups import latest_per_key
from tidewharf.plans.entities import Entity

RELEVANT, IRRELEVANT = "1", "0"


def cast_fields_to_string(matrix: DataFrame, entity: Entity) -> DataFrame:
    """Select the entity's ids and fields as strings to match the CRM, preserving nulls."""
    return matrix.selectExpr(
        *(f"CAST({name} AS STRING) AS {name}" for name in entity.columns)
    )


def mirror_rows(mirror: DataFrame, entity: Entity) -> DataFrame:
    """Return all versions of the entity's records, with fields renamed to match the matrix."""
    return mirror.filter(F.col("object_type") == entity.name).selectExpr(
        "id",
        "isdeleted",
        "masterrecordid",
        "systemmodstamp",
        *(f"{name}__c AS {name}" for name in entity.fields),
    )


def get_latest_mirror_records(
    mirror: DataFrame, entity: Entity, columns: Iterable[str]
) -> DataFrame:
    """Return `id`, `systemmodstamp` and `columns` from the latest version of each record."""
    versions = mirror_rows(mirror, entity).select("id", "systemmodstamp", *columns)
    return latest_per_key(versions, ["id"], ["systemmodstamp"])


def to_comparison_array(fields: Iterable[str]) -> Column:
    """Build an array of string fields for exact comparison, replacing nulls with empty strings."""
    field_exprs = ", ".join(f"coalesce({name}, '')" for name in fields)
    return F.expr(f"array({field_exprs})")


def to_comparison_string(fields: Sequence[str]) -> Column:
    """Serialize `to_comparison_array` as a delimited string, which is much smaller to shuffle.

    The delimiter is escaped within values, so two strings are equal only if all fields are equal.
    """

    def escape(value: Column) -> Column:
        for special_char in ("\\", "|"):
            value = F.replace(value, F.lit(special_char), F.lit("\\" + special_char))
        return value

    values = to_comparison_array(fields)
    return F.concat_ws("|", *(escape(values[i]) for i in range(len(fields))))
