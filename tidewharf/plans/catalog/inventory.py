"""Reconcile the documentation inventory with the warehouse catalog by exact name match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.text import empty_if_null, trim_whitespace
from tidewharf.operators.joins import join_dimension
from tidewharf.operators.numbering import add_row_numbers, tile_number

SCHEMA_KEY_COLUMNS = ["database_name", "schema_name"]
TABLE_KEY_COLUMNS = [*SCHEMA_KEY_COLUMNS, "table_name"]
SCHEMAS_PER_BATCH = 17


def at_level(level: str) -> Column:
    return F.col("object_level") == level


def is_inventory() -> Column:
    return F.col("origin") == "inventory"


def is_live() -> Column:
    return (F.col("origin") == "live") & F.col("deleted").isNull()


def get_current_schemas(objects: DataFrame) -> DataFrame:
    """Return the schemas that are both inventoried and live."""
    return _get_current_objects(objects, "SCHEMA", SCHEMA_KEY_COLUMNS)


def get_current_tables(objects: DataFrame) -> DataFrame:
    """Return the tables that are both inventoried and live, regardless of their schema's status."""
    return _get_current_objects(objects, "TABLE", TABLE_KEY_COLUMNS)


def get_describable_tables(objects: DataFrame) -> DataFrame:
    """Return the current tables that belong to a current schema."""
    return join_dimension(
        get_current_tables(objects),
        get_current_schemas(objects),
        SCHEMA_KEY_COLUMNS,
        "left_semi",
    )


def assign_schema_batches(
    objects: DataFrame, batch_size: int = SCHEMAS_PER_BATCH
) -> DataFrame:
    """Split the current schemas, ordered by name, into even batches of about `batch_size`."""
    schemas, schema_count = add_row_numbers(
        get_current_schemas(objects), SCHEMA_KEY_COLUMNS, "position"
    )
    batch_count = max(1, (2 * schema_count + batch_size) // (2 * batch_size))
    batch_nbr = tile_number(F.col("position"), schema_count, batch_count).cast("int")
    return schemas.select(*SCHEMA_KEY_COLUMNS, batch_nbr.alias("batch_nbr"))


def get_tables_in_schema(objects: DataFrame, database: str, schema: str) -> DataFrame:
    """Look up a schema case-insensitively and return its current tables with qualified names."""
    schema_objects = objects.filter(
        (F.upper("database_name") == F.upper(F.lit(database)))
        & (F.upper("schema_name") == F.upper(F.lit(schema)))
    )
    return get_current_tables(schema_objects).withColumn(
        "full_name", F.concat_ws(".", *TABLE_KEY_COLUMNS)
    )


def compute_coverage(objects: DataFrame) -> DataFrame:
    """Count live, missing (not inventoried), described and stale (not live) tables per schema."""
    has_description = is_inventory() & (
        trim_whitespace(empty_if_null("content_definition")) != ""
    )
    live = F.col("live")
    inventoried = F.col("inventoried")
    return (
        _compute_presence_flags(
            objects,
            "TABLE",
            TABLE_KEY_COLUMNS,
            F.bool_or(has_description).alias("described"),
        )
        .filter(live | inventoried)
        .groupBy(*SCHEMA_KEY_COLUMNS)
        .agg(
            F.count_if(live).alias("live_tables"),
            F.count_if(live & ~inventoried).alias("missing_tables"),
            F.count_if(live & F.col("described")).alias("described_tables"),
            F.count_if(inventoried & ~live).alias("stale_tables"),
        )
    )


def _compute_presence_flags(
    objects: DataFrame, level: str, key_columns: list[str], *extra_aggs: Column
) -> DataFrame:
    """Flag each object at `level` as inventoried and/or live, using a groupBy to avoid a join."""
    presence_flags = (
        F.bool_or(is_inventory()).alias("inventoried"),
        F.bool_or(is_live()).alias("live"),
    )
    return (
        objects.filter(at_level(level))
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(*presence_flags, *extra_aggs)
    )


def _get_current_objects(
    objects: DataFrame, level: str, key_columns: list[str]
) -> DataFrame:
    return (
        _compute_presence_flags(objects, level, key_columns)
        .filter("inventoried AND live")
        .select(*key_columns)
    )
