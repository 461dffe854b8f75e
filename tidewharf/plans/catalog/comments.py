"""Generate DDL statements that set descriptions as comments on live tables and their columns.

The statements are not executed here. Identifiers are not quoted, so review before running them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.operators.groups import latest_per_key
from tidewharf.operators.joins import join_dimension
from tidewharf.plans.catalog.descriptions import description_catalog
from tidewharf.plans.catalog.inventory import (
    SCHEMA_KEY_COLUMNS,
    TABLE_KEY_COLUMNS,
    at_level,
    get_current_schemas,
    is_inventory,
    is_live,
)
from tidewharf.run import Run
from tidewharf.sources.landing import loaded

# The warehouse's comment syntax, formatted with the object's identifiers and then the comment text.
TABLE_COMMENT_TEMPLATE = "alter table %s.%s.%s set comment = '%s';"
COLUMN_COMMENT_TEMPLATE = "alter table %s.%s.%s MODIFY COLUMN %s comment '%s';"


def build_table_statements(objects: DataFrame, owner: str) -> DataFrame:
    """Build distinct comment statements for the owner's live base tables with a description."""
    described_tables = _filter_described_objects(objects, "TABLE")
    owned_tables = _get_owned_tables(objects, owner, get_current_schemas(objects))
    return _build_statements(
        described_tables, owned_tables, TABLE_KEY_COLUMNS, TABLE_COMMENT_TEMPLATE
    )


def build_column_statements(objects: DataFrame, owner: str) -> DataFrame:
    """Build distinct comment statements for described columns of the owner's live base tables.

    Only schemas with at least one described table are included.
    """
    documented_schemas = (
        _filter_described_objects(objects, "TABLE")
        .select(*SCHEMA_KEY_COLUMNS)
        .distinct()
    )
    schemas = get_current_schemas(objects).join(documented_schemas, SCHEMA_KEY_COLUMNS)
    described_columns = _filter_described_objects(objects, "COLUMN").filter(
        F.col("column_name").isNotNull()
    )
    owned_tables = _get_owned_tables(objects, owner, schemas)
    return _build_statements(
        described_columns,
        owned_tables,
        [*TABLE_KEY_COLUMNS, "column_name"],
        COLUMN_COMMENT_TEMPLATE,
    )


def build_description_statements(descriptions: DataFrame) -> DataFrame:
    """Build one comment statement per table and column from its latest catalog description."""
    key_columns = [*TABLE_KEY_COLUMNS, "object_domain", "object_name"]
    order_columns = ["row_cre_dt", "file_path", "entry_nbr"]
    valid_descriptions = descriptions.select(
        *key_columns, *order_columns, "description"
    ).dropna()
    comment = _strip_single_quotes(F.col("description"))
    table_ddl = F.format_string(TABLE_COMMENT_TEMPLATE, *TABLE_KEY_COLUMNS, comment)
    column_ddl = F.format_string(
        COLUMN_COMMENT_TEMPLATE, *TABLE_KEY_COLUMNS, "object_name", comment
    )
    statement = F.when(F.col("object_domain") == "TABLE", table_ddl).otherwise(
        column_ddl
    )
    latest_descriptions = latest_per_key(valid_descriptions, key_columns, order_columns)
    return latest_descriptions.select(
        *key_columns, statement.alias("comment_statement")
    )


def write_table_comments(run: Run, owner: str) -> DataFrame:
    """Overwrite the stored table comment statements with those for `owner`."""
    statements = build_table_statements(run.inputs["catalog_objects"], owner)
    return run.table("table_comment_statements").replace(statements)


def write_column_comments(run: Run, owner: str) -> DataFrame:
    """Overwrite the stored column comment statements with those for `owner`."""
    statements = build_column_statements(run.inputs["catalog_objects"], owner)
    return run.table("column_comment_statements").replace(statements)


def write_description_comments(run: Run) -> DataFrame:
    """Overwrite the stored comment statements generated from the description catalog."""
    statements = build_description_statements(loaded(description_catalog(run).read()))
    return run.table("description_comment_statements").replace(statements)


def _filter_described_objects(objects: DataFrame, level: str) -> DataFrame:
    return objects.filter(
        at_level(level) & is_inventory() & F.col("content_definition").isNotNull()
    )


def _get_owned_tables(objects: DataFrame, owner: str, schemas: DataFrame) -> DataFrame:
    is_owned = (F.col("table_type") == "BASE TABLE") & (F.col("table_owner") == owner)
    tables = objects.filter(at_level("TABLE") & is_live() & is_owned).select(
        *TABLE_KEY_COLUMNS
    )
    return join_dimension(tables, schemas, SCHEMA_KEY_COLUMNS, "left_semi").distinct()


def _build_statements(
    described_objects: DataFrame,
    tables: DataFrame,
    key_columns: list[str],
    template: str,
) -> DataFrame:
    statement = F.format_string(
        template, *key_columns, _strip_single_quotes(F.col("content_definition"))
    )
    return (
        join_dimension(described_objects, tables, TABLE_KEY_COLUMNS, "left_semi")
        .select(*key_columns, statement.alias("comment_statement"))
        .distinct()
    )


def _strip_single_quotes(text: Column) -> Column:
    """Remove single quotes, which would terminate the SQL string literal."""
    return F.replace(text, F.lit("'"))
