"""Ad hoc runs of the catalog jobs and reports."""

from pyspark.sql import DataFrame, SparkSession

from tidewharf.plans.catalog import comments, descriptions, inventory
from tidewharf.run import Run
from tidewharf.sources.inputs import Inputs

DEFAULT_OWNER = "WAREHOUSE_ADMIN"

_RUN_COLUMNS = ("run_id", "row_cre_dt", "row_cre_usr_id")


def catalog_schema_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the live, inventoried schemas to batches of about 17."""
    return inventory.assign_schema_batches(Inputs(spark, data_dir)["catalog_objects"])


def catalog_live_tables(
    spark: SparkSession,
    data_dir: str,
    database: str = "core_dw",
    schema: str = "reporting",
) -> DataFrame:
    """Return the inventoried tables that still exist in the given schema."""
    return inventory.get_tables_in_schema(
        Inputs(spark, data_dir)["catalog_objects"], database, schema
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inventory and description coverage for each schema."""
    return inventory.compute_coverage(Inputs(spark, data_dir)["catalog_objects"])


def catalog_description_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load table and column descriptions from result files."""
    run = Run.scratch(spark, data_dir)
    return descriptions.load_descriptions(run, run.inputs["landed_files"]).drop(
        *_RUN_COLUMNS
    )


def catalog_description_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate table and column comment statements from the descriptions in result files."""
    run = Run.scratch(spark, data_dir)
    descriptions.load_descriptions(run, run.inputs["landed_files"])
    return comments.write_description_comments(run)


def catalog_table_comments(
    spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Generate table comment statements for the given owner's tables."""
    return comments.write_table_comments(Run.scratch(spark, data_dir), owner)


def catalog_column_comments(
    spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Generate column comment statements for the given owner's tables."""
    return comments.write_column_comments(Run.scratch(spark, data_dir), owner)
