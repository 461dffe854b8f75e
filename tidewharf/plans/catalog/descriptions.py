"""Populate the description catalog from result files or LLM responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.errors import JobError
from tidewharf.functions.json_text import compact_json, parse_object
from tidewharf.operators.dispatch import (
    DISPATCH_SPARK_CONF,
    DeliverySettings,
    Sender,
    dispatch,
)
from tidewharf.operators.joins import join_dimension, filter_new_rows
from tidewharf.plans.catalog.inventory import (
    SCHEMA_KEY_COLUMNS,
    TABLE_KEY_COLUMNS,
    at_level,
    get_current_tables,
    get_describable_tables,
    is_inventory,
    assign_schema_batches,
)
from tidewharf.run import Run
from tidewharf.session import session_settings
from tidewharf.sources.landing import LOADED, filter_files_by_folder, loaded
from tidewharf.sources.table import Table

COLUMNS_PER_REQUEST = 200
# Fallback batch for tables whose schema is not both live and inventoried.
UNMATCHED_BATCH = 0
PROMPT_INSTRUCTION = (
    "Describe this warehouse table and each listed column in one sentence. Answer with JSON only: "
    '{"TABLE": [{"name", "database_name", "schema_name", "description"}], '
    '"COLUMNS": [{"name", "description"}]}'
)

_RESULT_SCHEMA = """
    `TABLE` array<struct<name: string, database_name: string, schema_name: string,
                         description: string>>,
    COLUMNS array<struct<name: string, description: string>>"""
_RESPONSE_SCHEMA = """
    run_id string, schema_batch int, describes_table boolean, request_key string,
    request_json string, tries int, response_status int, response_json string"""
_CATALOG_SCHEMA = """
    file_path string, entry_nbr int, object_domain string, database_name string,
    schema_name string, table_name string, object_name string, description string,
    content string, outcome string, run_id string, row_cre_dt timestamp_ntz,
    row_cre_usr_id string"""


class MissingDescriptionsError(JobError):
    """Raised when some LLM requests fail. A restart retries only the failed requests."""


def description_catalog(run: Run) -> Table:
    """Return the table of descriptions and quarantined results, partitioned by outcome."""
    return run.table("description_catalog", _CATALOG_SCHEMA, ("outcome",))


def parse_description_results(results: DataFrame, tables: DataFrame) -> DataFrame:
    """Parse each valid result (`file_path`, `content`) into a table row and one row per column.

    A result that is invalid or matches none of `tables` yields a single row with its raw content
    and the rejection reason in `outcome`.
    """
    parsed = results.withColumn("result", parse_object("content", _RESULT_SCHEMA))
    flattened = parsed.selectExpr(
        "file_path",
        "content",
        "result IS NULL AS is_malformed",
        "get(result.TABLE, 0) AS entry",
        "coalesce(result.COLUMNS, array()) AS columns",
    ).selectExpr(
        "*", "entry.database_name", "entry.schema_name", "entry.name AS table_name"
    )
    known_tables = tables.withColumn("is_known", F.lit(True))
    outcome = (
        F.when(F.col("is_known"), LOADED)
        .when(F.col("is_malformed"), "malformed")
        .when(F.col("entry").isNull(), "no_table")
        .otherwise("unknown_table")
    )
    entries_expr = (
        "array(struct(entry.name, entry.description)) || if(is_known, columns, array())"
    )
    return (
        join_dimension(flattened, known_tables, TABLE_KEY_COLUMNS)
        .withColumns(
            {"content": F.expr("if(is_known, NULL, content)"), "outcome": outcome}
        )
        .selectExpr("*", f"posexplode({entries_expr}) AS (entry_nbr, object)")
        .selectExpr(
            "file_path",
            "entry_nbr",
            "if(entry_nbr = 0, 'TABLE', 'COLUMN') AS object_domain",
            *TABLE_KEY_COLUMNS,
            "object.name AS object_name",
            "object.description",
            "content",
            "outcome",
        )
    )


def load_descriptions(run: Run, files: DataFrame) -> DataFrame:
    """Load unprocessed result files into the catalog and return their descriptions."""
    catalog = description_catalog(run)
    tables = get_describable_tables(run.inputs["catalog_objects"])
    results = _filter_new_results(
        catalog, filter_files_by_folder(files, "descriptions")
    )
    return _append_to_catalog(run, catalog, parse_description_results(results, tables))


def build_description_requests(
    objects: DataFrame, chunk_size: int = COLUMNS_PER_REQUEST
) -> DataFrame:
    """Build prompts for all live, inventoried tables, each tagged with its `schema_batch`.

    Columns are split into chunks of at most `chunk_size` to keep responses short. A table's first
    request has `describes_table` set and lists the remaining column names in `other_columns`.
    """
    tables = join_dimension(
        get_current_tables(objects), assign_schema_batches(objects), SCHEMA_KEY_COLUMNS
    )
    inventory_columns = objects.filter(at_level("COLUMN") & is_inventory())
    columns_by_table = inventory_columns.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("column_name")).alias("names")
    )
    column_names = F.coalesce("names", F.array())
    chunk_index = F.col("part")
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size(column_names), F.lit(1)), F.lit(chunk_size)
    )
    other_columns = F.slice(column_names, chunk_size + 1, F.size(column_names))
    prompt = F.struct(
        F.lit(PROMPT_INSTRUCTION).alias("instruction"),
        *TABLE_KEY_COLUMNS,
        F.slice(column_names, F.col("start"), chunk_size).alias("columns"),
        F.when((chunk_index == 0) & (F.size(other_columns) > 0), other_columns).alias(
            "other_columns"
        ),
    )
    return (
        tables.join(columns_by_table, TABLE_KEY_COLUMNS, "left")
        .select("*", F.posexplode(chunk_starts).alias("part", "start"))
        .select(
            F.coalesce("batch_nbr", F.lit(UNMATCHED_BATCH)).alias("schema_batch"),
            (chunk_index == 0).alias("describes_table"),
            F.concat_ws("/", *map(F.url_encode, TABLE_KEY_COLUMNS), chunk_index).alias(
                "request_key"
            ),
            compact_json(prompt).alias("request_json"),
        )
    )


def generate_descriptions(
    run: Run,
    sender: Sender,
    first_batch: int = UNMATCHED_BATCH,
    last_batch: int | None = None,
    max_parallel: int = 15,
) -> DataFrame:
    """Call the LLM via `sender` to describe a range of schema batches, and return the new rows.

    Responses are persisted before parsing, so a restart does not pay for them again. If any
    requests fail, the successful descriptions are stored and `MissingDescriptionsError` is raised.
    """
    settings = DeliverySettings(sender, max_parallel=max_parallel, retry_pauses=(1, 3))
    with session_settings(run.spark, DISPATCH_SPARK_CONF):
        return describe_tables(
            run, lambda requests: dispatch(requests, settings), first_batch, last_batch
        )


def describe_tables(
    run: Run,
    send_requests: Callable[[DataFrame], DataFrame],
    first_batch: int = UNMATCHED_BATCH,
    last_batch: int | None = None,
) -> DataFrame:
    """Generate descriptions from any response source, such as a table of recorded responses.

    `send_requests` must return every request with `tries`, `response_status` and `response_json`
    added. See `generate_descriptions` for restart and failure handling.
    """
    batch = F.col("schema_batch")
    is_success = F.col("response_status").between(200, 299)
    in_batch_range = (
        batch >= first_batch
        if last_batch is None
        else batch.between(first_batch, last_batch)
    )
    run_id = run.label("generated")
    response_table = run.table("description_answers", _RESPONSE_SCHEMA)

    def read_successful_responses() -> DataFrame:
        return response_table.read().filter((F.col("run_id") == run_id) & is_success)

    requests = build_description_requests(run.inputs["catalog_objects"]).filter(
        in_batch_range
    )
    pending = requests.join(
        read_successful_responses(), "request_key", "left_anti"
    ).withColumn("run_id", F.lit(run_id))
    failed = response_table.append(send_requests(pending)).filter(
        ~is_success.eqNullSafe(True)
    )

    request_type = F.when(F.col("describes_table"), "table").otherwise("columns")
    path = F.concat_ws("/", F.lit(run_id), "request_key", request_type).alias(
        "file_path"
    )
    catalog = description_catalog(run)
    results = _filter_new_results(
        catalog,
        read_successful_responses().select(
            path, F.col("response_json").alias("content")
        ),
    )
    entries = parse_description_results(
        results, get_current_tables(run.inputs["catalog_objects"])
    )
    is_duplicate_table_entry = F.col("file_path").endswith("/columns") & (
        F.col("object_domain") == "TABLE"
    )
    appended = _append_to_catalog(
        run,
        catalog,
        entries.filter(~is_duplicate_table_entry | (F.col("outcome") != LOADED)),
    )
    if sample_failure := failed.select("request_key", "response_status").first():
        raise MissingDescriptionsError(
            f"{failed.count()} requests failed, such as {sample_failure.request_key} "
            f"with status {sample_failure.response_status}"
        )
    return appended


def _filter_new_results(catalog: Table, results: DataFrame) -> DataFrame:
    # Every processed result has entry 0 or 1 in the catalog, so later entries can be skipped.
    processed = catalog.read().filter(F.col("entry_nbr") <= 1)
    return filter_new_rows(results, processed, "file_path")


def _append_to_catalog(run: Run, catalog: Table, entries: DataFrame) -> DataFrame:
    with_audit_columns = run.stamp(
        entries.withColumn("run_id", F.lit(run.label("descriptions")))
    )
    return loaded(catalog.append(with_audit_columns)).drop("content")
