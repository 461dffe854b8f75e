"""Export the queue for the CRM's bulk loader and log the results of its jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.delimited import DOUBLED_QUOTES, split_fields, split_records
from tidewharf.functions.json_text import object_member
from tidewharf.functions.text import null_if_empty, empty_if_null
from tidewharf.plans.entities import CONTACT
from tidewharf.plans.feed.feeds import Feed
from tidewharf.plans.feed.ledger import Load
from tidewharf.run import Run
from tidewharf.sources.csv_files import export_csv, read_csv
from tidewharf.sources.folders import Folder
from tidewharf.sources.landing import file_name, filter_files_by_folder

# Maps exported queue columns to the CSV headers that the bulk loader expects.
EXPORT_HEADERS = {
    "contactid": "Id",
    "mkt_email": "MKT_EMAIL",
    "mkt_title": "MKT_TITLE",
    "mkt_segmentation_a": "MKT_SEGMENTATION_A",
    "mkt_prediction_a": "MKT_PREDICTION_A",
    "mkt_primary_contact": "MKT_PRIMARY_CONTACT",
}

COMPLETE_STATE = "JobComplete"
INCOMPLETE_MESSAGE = "Bulk job did not complete"

_RESULT_LOG_SCHEMA = """
    job_id string, contact_id string, response_status string, response_message string,
    row_cre_dt timestamp_ntz, row_cre_usr_id string"""


@dataclass(frozen=True)
class BulkExport(Feed):
    """Writes each non-empty load to a folder of CSV files."""

    def deliver(self, load: Load, rows: DataFrame) -> None:
        if load.row_count:
            records = rows.select(*EXPORT_HEADERS).toDF(*EXPORT_HEADERS.values())
            export_csv(
                records, get_export_folder(self.run), f"load-{load.load_nbr:06d}"
            )


def get_export_folder(run: Run) -> Folder:
    return run.warehouse / "exports" / "contact_bulk"


def export_contact_updates(run: Run, resume: bool = False) -> Load:
    """Export new contact queue rows as CSV for the bulk loader."""
    return BulkExport(run, CONTACT).send(resume)


def read_exported_contacts(run: Run) -> DataFrame:
    """Read all records from the exported CSV files."""
    return read_csv(
        get_export_folder(run), [header.lower() for header in EXPORT_HEADERS.values()]
    )


def parse_bulk_results(
    files: DataFrame, logged_jobs: DataFrame | None = None
) -> DataFrame:
    """Return one row per record for completed bulk jobs, and one row per incomplete job.

    Jobs whose `job_id` is in `logged_jobs` are skipped before their result files are parsed.
    """
    job_files = filter_files_by_folder(files, "bulk").select(
        F.regexp_extract("file_path", r"^bulk/([^/]+)/[^/]+\z", 1).alias("job_id"),
        file_name().alias("file_name"),
        "content",
    )
    jobs = job_files.filter(
        (F.col("job_id") != "") & (F.col("file_name") == "job.json")
    ).select("job_id", object_member("content", "state", "string").alias("state"))
    if logged_jobs is not None:
        jobs = jobs.join(logged_jobs.select("job_id").distinct(), "job_id", "left_anti")

    is_complete = F.col("state").eqNullSafe(COMPLETE_STATE)
    result_files = job_files.filter(
        F.col("file_name").isin("successful.csv", "failed.csv")
    )
    records = _parse_result_files(
        result_files.join(jobs.filter(is_complete), "job_id", "left_semi")
    )
    incomplete_jobs = jobs.filter(~is_complete).select(
        "job_id",
        F.col("state").alias("response_status"),
        F.lit(INCOMPLETE_MESSAGE).alias("response_message"),
    )
    return records.unionByName(incomplete_jobs, allowMissingColumns=True)


def log_bulk_results(run: Run, files: DataFrame) -> DataFrame:
    """Append the results of the bulk jobs that have not been logged yet, and return them."""
    result_log = run.table("bulk_audit_log", _RESULT_LOG_SCHEMA)
    return result_log.append(
        run.stamp(parse_bulk_results(files, logged_jobs=result_log.read()))
    )


def _parse_result_files(result_files: DataFrame) -> DataFrame:
    """Parse the result CSVs, resolving column positions from each file's header."""
    files = result_files.select(
        "job_id",
        (F.col("file_name") == "failed.csv").alias("failed"),
        split_records(F.col("content"), DOUBLED_QUOTES).alias("records"),
    ).withColumn("header", split_fields(F.get("records", 0), DOUBLED_QUOTES))
    records = files.select(
        "job_id",
        "failed",
        "header",
        F.explode(F.slice("records", 2, F.size("records"))).alias("record"),
    ).withColumn("fields", split_fields(F.col("record"), DOUBLED_QUOTES))

    def get_field(name: str) -> Column:
        return null_if_empty(
            F.get("fields", (F.array_position("header", name) - 1).cast("int"))
        )

    return records.select(
        "job_id",
        empty_if_null(F.coalesce(get_field("sf__Id"), get_field("Id"))).alias(
            "contact_id"
        ),
        F.when(F.col("failed"), "FAILED").otherwise("SUCCESS").alias("response_status"),
        empty_if_null(F.when(F.col("failed"), get_field("sf__Error"))).alias(
            "response_message"
        ),
    )
