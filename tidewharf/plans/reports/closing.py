"""The closing report: record counts and amounts per table and day, exported as a single CSV file."""

import logging
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.aggregates import sum_money
from tidewharf.functions.times import day_of
from tidewharf.operators.joins import decode
from tidewharf.plans.reports.grids import GRID_HEADERS, normalise_grid
from tidewharf.plans.reports.recipients import resolve_mail_recipients
from tidewharf.run import Run
from tidewharf.sources.csv_files import export_csv
from tidewharf.sources.folders import Folder
from tidewharf.sources.landing import read_landing_folder
from tidewharf.sources.scratch import write_and_count

log = logging.getLogger(__name__)

REPORT_ROWS = 100
MAIL_GROUP = "final_output"


class Report(NamedTuple):
    """A report ready to email: the folder containing its single CSV file, and its recipients."""

    folder: Folder
    recipients: DataFrame
    summary_rows: int

    def lines(self) -> DataFrame:
        """Read back the CSV file, with `line_nbr` starting at the first line after the header."""
        grid_df = normalise_grid(
            read_landing_folder(self.folder.spark, self.folder.path)
        )
        return grid_df.select((F.col("line_nbr") - 1).alias("line_nbr"), *GRID_HEADERS)


def build_daily_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the row count and total amount per table and day.

    Each input must have exactly two columns: date and amount, in that order.
    """
    labeled_dfs = (
        df.toDF("report_date", "amount").withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, labeled_dfs)
        .filter(F.col("report_date").isNotNull())
        .groupBy("table_name", "report_date")
        .agg(F.count("*").alias("record_count"), sum_money("amount").alias("amount"))
    )


def publish_report(
    run: Run,
    name: str,
    summary_df: DataFrame,
    mail_group: str = MAIL_GROUP,
    limit: int = REPORT_ROWS,
) -> Report:
    """Write the summary and recipient tables and export the latest rows to CSV. Sends no email."""
    table = run.table(f"{name}_summary")
    stored_df, row_count = write_and_count(table.replace, summary_df)
    log.info("the %s summary has %d rows", name, row_count)
    latest_df = stored_df.orderBy(F.desc("report_date"), "table_name").limit(limit)
    export_df = latest_df.select(
        *(
            F.col(column).cast("string").alias(header)
            for column, header in GRID_HEADERS.items()
        )
    )
    folder = export_csv(
        export_df, run.warehouse / "exports" / name, f"report-{table.version:06d}"
    )
    recipients_df = resolve_mail_recipients(run.inputs["ref_codes"]).filter(
        F.col("group_name") == mail_group
    )
    return Report(
        folder, run.table(f"{name}_recipients").replace(recipients_df), row_count
    )


def publish_final_report(run: Run, mail_group: str = MAIL_GROUP) -> Report:
    """Publish a daily summary of claims and card activity, each grouped by received date."""
    inputs = run.inputs
    claims_df = decode(
        inputs["claims"],
        inputs["ref_codes"],
        "date",
        "received_date_key",
        day="date_value",
    )
    tables = {
        "claims": claims_df.select("day", "billed_amount"),
        "card_activity": inputs["card_activity"].select(
            day_of("received_at"), "pymt_amt"
        ),
    }
    return publish_report(run, "final_output", build_daily_summary(tables), mail_group)
