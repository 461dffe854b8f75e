"""Entry points for ad hoc report runs."""

from pyspark.sql import DataFrame, SparkSession

from tidewharf.plans.reports.closing import publish_final_report
from tidewharf.plans.reports.freight import run_freight_costs
from tidewharf.plans.reports.grids import normalise_grid
from tidewharf.plans.reports.parcels import rate_parcels
from tidewharf.plans.reports.recipients import resolve_mail_recipients
from tidewharf.run import Run
from tidewharf.sources.inputs import Inputs
from tidewharf.sources.landing import filter_files_by_folder


def final_output_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the closing report on claims and card activity, and read back its file."""
    return publish_final_report(Run.scratch(spark, data_dir)).lines()


def freight_cost_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the freight pipeline and read back its closing report file."""
    return run_freight_costs(Run.scratch(spark, data_dir)).lines()


def parcel_tariff_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's cost under the carrier's tariff, or the reason it was not priced."""
    return rate_parcels(Run.scratch(spark, data_dir))


def report_grid_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed report grids into four trimmed string columns."""
    return normalise_grid(
        filter_files_by_folder(Inputs(spark, data_dir)["landed_files"], "reports")
    )


def report_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mail group's deduplicated recipients, with defaults applied."""
    return resolve_mail_recipients(Inputs(spark, data_dir)["ref_codes"])
