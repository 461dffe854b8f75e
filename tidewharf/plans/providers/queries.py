"""Ad hoc runs of the provider reports."""

from pyspark.sql import DataFrame, SparkSession

from tidewharf.plans.providers import identity, networks
from tidewharf.sources.inputs import Inputs


def provider_tax_id_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's normalized tax ID and the number of providers that share it."""
    return identity.count_providers_sharing_tax_id(Inputs(spark, data_dir)["providers"])


def provider_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product enrollments of each provider with card activity, or null if it has none."""
    inputs = Inputs(spark, data_dir)
    active_providers_df = (
        inputs["card_activity"].select("provider_id").dropna().distinct()
    )
    enrollments_df = identity.decode_enrollments(
        inputs["providers"], inputs["ref_codes"]
    )
    return active_providers_df.join(enrollments_df, "provider_id", "left")


def shared_bank_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank accounts shared by multiple providers."""
    inputs = Inputs(spark, data_dir)
    return networks.find_shared_bank_accounts(
        inputs["providers"], inputs["card_activity"]
    )


def provider_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into rings by shared bank accounts, tax IDs and NPIs."""
    return networks.find_provider_rings(Inputs(spark, data_dir)["providers"])


def provider_referral_reach(
    spark: SparkSession, data_dir: str, tax_id: str = "070012119"
) -> DataFrame:
    """Return the providers whose referrals lead to a suspect tax ID, with the shortest path."""
    inputs = Inputs(spark, data_dir)
    return networks.compute_referral_reach(
        inputs["claims"], inputs["providers"], tax_id
    )
