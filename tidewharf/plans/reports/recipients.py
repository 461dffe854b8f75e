"""Resolve report recipients for each mail group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewharf.functions.text import split_addresses

DEFAULT_ADDRESS = "reports@corp.example"
DEFAULT_SUBJECT = "Final Output"
RECIPIENT_TYPES = ["to", "cc", "bcc"]


def resolve_mail_recipients(
    ref_codes: DataFrame,
    default_address: str = DEFAULT_ADDRESS,
    default_subject: str = DEFAULT_SUBJECT,
) -> DataFrame:
    """Number each group's addresses in to, cc, bcc order, keeping the first of any duplicates.

    All of a group's rows are exploded from one config row, which bounds the window partition size.
    """
    groups = (
        ref_codes.filter(
            (F.col("code_set") == "mail_group") & F.col("name").isNotNull()
        )
        .groupBy(F.col("name").alias("group_name"))
        .agg(F.min_by("mail", "code").alias("mail"))
    )
    address_lists = (
        F.coalesce("mail.email_list", F.lit(default_address)),
        "mail.cc_list",
        "mail.bcc_list",
    )
    addresses = groups.select(
        "group_name",
        F.coalesce("mail.subject", F.lit(default_subject)).alias("subject"),
        F.posexplode(F.array(*map(split_addresses, address_lists))).alias(
            "list_nbr", "addresses"
        ),
    ).select("*", F.posexplode("addresses").alias("place", "address"))
    order_cols = ("list_nbr", "place")
    address_window = Window.partitionBy("group_name", F.lower("address"))
    occurrence_nbr = F.row_number().over(address_window.orderBy(*order_cols))
    recipient_nbr = F.row_number().over(
        Window.partitionBy("group_name").orderBy(*order_cols)
    )
    return (
        addresses.withColumn("mention", occurrence_nbr)
        .filter(F.col("mention") == 1)
        .select(
            "group_name",
            recipient_nbr.alias("recipient_nbr"),
            "address",
            F.get(F.lit(RECIPIENT_TYPES), "list_nbr").alias("list_kind"),
            "subject",
        )
    )
