"""Input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Streams process a backlog in micro-batches of about this size, each committed separately.
BATCH_BYTES = 1 << 30

# Marketing fields synced with the CRM, in column order, with their types in the matrix tables.
ACCOUNT_FIELD_TYPES = {
    "mkt_website": "string",
    "mkt_enrichment_id": "string",
    "mkt_account_parent_vert": "string",
    "mkt_account_vert": "string",
    "mkt_relevant": "string",
    "mkt_segmentation_1": "string",
    "mkt_segmentation_2": "string",
    "mkt_segmentation_3": "string",
    "mkt_segmentation_4": "string",
    "mkt_prediction_1": "decimal(5,2)",
    "mkt_prediction_2": "decimal(5,2)",
    "mkt_prediction_3": "int",
    "mkt_prediction_4": "int",
    "mkt_csat": "decimal(5,2)",
    "mkt_nps": "int",
}
CONTACT_FIELD_TYPES = {
    "mkt_email": "string",
    "mkt_title": "string",
    "mkt_title_hierarchy": "string",
    "mkt_management_hierarchy": "string",
    "mkt_job_function": "string",
    "mkt_department": "string",
    "mkt_decision_type": "string",
    "mkt_enrichment_id": "string",
    "mkt_segmentation_a": "string",
    "mkt_segmentation_b": "string",
    "mkt_segmentation_c": "string",
    "mkt_segmentation_d": "string",
    "mkt_prediction_a": "decimal(5,2)",
    "mkt_prediction_b": "decimal(5,2)",
    "mkt_prediction_c": "int",
    "mkt_prediction_d": "int",
    "mkt_primary_contact": "boolean",
}

ALERT_SCHEMA = """
    alert_id bigint, id string, triggered_at timestamp_ntz, rule_name string,
    refs array<struct<type: string, id: string>>,
    other_info array<struct<label: string, value: string>>,
    source_system_id bigint, src_uniq_cd string, row_cre_dt timestamp_ntz,
    row_mod_dt timestamp_ntz, exclusion_flag string"""

SCHEMAS = {
    "claims": """
        claim_id bigint, src_claim_id string, source_system_id bigint, received_date_key bigint,
        service_date_key bigint, billing_provider_id bigint, service_location_id bigint,
        rendering_provider_id bigint, attending_provider_id bigint, referring_provider_id bigint,
        payer_key bigint, billed_amount decimal(12,2)""",
    "card_activity": """
        txn_id bigint, provider_id bigint, merchant_name string, acceptor string,
        auth_status string, pymt_amt decimal(12,2), yearmonth int, received_at timestamp_ntz""",
    "providers": """
        provider_id bigint, npi string, tax_id string,
        registry struct<provider_name: string, entity_type_code: string>,
        monitor_ids array<struct<source_system_id: bigint, case_provider_id: string>>,
        bank_accounts array<struct<entity_type: string, bank_id: string>>,
        products array<struct<product_line_id: bigint, status_id: bigint, enabled: boolean,
                              last_modified: timestamp_ntz>>""",
    "stored_alerts": f"store string, {ALERT_SCHEMA}, snap_cre_dt date",
    "company_matrix": f"""
        company_id string, company_name string,
        {", ".join(f"{name} {data_type}" for name, data_type in ACCOUNT_FIELD_TYPES.items())}""",
    "contact_matrix": f"""
        contactid string, accountid string, create_date timestamp_ntz, firstname string,
        lastname string, title string,
        {", ".join(f"{name} {data_type}" for name, data_type in CONTACT_FIELD_TYPES.items())}""",
    "crm_mirror": f"""
        id string, object_type string, isdeleted boolean, masterrecordid string,
        systemmodstamp timestamp_ntz,
        {", ".join(f"{name}__c string" for name in CONTACT_FIELD_TYPES | ACCOUNT_FIELD_TYPES)}""",
    "update_queue": f"""
        update_id bigint, accountid string, contactid string,
        {", ".join(f"{name} string" for name in CONTACT_FIELD_TYPES)},
        row_cre_dt timestamp_ntz, row_cre_usr_id string, committed_at timestamp_ntz""",
    "response_log": """
        update_id bigint, request_json string, response_status int, response_json string,
        row_cre_dt timestamp_ntz, row_cre_usr_id string""",
    "catalog_objects": """
        origin string, object_level string, database_name string, schema_name string,
        table_name string, column_name string, content_definition string, table_type string,
        table_owner string, deleted timestamp_ntz""",
    "freight_parcels": """
        parcel_id bigint, recorded_at timestamp_ntz, doc_type string, depot_id bigint,
        dest_area string, service string, ship_date date, weight_grams int, own_shipper boolean,
        customer_charge decimal(12,2)""",
    "freight_routes": """
        route_id bigint, depot_id bigint, dest_area string, valid_from date, zone_nbr int""",
    "freight_tariffs": """
        tariff_id bigint, service string, zone_nbr int, max_grams int, price decimal(12,2)""",
    "landed_files": "file_path string, load_timestamp timestamp_ntz, content string",
    "ref_codes": """
        code_set string, code bigint, name string, date_value date,
        feed struct<app: string, target_db: string, target_schema: string, url: string>,
        watch struct<npi: string, tax_id: string>,
        mail struct<email_list: string, cc_list: string, bcc_list: string, subject: string>""",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored in `data_dir` as `<name>.parquet` files or folders."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the table as a file stream that picks up new files as they arrive."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        # Use a glob pattern so the path can be either a folder or a single file.
        return reader.schema(SCHEMAS[name]).parquet(self.path(f"{{{name}}}"))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
