"""Feed contracts: the declared, ordered field list of every landing feed and bronze table.

Each schema is declared once here and used by the readers, the sinks and the staging projections.
Landing fields bind by position, so the order of each tuple is the file order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Usage records (charging records from the serving gateways): 47 text fields in file order,
# then event_date, which narrow files omit.
USAGE_TEXT_FIELDS: tuple[str, ...] = (
    "record_type", "network_initiated_pdp_context", "imsi", "msisdn", "imei", "charging_id",
    "ggsn_pgw_address", "sgsn_sgw_address", "ms_nw_capability", "pdp_pdn_type",
    "served_pdp_address", "dynamic_address_flag", "access_point_name_ni",
    "record_sequence_number", "record_sequence_number_meg", "node_id", "local_sequence_number",
    "charging_characteristics", "record_opening_time", "duration", "rat_type",
    "cause_for_record_closing", "diagnostic", "volume_uplink", "volume_downlink", "total_volume",
    "lac_or_tac", "ci_or_eci", "rac", "rnc_unsent_data_volume", "req_alloc_ret_priority",
    "neg_alloc_ret_priority", "req_traffic_class", "neg_traffic_class", "qci",
    "req_max_bitrate_uplink", "req_max_bitrate_downlink", "req_guar_bitrate_uplink",
    "req_guar_bitrate_downlink", "neg_max_bitrate_uplink", "neg_max_bitrate_downlink",
    "neg_guar_bitrate_uplink", "neg_guar_bitrate_downlink", "mccmnc", "country_name",
    "input_filename", "output_filename",
)
AUDIT_FIELDS: tuple[str, str] = ("rec_created", "rec_updated")
USAGE_BRONZE_FIELDS: tuple[str, ...] = USAGE_TEXT_FIELDS + ("event_date",) + AUDIT_FIELDS

# Billing extracts, in file order.
CUSTOMER_ACCOUNT_FIELDS: tuple[str, ...] = (
    "customer_id", "customer_id_high", "custcode", "cstype", "csactivated", "csdeactivated",
    "customer_dealer", "cslevel", "prgcode", "tmcode", "billcycle", "cscurbalance", "csclimit",
    "birthdate", "cssex", "passportno", "cslanguage", "marketing_flag", "csentdate", "csmoddate",
    "rec_version", "flg_error", "error_desc", "stg_record_load_date",
)
CONTACT_FIELDS: tuple[str, ...] = (
    "customer_id", "ccseq", "cctitle", "ccfname", "cclname", "ccstreet", "ccstreetno", "cccity",
    "cczip", "cccountry", "cctn", "ccemail", "ccbill", "ccentdate", "ccmoddate",
    "stg_record_load_date",
)
CONTRACT_FIELDS: tuple[str, ...] = (
    "co_id", "customer_id", "type", "co_signed", "co_activated", "co_status", "co_status_date",
    "tmcode", "plcode", "dealer_id", "co_entdate", "rec_version", "stg_record_load_date",
)
CONTRACT_SERVICE_FIELDS: tuple[str, ...] = (
    "co_id", "sncode", "seqno", "spcode", "cs_status", "cs_activ_date", "cs_deactiv_date", "dn_id",
    "main_dirnum", "cs_request", "rec_version", "stg_record_load_date",
)
SERVICE_CATALOG_FIELDS: tuple[str, ...] = ("sncode", "des", "shdes", "snind", "rec_version")
SERVICE_PACKAGE_FIELDS: tuple[str, ...] = ("spcode", "des", "shdes", "sptype", "rec_version")
RATE_PLAN_FIELDS: tuple[str, ...] = (
    "tmcode", "vscode", "vsdate", "status", "des", "shdes", "plcode", "plmnname", "tmrc",
    "currency",
)
# The short contract-extract layout landed by the billing system's file export.
CONTRACT_EXTRACT_FIELDS: tuple[str, ...] = (
    "co_id", "customer_id", "type", "co_signed", "co_activated", "co_status", "co_status_date",
    "tmcode",
)

# Typed fields of the customer-account feed; they are parsed, then stored back as text.
CUSTOMER_INTEGER_FIELDS = ("customer_id", "customer_id_high")
CUSTOMER_DATE_FIELDS = (
    "csactivated", "csdeactivated", "birthdate", "csentdate", "csmoddate", "stg_record_load_date",
)
CUSTOMER_DECIMAL_FIELDS = ("tmcode", "cscurbalance", "csclimit", "cslanguage", "rec_version")


@dataclass(frozen=True)
class FeedContract:
    """How one landing feed is laid out.

    ``fields`` bind by position. ``min_fields`` lets trailing fields be optional (the usage feed
    arrives with 47 or 48 fields). ``typed`` maps a field to ``int``, ``date`` or ``decimal``
    (parsed, then stored as canonical text) or ``timestamp`` (parsed and stored as a timestamp).
    """

    name: str
    fields: tuple[str, ...]
    separator: str = ","
    header: bool = True
    quoted: bool = True
    min_fields: int | None = None
    typed: dict[str, str] = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def narrowest(self) -> int:
        return self.min_fields if self.min_fields is not None else self.width

    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f, T.StringType(), True) for f in self.fields])


USAGE_FEED = FeedContract(
    "usage_records", USAGE_TEXT_FIELDS + ("event_date",), separator=";", header=False,
    quoted=False, min_fields=len(USAGE_TEXT_FIELDS),
)
# The usage feed as exported in batches: ';'-separated CSV with quoting, no header, 48 fields,
# event_date as "yyyy-MM-dd HH:mm:ss" text.
USAGE_BATCH_FEED = FeedContract(
    "usage_batch", USAGE_TEXT_FIELDS + ("event_date",), separator=";", header=False,
    quoted=True, typed={"event_date": "timestamp"},
)
CUSTOMER_ACCOUNT_FEED = FeedContract(
    "cust_accounts", CUSTOMER_ACCOUNT_FIELDS,
    typed={**{f: "int" for f in CUSTOMER_INTEGER_FIELDS},
           **{f: "date" for f in CUSTOMER_DATE_FIELDS},
           **{f: "decimal" for f in CUSTOMER_DECIMAL_FIELDS}},
)
CONTACT_FEED = FeedContract("cust_contacts", CONTACT_FIELDS)
CONTRACT_FEED = FeedContract("contracts", CONTRACT_FIELDS)
CONTRACT_SERVICE_FEED = FeedContract("contract_services", CONTRACT_SERVICE_FIELDS)
SERVICE_CATALOG_FEED = FeedContract("service_catalog", SERVICE_CATALOG_FIELDS)
SERVICE_PACKAGE_FEED = FeedContract("service_packages", SERVICE_PACKAGE_FIELDS)
RATE_PLAN_FEED = FeedContract("rate_plans", RATE_PLAN_FIELDS)
CONTRACT_EXTRACT_FEED = FeedContract("contract_extract", CONTRACT_EXTRACT_FIELDS)

BILLING_FEEDS: dict[str, FeedContract] = {
    f.name: f for f in (
        CUSTOMER_ACCOUNT_FEED, CONTACT_FEED, CONTRACT_FEED, CONTRACT_SERVICE_FEED,
        SERVICE_CATALOG_FEED, SERVICE_PACKAGE_FEED, RATE_PLAN_FEED,
    )
}

# Staging projections: the columns each staged view exposes, per bronze table.
STAGED_COLUMNS: dict[str, tuple[str, ...]] = {
    "cust_accounts": CUSTOMER_ACCOUNT_FIELDS,
    "cust_contacts": CONTACT_FIELDS,
    "contracts": CONTRACT_FIELDS,
    "contract_services": CONTRACT_SERVICE_FIELDS,
    "service_catalog": SERVICE_CATALOG_FIELDS,
    "service_packages": SERVICE_PACKAGE_FIELDS,
    "rate_plans": RATE_PLAN_FIELDS,
    "usage_records": USAGE_BRONZE_FIELDS,
}

# Usage fact: output column <- bronze column.
FCT_DATA_MAPPING: tuple[tuple[str, str], ...] = (
    ("natural_key", "charging_id"),
    ("imsi_part_a", "imsi"),
    ("msisdn_part_a", "msisdn"),
    ("id_dim_local", "local_sequence_number"),
    ("volume_upload", "volume_uplink"),
    ("volume_download", "volume_downlink"),
    ("volume_total", "total_volume"),
    ("id_dim_antena", "lac_or_tac"),
    ("id_dim_operator", "mccmnc"),
    ("cdr_file_name", "output_filename"),
    ("rec_created", "rec_created"),
)
FCT_DATA_COLUMNS: tuple[str, ...] = tuple(out for out, _ in FCT_DATA_MAPPING)
