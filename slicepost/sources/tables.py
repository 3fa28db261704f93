"""Schema definitions for all tables.

No table enforces a primary key, so every job must handle duplicate rows and duplicate IDs.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, schema and column metadata.

    ``defaults`` holds SQL defaults for columns a load may omit; ``notes`` holds column comments.
    The int columns in ``may_be_wide`` are widened to bigint if the stored table uses that type.
    """

    name: str
    comment: str
    fields: list[StructField]
    defaults: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, str] = field(default_factory=dict)
    may_be_wide: Collection[str] = ()

    def resized(self, bigint_columns: Collection[str]) -> "Table":
        """Return a copy with the given ``may_be_wide`` columns as bigint and the others as int."""
        type_overrides = {
            name: BIGINT if name in bigint_columns else INT for name in self.may_be_wide
        }
        fields = [
            StructField(c.name, type_overrides.get(c.name, c.dataType), c.nullable)
            for c in self.fields
        ]
        return replace(self, fields=fields)

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [column.name for column in self.fields if not column.nullable]


BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
KPI_VALUES = MapType(STRING, DOUBLE)


def required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


RECIPIENTS = Table(
    "recipient_config",
    "Who gets which report, with which filter and in which format",
    [
        required("recipient_id", BIGINT),
        required("recipient_name", STRING),
        required("email", STRING),
        required("company", STRING),
        required("region", STRING),
        required("report_type", STRING),
        optional("filter_column", STRING),
        optional("filter_value", STRING),
        optional("filters", STRING),
        required("format", STRING),
        required("is_active", BOOLEAN),
        optional("updated_at", TIMESTAMP),
    ],
    defaults={"is_active": "true", "updated_at": "current_timestamp()"},
    notes={
        "recipient_id": "Names the subscription in requests and in the audit log; not enforced",
        "recipient_name": "The person whom the report's heading addresses",
        "email": "Where the mail goes; a live run sends only if the allow-list has it",
        "company": "The organisation shown beside the person's name",
        "region": "Where the person is based; it selects no rows",
        "report_type": "The name of the registered report to build",
        "filter_column": "The source column that a run by column compares",
        "filter_value": "The exact text that selects the report's rows",
        "filters": "JSON conditions that a run by filters applies together",
        "format": "CSV and Excel add that attachment; any other gets the body alone",
        "is_active": "Whether runs serve this row",
        "updated_at": "When the row was created or loaded",
    },
)

PORTFOLIOS = Table(
    "portfolio_data",
    "Balances by region, client, portfolio type and month",
    [
        required("region", STRING),
        required("client_name", STRING),
        required("portfolio_type", STRING),
        required("total_cases", INT),
        required("total_outstanding_eur", DOUBLE),
        required("collected_eur", DOUBLE),
        required("collection_rate", DOUBLE),
        required("avg_days_to_collect", INT),
        required("month_date", DATE),
    ],
    notes={
        "region": "The market that the standard run slices by",
        "client_name": "The creditor whose debts are collected",
        "portfolio_type": "The kind of debt",
        "total_cases": "Cases that were open in the month",
        "total_outstanding_eur": "What was still owed, in euros",
        "collected_eur": "What came in, in euros; negative after refunds",
        "collection_rate": "The collected share as reported, meant to lie from 0 to 1",
        "avg_days_to_collect": "The mean wait for a payment, in days",
        "month_date": "The first day of the month that the figures cover",
    },
)

COLLECTIONS = Table(
    "collection_report",
    "Collection results by region and month",
    [
        required("region", STRING),
        required("month_date", DATE),
        required("new_cases", INT),
        required("closed_cases", INT),
        required("total_collected_eur", DOUBLE),
        required("recovery_rate", DOUBLE),
        required("avg_resolution_days", INT),
        required("top_performer", STRING),
    ],
    notes={
        "region": "The market that the standard run slices by",
        "month_date": "The first day of the month that the figures cover",
        "new_cases": "Cases opened during the month",
        "closed_cases": "Cases ended during the month, whenever they were opened",
        "total_collected_eur": "What came in during the month, in euros",
        "recovery_rate": "The recovered share as reported, meant to lie from 0 to 1",
        "avg_resolution_days": "The mean life of a closed case, in days",
        "top_performer": "The agent with the month's best result",
    },
)

AUDIT_LOG = Table(
    "delivery_audit_log",
    "One row per delivery attempt, only ever appended to",
    [
        required("delivery_id", STRING),
        required("recipient_id", BIGINT),
        required("recipient_name", STRING),
        required("email", STRING),
        required("report_type", STRING),
        optional("region_filter", STRING),
        required("format", STRING),
        optional("row_count", INT),
        optional("file_size_bytes", INT),
        required("status", STRING),
        optional("error_message", STRING),
        required("delivered_at", TIMESTAMP),
        optional("execution_duration_ms", INT),
    ],
    notes={
        "delivery_id": "The run's time and the recipient's id",
        "recipient_id": "The subscription that was served, which may since be deleted",
        "recipient_name": "The person's name at the time",
        "email": "The address at the time",
        "report_type": "The report that was asked for",
        "region_filter": "The filter value at the time",
        "format": "The format that was asked for",
        "row_count": "Rows in the whole report; 0 if it could not be made",
        "file_size_bytes": "Bytes of body and attachment; 0 after a failure",
        "status": "How the attempt ended: SUCCESS, FAILED, DRY_RUN or SKIPPED",
        "error_message": "The first 500 characters of a failure's cause",
        "delivered_at": "The time of the attempt, in whole seconds",
        "execution_duration_ms": "How long the sender took; 0 if nothing was sent",
    },
    may_be_wide=("row_count", "file_size_bytes"),
)

# The audit log as created by a run, with bigint row count and file size columns.
WIDE_AUDIT_LOG = AUDIT_LOG.resized(AUDIT_LOG.may_be_wide)

# Recipient columns that an admin request can set.
EDITABLE_COLUMNS = [
    name for name in RECIPIENTS.columns if name not in ("recipient_id", "updated_at")
]

REQUESTS = Table(
    "recipient_requests",
    "Requested changes to recipients; rows that share a request_id are copies",
    [
        required("request_id", BIGINT),
        required("requested_at", TIMESTAMP),
        required("action", STRING),
        optional("recipient_id", BIGINT),
        *(
            optional(name, RECIPIENTS.schema[name].dataType)
            for name in EDITABLE_COLUMNS
        ),
    ],
)

PORTFOLIO_FEED = Table(
    "portfolio_feed",
    "Unchecked portfolio lines; rows that share a line_id are copies",
    [
        required("line_id", BIGINT),
        required("sent_at", TIMESTAMP),
        *(optional(name, STRING) for name in PORTFOLIOS.columns),
    ],
)

LIVE_ADDRESS_ALLOWLIST = Table(
    "live_addresses",
    "The only addresses that a live run sends to",
    [required("email", STRING), optional("approved_at", TIMESTAMP)],
)

MAIL_REJECTIONS = Table(
    "mail_rejections",
    "Addresses that the mail service refuses, with its reply",
    [required("email", STRING), required("error_text", STRING)],
)

MAILING_LISTS = Table(
    "mailing_lists",
    "Addresses that forward to mailboxes or to other lists",
    [required("list_address", STRING), required("member_address", STRING)],
)

SUPPLIERS = Table(
    "supplier",
    "Suppliers that get a statement",
    [required("s_suppkey", BIGINT), optional("s_name", STRING)],
)

ORDER_LINES = Table(
    "lineitem",
    "Order lines, as far as a supplier statement shows them",
    [
        required("l_orderkey", BIGINT),
        optional("l_partkey", BIGINT),
        optional("l_suppkey", BIGINT),
        optional("l_linenumber", INT),
        optional("l_quantity", DOUBLE),
        optional("l_extendedprice", DOUBLE),
        optional("l_discount", DOUBLE),
        optional("l_shipdate", TimestampNTZType()),
    ],
)
