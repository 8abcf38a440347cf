"""Column layouts of the landing and clean event tables.

The landing feed carries ten generic attribute slots whose meaning depends on
the event's category, plus eight fixed columns. The clean table has named
attribute columns instead of slots. Every operator takes these lists as
parameters; the names below are the healthcare preset used by the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The ten generic slots of a landing row, in slot order 1..10.
SLOT_COLUMNS = [f"event_attr{n}" for n in range(1, 11)]

# Attribute columns of the clean table, in output order.
CLEAN_ATTRIBUTES = [
    "call_category", "inquiry_reason_description", "disposition_description",
    "origin", "location", "place_of_treatment", "drug_group_id",
    "gpi_drug_class_description", "generic_name", "rx_cost", "brand_name",
    "net_paid_amount", "cob", "ndc_id", "status_code", "diagnosis",
    "gpi_drug_group6_id", "gpi_drug_group8_id", "charge_amount",
    "pay_day_supply_count", "member_responsible_amount", "claim_tier",
    "drug_group_description",
]

# Fixed landing columns that pass through the reshape unchanged.
FIXED_COLUMNS = [
    "Days", "PAY_DAY_SUPPLY_CNT", "PAYABLE_QTY", "MME", "DRUG_TYPE",
    "Specialty", "Specialty2", "Specialty3",
]

# Clean columns stored as 16-bit integers by the legacy preset.
SMALLINT_COLUMNS = [
    "Days", "PAY_DAY_SUPPLY_CNT", "PAYABLE_QTY", "pay_day_supply_count",
    "charge_amount", "rx_cost", "net_paid_amount", "member_responsible_amount",
]

# Money columns; the decimal preset keeps their cents.
MONEY_COLUMNS = ["rx_cost", "net_paid_amount", "charge_amount", "member_responsible_amount"]

# The 20 event columns of a landing row, and the lineage columns added on landing.
EVENT_COLUMNS = ["id", "event_descr", *SLOT_COLUMNS, *FIXED_COLUMNS]
LINEAGE_COLUMNS = ["source_file", "landed_at"]
LANDING_COLUMNS = [*EVENT_COLUMNS, *LINEAGE_COLUMNS]

KEY_COLUMN = "event_descr"
CATEGORY_COLUMN = "event_category"

# Every event column is text as a CSV reader without inference returns it.
EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_COLUMNS])
LANDING_SCHEMA = T.StructType(
    [*EVENT_SCHEMA.fields,
     T.StructField("source_file", T.StringType()),
     T.StructField("landed_at", T.TimestampNTZType())]
)


@dataclass(frozen=True)
class CleanLayout:
    """Shape of a clean table: identifying, attribute and fixed columns plus types.

    ``types`` maps a column to the Spark type it is cast to; every other column
    stays a string.
    """

    attributes: tuple[str, ...] = tuple(CLEAN_ATTRIBUTES)
    fixed: tuple[str, ...] = tuple(FIXED_COLUMNS)
    slots: tuple[str, ...] = tuple(SLOT_COLUMNS)
    id_column: str = "id"
    key_column: str = KEY_COLUMN
    category_column: str = CATEGORY_COLUMN
    types: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [self.id_column, self.key_column, self.category_column, *self.attributes, *self.fixed]

    @property
    def input_columns(self) -> list[str]:
        return [self.id_column, self.key_column, *self.slots, *self.fixed]


# The legacy preset: eight columns become smallint, so cents are truncated and
# any amount of 32768 or more becomes null (and 0 after the fill).
LEGACY_LAYOUT = CleanLayout(types={c: T.ShortType() for c in SMALLINT_COLUMNS})

# The exact-money preset: the four money columns become decimal(18,2).
DECIMAL_LAYOUT = CleanLayout(
    types={c: (T.DecimalType(18, 2) if c in MONEY_COLUMNS else T.ShortType()) for c in SMALLINT_COLUMNS}
)

# The reshape alone: every column stays text.
TEXT_LAYOUT = CleanLayout(types={})
