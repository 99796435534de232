"""Declared schemas of the billing tables and a lazy catalog that reads them.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reading with the declared
schema skips footer inference and fails fast when a column changes type; every read is
lazy, so filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

_S, _L, _I, _B, _D, _T = StringType(), LongType(), IntegerType(), BooleanType(), DateType(), TimestampNTZType()


def _schema(*cols) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in cols])


SCHEMAS: dict[str, StructType] = {
    "claims": _schema(
        ("authorization_number", _S), ("rx_id", _S), ("prescription_reference_number", _S),
        ("fill_number", _I), ("number_of_refills", _I), ("bin_number", _S),
        ("process_control_number", _S), ("group_id", _S), ("network_reimbursement_id", _S),
        ("npi", _L), ("claim_date_of_service", _D), ("valid_from", _T), ("valid_to", _T),
        ("product_id", _L), ("quantity_dispensed", DecimalType(12, 4)), ("days_supply", _I),
        ("dispense_as_written", _S), ("transaction_code", _S),
        ("basis_of_reimbursement_determination_resp", _S), ("total_paid_response", _L),
        ("ingredient_cost_paid_resp", _L), ("dispensing_fee_paid_resp", _L),
        ("patient_pay_resp", _L), ("usual_and_customary_charge", _L),
        ("percentage_sales_tax_amount_paid", _L), ("amount_of_copay", _L), ("fill_status", _S),
        ("transaction_response_status", _S), ("correlation_id", _S), ("fill_correlation_id", _S),
        ("cardholder_id", _S),
    ),
    "processing_fees": _schema(
        ("rx_id", _S), ("valid_from", _T), ("pbm_fee", DecimalType(10, 2)),
        ("erx_fee", DecimalType(10, 2)), ("processor_fee", DecimalType(10, 2)),
    ),
    "cardholders": _schema(("cardholder_id", _S), ("partner", _S), ("created_date", _D)),
    "pharmacy_history": _schema(
        ("npi", _L), ("chain_code", _S), ("chain_name", _S), ("state_abbreviation", _S),
        ("ncpdp", _S), ("is_in_network", _B), ("valid_from", _T), ("valid_to", _T),
    ),
    "drug_history": _schema(
        ("ndc", _L), ("multi_source_code", _S), ("name_type_code", _S), ("is_otc", _B),
        ("nadac_is_generic", _B), ("drug_name", _S), ("valid_from", _T), ("valid_to", _T),
    ),
    "drug_attributes": _schema(
        ("ndc", _L), ("dea_class_code", _S), ("route_of_administration", _S), ("valid_from", _T), ("valid_to", _T),
    ),
    "price_history": _schema(
        ("price_bin", _S), ("ndc", _L), ("awp", DecimalType(18, 4)), ("wac", DecimalType(18, 4)),
        ("nadac", DecimalType(18, 4)), ("gpi_nadac", DecimalType(18, 4)), ("valid_from", _T),
        ("valid_to", _T),
    ),
    "drug_lists": _schema(
        ("list_name", _S), ("ndc", _L), ("reason", _S), ("valid_from", _T), ("valid_to", _T),
    ),
    "chain_rates": _schema(
        ("chain_name", _S), ("bin_number", _S), ("partner", _S), ("state_abbreviation", _S),
        ("contract_name", _S), ("program_name", _S), ("drug_type", _S), ("price_basis", _S),
        ("days_supply_from", _I), ("days_supply_to", _I), ("target_rate", DecimalType(7, 3)),
        ("dfer_target_rate", DecimalType(9, 4)), ("admin_fee_rate", DecimalType(9, 4)),
        ("valid_from", _T), ("valid_to", _T),
    ),
    "pharmacy_price_groups": _schema(("npi", _L), ("price_group", _S), ("valid_from", _T), ("valid_to", _T)),
    "price_group_drugs": _schema(
        ("price_group", _S), ("ndc", _L), ("mac_price", DecimalType(18, 4)), ("valid_from", _T), ("valid_to", _T),
    ),
    "pharmacy_stores": _schema(("npi", _L), ("store_number", _S)),
    "promotion_cards": _schema(("cardholder_id", _S), ("enrolled_date", _D)),
    "pos_config": _schema(
        ("ndc", _L), ("brand_channel_name", _S), ("payout_type", _S), ("payout_price", _L),
        ("default_quantity", DecimalType(12, 4)), ("min_quantity", DecimalType(12, 4)),
        ("max_quantity", DecimalType(12, 4)), ("min_ds", _I), ("max_ds", _I),
        ("valid_from", _T), ("valid_to", _T),
    ),
    "pos_feed": _schema(
        ("claim_id", _S), ("claim_reference_id", _S), ("claim_status", _S),
        ("claim_timestamp", _T), ("date_filled", _S), ("ndc", _L), ("channel", _S),
        ("drug_quantity", DecimalType(12, 4)), ("drug_days_supply", _I),
        ("plan_pay", DecimalType(18, 2)), ("copay_amount", DecimalType(18, 2)),
        ("source_file", _S),
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Catalog:
    """Name-to-DataFrame mapping over one folder of tables.

    Tables are read lazily on first use and remembered, so every operator of one job
    shares the same scan node. ``overrides`` replaces a table by any DataFrame with the
    same columns (a staged extract, a test fixture).
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None:
                raise KeyError(f"table {name!r} is not supplied")
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def memo(self, name: str, build):
        """A derived frame built once per catalog (e.g. a resolved dimension or the rate card)."""
        key = f"__memo__{name}"
        if key not in self._tables:
            self._tables[key] = build()
        return self._tables[key]

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A copy of this catalog with ``name`` replaced by ``df``."""
        other = Catalog(self.spark, self.root, dict(self._tables))
        other._tables[name] = df
        return other

    claims = property(lambda self: self.table("claims"))
    processing_fees = property(lambda self: self.table("processing_fees"))
    cardholders = property(lambda self: self.table("cardholders"))
    pharmacy_history = property(lambda self: self.table("pharmacy_history"))
    drug_history = property(lambda self: self.table("drug_history"))
    price_history = property(lambda self: self.table("price_history"))
    drug_lists = property(lambda self: self.table("drug_lists"))
    chain_rates = property(lambda self: self.table("chain_rates"))
    pos_config = property(lambda self: self.table("pos_config"))
    pos_feed = property(lambda self: self.table("pos_feed"))
