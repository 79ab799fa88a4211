"""Reading the feed's tables and its schema contract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS, payload_name


@dataclass(frozen=True)
class ContractColumn:
    order_id: int
    type: str
    column_name: str

    @property
    def payload_name(self) -> str:
        return payload_name(self.column_name)


@dataclass(frozen=True)
class Contract:
    """The expected columns of a delivery, in position order."""

    columns: tuple[ContractColumn, ...]
    source_name: str = "file_schema_contract"

    @property
    def names(self) -> list[str]:
        return [c.column_name for c in self.columns]

    @property
    def payload_names(self) -> list[str]:
        return [c.payload_name for c in self.columns]

    def __len__(self) -> int:
        return len(self.columns)


def contract_scan(contract_table: DataFrame) -> DataFrame:
    """The contract's rows ordered by position: ``order_id, type, column_name``."""
    return contract_table.select(
        F.col("order_id").cast("int").alias("order_id"), "type", "column_name"
    ).orderBy("order_id")


def load_contract(contract_table: DataFrame, source_name: str = "file_schema_contract") -> Contract:
    """Bring the contract to the driver as the load layout.

    The contract is configuration with one row per expected column.
    """
    rows = contract_scan(contract_table).collect()
    cols = tuple(ContractColumn(int(r.order_id), r.type, r.column_name) for r in rows)
    positions = [c.order_id for c in cols]
    if positions != list(range(len(cols))):
        raise ValueError(f"contract positions must be 0..n-1 without gaps, got {positions}")
    return Contract(cols, source_name)


def bronze_scan(bronze: DataFrame) -> DataFrame:
    """All bronze rows as stored, in table column order; nothing is filtered."""
    return bronze.select(*BRONZE_COLUMNS)
