"""Adapters that expose the platform's tables as job sources and sinks."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeferry.jobs.delivery import EntityStore
from lakeferry.operators.changelog import (
    build_change_log,
    current_rows,
    select_log_columns,
)
from lakeferry.operators.conversion import entity_schemas
from lakeferry.plans.lake import data_files
from lakeferry.plans.requests import parse_pages
from lakeferry.schemas import SCHEMAS, WORKORDER_KEY
from lakeferry.sinks.files import unique_name
from lakeferry.sinks.partitioned import DAILY_PARTITIONS
from lakeferry.sinks.raw_table import RawTable
from lakeferry.sinks.scratch import materialize, scratch_folder
from lakeferry.sinks.table import Table
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.exported_lake import ExportedLake
from lakeferry.sources.parquet_lake import ParquetLake
from lakeferry.sources.service import RecordedService
from lakeferry.sources.tables import Tables

# Date range and export timestamp of the input tables, and the recorded service's base URL.
FIRST_DAY = date(2024, 2, 15)
LAST_DAY = date(2024, 3, 15)
NOW = datetime(2024, 3, 16)
SERVICE_URL = "https://erp.example/record/v1"

WORKORDERS = "WORKORDERS"

# Source tables excluded from this deployment's sync; matched case-insensitively.
SYNC_DENY_LIST = (
    "remote_vendors",
    "remote_purchase_codes",
    "remote_users",
    "remote_purchase_lines",
    "images",
    "files",
    "tracking_events",
    "print_history",
    "devices",
    "fulltext",
    "projected_sales",
    "calendar_events",
    "export_history",
    "db_backups",
    "dashboard_tracking",
)

# Lake folders excluded from compaction and backfill; matched exactly.
MAINTENANCE_DENY_LIST = ("ETL_CAR_TEST_V4", "ETL_TEST_SHIP_V4", "images")


class QueryInputs(Tables):
    """Input tables for a single query, with a dedicated scratch folder for its output."""

    @cached_property
    def scratch(self) -> str:
        return scratch_folder(self.spark, "query")

    @cached_property
    def database(self) -> str:
        """A unique database name for this query in the session catalog."""
        return unique_name("query").replace("-", "_")

    def table(self, name: str) -> Table:
        """Return a new output table in the scratch folder."""
        return Table(self.spark, f"{self.scratch}/{name}")

    def data_files(self) -> DataFrame:
        return data_files(self.read("lake_files"))

    def lake(self) -> ExportedLake:
        """Return the lake backed by the `lake_files` and `lake_rows` exports."""
        return ExportedLake(
            self.read("lake_files"), self.read("lake_rows"), f"{self.scratch}/lake"
        )

    def new_lake(self) -> ParquetLake:
        """Return the initially empty Parquet lake in the scratch folder."""
        return ParquetLake(self.spark, f"{self.scratch}/lake")

    def warehouse(self, *seed_tables: str) -> Warehouse:
        """Return a warehouse with its catalog, loaders, history or rows seeded from named tables."""
        warehouse = Warehouse(self.spark, f"{self.scratch}/warehouse")
        target_tables = {
            "warehouse_loaders": warehouse.loaders,
            "load_history": warehouse.history,
            "workorder_raw": warehouse.table(WORKORDERS),
        }
        for name in seed_tables:
            if name == "warehouse_columns":
                warehouse.import_catalog(self.read(name))
            else:
                target_tables[name].adopt(
                    self.path(name), StructType.fromDDL(SCHEMAS[name])
                )
        return warehouse

    def raw_workorders(self) -> RawTable:
        """Return a raw table seeded from `workorder_raw`. Writes do not modify the input."""
        return self.warehouse("workorder_raw").table(WORKORDERS)

    def workorder_log(self) -> DataFrame:
        return build_change_log(
            self.read("workorder_snapshot"), self.read("workorder_changes")
        )

    def current_workorders(self, *columns: str) -> DataFrame:
        return current_rows(
            select_log_columns(self.workorder_log(), WORKORDER_KEY, columns),
            WORKORDER_KEY,
        )

    def responses(self) -> DataFrame:
        return self.read("api_responses")

    def pages(self) -> DataFrame:
        """Return the service's list responses, materialized so they are parsed only once."""
        return materialize(
            parse_pages(self.read("api_pages").drop("requested_at", "http_status"))
        )

    def service(
        self, match_on: Sequence[str] = ("run_id", "record_id")
    ) -> RecordedService:
        recordings = self.read("api_pages"), self.read("api_responses")
        return RecordedService(*recordings, SERVICE_URL, match_on)

    def entity_store(
        self, partition_columns: Sequence[str] = DAILY_PARTITIONS
    ) -> EntityStore:
        """Return an empty store for the entities declared in `entity_columns`."""
        schemas = entity_schemas(self.read("entity_columns"))
        return EntityStore(self.spark, self.scratch, schemas, partition_columns)
