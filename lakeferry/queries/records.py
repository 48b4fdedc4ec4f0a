"""Queries over fetched ERP records: current state, data quality and financial reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.clock import timestamp_ntz_lit
from lakeferry.jobs.current import RecordTable
from lakeferry.queries.inputs import NOW, QueryInputs
from lakeferry.reports import finance, hierarchies, records

FIRST_BUILD_UNTIL = datetime(2024, 3, 1)


def entity_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-state table, upsert later deliveries, and return the result."""
    inputs = QueryInputs(spark, data_dir)
    responses = inputs.responses()
    table = RecordTable(spark, f"{inputs.scratch}/records")
    is_initial_load = F.col("received_at") < timestamp_ntz_lit(FIRST_BUILD_UNTIL)
    table.upsert(responses.where(is_initial_load))
    table.upsert(responses.where(~is_initial_load))
    return table.read().drop("requested_at")


def entity_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field-level changes between fetches of a record, flagging silent changes."""
    return records.field_changes(QueryInputs(spark, data_dir).responses())


def flatten_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested references of all current records into one joinable table."""
    inputs = QueryInputs(spark, data_dir)
    return records.flatten_references(inputs.responses(), inputs.read("entity_columns"))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced records that were never delivered, so that they can be fetched."""
    return records.dangling_references(QueryInputs(spark, data_dir).responses())


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find response fields that are silently dropped because the schemas do not declare them."""
    inputs = QueryInputs(spark, data_dir)
    return records.undeclared_fields(inputs.responses(), inputs.read("entity_columns"))


def proposed_entity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose column definitions for the undeclared fields that delivery currently drops."""
    inputs = QueryInputs(spark, data_dir)
    return records.proposed_columns(inputs.responses(), inputs.read("entity_columns"))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's open invoice amounts by aging bucket."""
    return finance.receivables_aging(
        QueryInputs(spark, data_dir).responses(), NOW.date()
    )


def customer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices, credit memos and payments with a running balance per customer and currency."""
    return finance.customer_ledger(QueryInputs(spark, data_dir).responses())


def vendor_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered and billed amounts per vendor and month."""
    return finance.vendor_monthly_spend(QueryInputs(spark, data_dir).responses())


def workorder_billing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile replicated work orders with the ERP invoices they reference."""
    inputs = QueryInputs(spark, data_dir)
    workorders = inputs.current_workorders("invoice_no", "amount")
    return finance.reconcile_billing(workorders, inputs.responses())


def supervisor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each employee's reporting chain to its root, flagging cycles and missing supervisors."""
    return hierarchies.supervisor_chains(QueryInputs(spark, data_dir).responses())


def subsidiary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up invoice totals through the subsidiary hierarchy."""
    return hierarchies.subsidiary_rollup(QueryInputs(spark, data_dir).responses())


def purchase_order_approvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest approver in the approval chain whose limit covers each purchase order."""
    return hierarchies.purchase_order_approvers(
        QueryInputs(spark, data_dir).responses()
    )
