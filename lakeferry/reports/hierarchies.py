"""Employee, subsidiary and work order hierarchy reports, supporting arbitrary depth and cycles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import money_sum
from lakeferry.operators.documents import current_records, number_at, text_at
from lakeferry.operators.hierarchy import (
    find_roots,
    rollup_totals,
    find_nearest_covering_ancestor,
)
from lakeferry.reports.finance import base_currency_total
from lakeferry.operators.skew import salted_join
from lakeferry.sinks.scratch import materialize


def supervisor_chains(responses: DataFrame) -> DataFrame:
    """Classify each employee's reporting chain as rooted, broken (missing supervisor) or cyclic."""
    employees = materialize(
        _hierarchy_nodes(responses, "employee", parent=text_at("supervisor.id"))
    )
    root_flags = employees.select(
        F.col("node").alias("top"), F.isnull("parent").alias("rooted")
    )
    has_cycle = F.col("looped")
    chain_state = (
        F.when(has_cycle, "loop").when(F.col("rooted"), "rooted").otherwise("broken")
    )
    return (
        find_roots(employees)
        .join(root_flags, "top")
        .select(
            F.col("node").alias("employee_id"),
            F.col("parent").alias("supervisor_id"),
            chain_state.alias("chain_state"),
            F.when(~has_cycle, F.col("top")).alias("top_id"),
            F.col("depth").cast("int"),
        )
    )


def subsidiary_rollup(responses: DataFrame) -> DataFrame:
    """Return each subsidiary's direct invoice total and the rollup including its descendants."""
    direct_totals = (
        current_records(
            responses,
            ["invoice"],
            node=text_at("subsidiary.id"),
            value=base_currency_total(),
        )
        .groupBy("node")
        .agg(
            F.count("*").alias("family_invoices"), F.sum("value").alias("family_amount")
        )
    )
    subsidiaries = materialize(
        _hierarchy_nodes(responses, "subsidiary", parent=text_at("parent.id"))
        .join(direct_totals, "node", "left")
        .fillna(0)
        .withColumn("family_size", F.lit(1))
    )
    return (
        rollup_totals(subsidiaries, ["family_size", "family_invoices", "family_amount"])
        .join(
            subsidiaries.select("node", F.col("family_amount").alias("own_amount")),
            "node",
        )
        .withColumnRenamed("node", "subsidiary_id")
        .select(
            "subsidiary_id",
            "family_size",
            "own_amount",
            "family_invoices",
            "family_amount",
        )
    )


def purchase_order_approvers(responses: DataFrame) -> DataFrame:
    """Find each purchase order's nearest approver above the requester with a sufficient limit."""
    employees = _hierarchy_nodes(
        responses,
        "employee",
        parent=F.coalesce(
            text_at("purchaseOrderApprover.id"), text_at("supervisor.id")
        ),
        capacity=number_at("purchaseOrderApprovalLimit"),
    )
    orders = current_records(
        responses,
        ["purchaseorder"],
        need=number_at("total"),
        start=text_at("employee.id"),
    )
    return find_nearest_covering_ancestor(materialize(employees), orders).select(
        F.col("record_id").alias("order_id"),
        F.col("need").alias("total"),
        F.col("start").alias("requester_id"),
        F.col("found").alias("approver_id"),
        F.col("hops").cast("int"),
    )


def workorder_families(workorders: DataFrame) -> DataFrame:
    """Group current work orders into connected components by their parent links.

    Each component's `family_id` is its minimum work order ID.
    """
    nodes = workorders.withColumnsRenamed(
        {"workorder_id": "node", "parent_id": "parent"}
    )
    members = find_roots(materialize(nodes.select("node", "parent", "amount")))
    families = members.groupBy("top").agg(
        F.min("node").alias("family_id"),
        F.count("*").alias("family_size"),
        money_sum("amount").alias("family_amount"),
    )
    return salted_join(members, families, ["top"], "node").select(
        F.col("node").alias("workorder_id"), "family_id", "family_size", "family_amount"
    )


def _hierarchy_nodes(responses: DataFrame, entity: str, **fields: Column) -> DataFrame:
    records = current_records(responses, [entity], **fields)
    return records.select(F.col("record_id").alias("node"), *fields)
