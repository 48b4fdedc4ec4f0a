"""Financial reports on current ERP records. Missing or wrongly typed values are read as null."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import MONEY, money_sum, zero_if_null, sum_if
from lakeferry.operators.documents import (
    RECORD_KEY,
    current_records,
    date_at,
    number_at,
    text_at,
)
from lakeferry.operators.ordered import with_running_sum
from lakeferry.sinks.scratch import materialize


def base_currency_total() -> Column:
    """Convert a document's total to the base currency."""
    return zero_if_null(number_at("total")) * F.coalesce(
        number_at("exchangeRate"), F.lit(1)
    )


def receivables_aging(responses: DataFrame, as_of_date: date) -> DataFrame:
    """Sum open invoice amounts into aging buckets per customer and currency."""
    invoices = current_records(
        responses,
        ["invoice"],
        customer_id=text_at("entity.id"),
        currency=text_at("currency.refName"),
        remaining=number_at("amountRemaining", MONEY),
        days_late=F.datediff(F.lit(as_of_date), date_at("dueDate")),
    )
    remaining = F.col("remaining")
    days_late = F.col("days_late")
    buckets = {
        "not_due": days_late <= 0,
        "days_1_30": days_late.between(1, 30),
        "days_31_60": days_late.between(31, 60),
        "days_61_90": days_late.between(61, 90),
        "days_over_90": days_late > 90,
        "undated": days_late.isNull(),
    }
    return (
        invoices.where(remaining > 0)
        .groupBy("customer_id", "currency")
        .agg(
            F.count("*").alias("invoices"),
            money_sum(remaining).alias("open_amount"),
            *(
                money_sum(F.when(cond, remaining)).alias(name)
                for name, cond in buckets.items()
            ),
        )
        .join(_company_names(responses, "customer"), "customer_id", "left")
        .select(
            "customer_id",
            "currency",
            "company_name",
            "invoices",
            "open_amount",
            *buckets,
        )
    )


def customer_ledger(responses: DataFrame) -> DataFrame:
    """List invoices, credit memos and payments with a running balance per customer and currency."""
    entity = F.col("entity")
    total = number_at("total", MONEY)
    payer_id = F.when(entity == "customerpayment", text_at("customer.id"))
    entries = current_records(
        responses,
        ["invoice", "creditmemo", "customerpayment"],
        customer_id=payer_id.otherwise(text_at("entity.id")),
        currency=text_at("currency.refName"),
        tran_date=date_at("tranDate"),
        amount=F.when(entity == "invoice", total).otherwise(-total),
    )
    entries = materialize(entries.dropna(subset=["customer_id", "tran_date", "amount"]))
    partition_by = ["customer_id", "currency"]
    order_by = ["tran_date", *RECORD_KEY]
    return with_running_sum(entries, partition_by, order_by, F.col("amount"), "balance")


def vendor_monthly_spend(responses: DataFrame) -> DataFrame:
    """Aggregate purchase orders and bills by vendor and month, in the base currency."""
    purchases = current_records(
        responses,
        ["purchaseorder", "vendorbill"],
        vendor_id=text_at("entity.id"),
        month=F.date_format(date_at("tranDate"), "yyyy-MM"),
        value=base_currency_total(),
    )
    is_order = F.col("entity") == "purchaseorder"
    metrics = {
        "order_count": F.count_if(is_order),
        "ordered": sum_if(is_order, "value"),
        "bill_count": F.count_if(~is_order),
        "billed": sum_if(~is_order, "value"),
    }
    vendors = _company_names(responses, "vendor").withColumnRenamed(
        "company_name", "vendor_name"
    )
    return (
        purchases.where(F.isnotnull("month"))
        .groupBy("vendor_id", "month")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(vendors, "vendor_id", "left")
        .select("vendor_id", "month", "vendor_name", *metrics)
    )


def reconcile_billing(workorders: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile current work orders with invoices on the trimmed, case-insensitive invoice number.

    Both sides are aggregated by invoice number first to avoid a many-to-many join.
    """
    invoice_no = F.upper(F.trim("invoice_no")).alias("invoice_no")
    work_totals = (
        workorders.where(F.trim("invoice_no") != "")
        .groupBy(invoice_no)
        .agg(F.count("*").alias("workorders"), money_sum("amount").alias("work_amount"))
    )
    invoices = current_records(
        responses,
        ["invoice"],
        invoice_no=text_at("tranId"),
        subtotal=number_at("subtotal", MONEY),
    )
    invoice_totals = invoices.groupBy(invoice_no).agg(
        F.count("*").alias("invoices"), money_sum("subtotal").alias("invoiced_amount")
    )
    finding = (
        F.when(F.col("invoices") == 0, "no_invoice")
        .when(F.col("invoices") > 1, "several_invoices")
        .when(F.col("invoiced_amount") == F.col("work_amount"), "equal")
        .otherwise("differs")
    )
    return (
        work_totals.join(invoice_totals, "invoice_no", "left")
        .fillna(0)
        .withColumn("finding", finding)
    )


def _company_names(responses: DataFrame, entity: str) -> DataFrame:
    companies = current_records(
        responses, [entity], company_name=text_at("companyName")
    )
    return companies.select(F.col("record_id").alias(f"{entity}_id"), "company_name")
