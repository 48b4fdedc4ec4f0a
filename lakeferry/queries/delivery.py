"""Delivery of fetched JSON to typed, partitioned entity tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.jobs.catalog import recrawl
from lakeferry.jobs.delivery import RESPONSE_ID, EntityStore
from lakeferry.jobs.nightly import ingest_runs
from lakeferry.jobs.widening import widen_entities
from lakeferry.operators.calls import succeeded
from lakeferry.operators.cells import CELLS, non_null_cells, count_non_null_values
from lakeferry.operators.frames import column_counts, union_all, read_and_union_tables
from lakeferry.queries.inputs import QueryInputs
from lakeferry.sinks.partitioned import DAILY_PARTITIONS, HOURLY_PARTITIONS
from lakeferry.streaming.delivery import deliver_stream

INVOICE_FIELDS = (
    """id tranid trandate duedate lastmodifieddate memo total amountremaining
    exchangerate tobeemailed status currency entity links""".split()
)
CUSTOMER_FIELDS = (
    """id companyname email lastmodifieddate balance creditlimit daysoverdue
    isinactive subsidiary addressbook""".split()
)
PAYMENT_FIELDS = "id tranid trandate payment unapplied cleared undepfunds".split()

_CRAWLED_SCHEMA = """entity string, column_name string, data_type string, is_partition boolean,
    filled_rows bigint, partition_count bigint"""
_DELIVERED_SCHEMA = (
    f"entity string, {RESPONSE_ID} bigint, arrival_day date, filled_columns int"
)


def nightly_entity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all entities, refresh the catalog, and count outcomes by entity and arrival day."""
    store, tables = _deliver_and_crawl(QueryInputs(spark, data_dir))
    schema = ", ".join(f"{name} string" for name in ("entity", *DAILY_PARTITIONS))
    delivered = read_and_union_tables(
        spark, lambda entity: spark.table(tables[entity]), tables, schema
    )
    error_type = F.col("error_type")
    return (
        union_all([delivered, store.read_errors()])
        .groupBy("entity", *DAILY_PARTITIONS)
        .agg(
            F.count_if(error_type.isNull()).alias("delivered"),
            F.count_if(error_type == "misfit").alias("misfits"),
            F.count_if(error_type == "malformed").alias("malformed"),
            F.count_if(error_type.isin("http", "connection")).alias("failed_calls"),
        )
    )


def extract_and_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all extractions with concurrent delivery and return each listed record's outcome."""
    inputs = QueryInputs(spark, data_dir)
    service = inputs.service()
    store = inputs.entity_store()
    runs = service.all_runs().where(F.col("entity").isin(store.entities()))
    records = ingest_runs(
        service, runs, store, f"{inputs.scratch}/calls", inputs.database
    ).records

    successful_response_id = F.when(succeeded(), F.col(RESPONSE_ID)).alias(RESPONSE_ID)
    listed = records.select("run_id", "record_id", "entity", successful_response_id)
    delivered = read_and_union_tables(
        spark, partial(_read_delivered_rows, store), store.entities(), _DELIVERED_SCHEMA
    )
    errors = store.read_errors().select(
        RESPONSE_ID, F.col("error_type").alias("outcome")
    )
    outcomes = union_all([errors, delivered.withColumn("outcome", F.lit("delivered"))])
    joined = listed.join(outcomes.drop("entity"), RESPONSE_ID, "left").fillna(
        {"outcome": "unfetched"}
    )
    return joined.select(*listed.columns, "outcome", "arrival_day", "filled_columns")


def widen_entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all entities, backfill dropped fields as new columns, and return their values."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.entity_store()
    store.deliver(inputs.responses()).or_raise()
    added_columns = widen_entities(
        store, inputs.responses(), inputs.database
    ).or_raise()

    def read_with_added_cells(entity: str) -> DataFrame:
        stored_names = dict(
            zip(store.columns(entity), store.stored_names(store.columns(entity)))
        )
        cells = non_null_cells(
            {name: F.col("row")[stored_names[name]] for name in added_columns[entity]}
        )
        return _read_delivered_rows(store, entity).withColumn("cells", cells)

    return read_and_union_tables(
        spark,
        read_with_added_cells,
        added_columns,
        f"{_DELIVERED_SCHEMA}, cells {CELLS}",
    ).select(
        RESPONSE_ID,
        "entity",
        "arrival_day",
        "filled_columns",
        F.col("cells.name").alias("added_columns"),
        F.col("cells.val").alias("added_values"),
    )


def deliver_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver invoices partitioned by arrival day and return their main columns."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.entity_store()
    store.deliver(inputs.responses(), "invoice").or_raise()
    return store.read("invoice").select(RESPONSE_ID, *INVOICE_FIELDS, *DAILY_PARTITIONS)


def deliver_customers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver customers partitioned by arrival hour and return their main columns."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.entity_store(HOURLY_PARTITIONS)
    store.deliver(inputs.responses(), "customer").or_raise()
    return store.read("customer").select(
        RESPONSE_ID, *CUSTOMER_FIELDS, *HOURLY_PARTITIONS
    )


def buffered_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payment delivery stream over all available input and return the output table."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.entity_store()
    entity = "customerpayment"
    checkpoint = f"{inputs.scratch}/checkpoint"
    deliver_stream(inputs.path("api_responses"), store, checkpoint, entity)
    return store.read(entity).select(
        RESPONSE_ID,
        *PAYMENT_FIELDS,
        F.col("customer.id").alias("customer_id"),
        *DAILY_PARTITIONS,
    )


def delivery_error_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undeliverable responses in their error folders and return the stored rows."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.entity_store()
    store.quarantine(inputs.responses())
    return store.read_errors().select(
        RESPONSE_ID, "entity", "error_type", "folder", "url", "body"
    )


def repair_misfit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine schema mismatches, deliver them without invalid columns, and list those columns."""
    inputs = QueryInputs(spark, data_dir)
    store = inputs.entity_store()
    store.quarantine(inputs.responses(), "misfit")
    return store.repair().select(
        RESPONSE_ID, "column_name", "entity", "record_id", "declared_type", "found_kind"
    )


def recrawl_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all entities, rebuild the catalog from the files, and describe each table's columns."""
    _, tables = _deliver_and_crawl(QueryInputs(spark, data_dir))

    def describe_table(entity: str) -> DataFrame:
        partitions = spark.sql(f"SHOW PARTITIONS {tables[entity]}").collect()
        partition_columns = [
            segment.partition("=")[0] for segment in partitions[0].partition.split("/")
        ]
        return column_counts(spark.table(tables[entity]).drop(RESPONSE_ID)).withColumns(
            {
                "is_partition": F.col("column_name").isin(partition_columns),
                "partition_count": F.lit(len(partitions)).cast("bigint"),
            }
        )

    return read_and_union_tables(spark, describe_table, tables, _CRAWLED_SCHEMA)


def _deliver_and_crawl(inputs: QueryInputs) -> tuple[EntityStore, dict[str, str]]:
    store = inputs.entity_store()
    store.deliver(inputs.responses()).or_raise()
    return store, recrawl(inputs.spark, store.output, inputs.database).or_raise()


def _read_delivered_rows(store: EntityStore, entity: str) -> DataFrame:
    """Read each record as a `row` struct, with its arrival day and non-null declared column count."""
    return store.read(entity).select(
        RESPONSE_ID,
        F.make_date(*DAILY_PARTITIONS).alias("arrival_day"),
        count_non_null_values(store.stored_names(store.schemas[entity])).alias(
            "filled_columns"
        ),
        F.struct("*").alias("row"),
    )
