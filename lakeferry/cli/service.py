"""Subcommands that extract records from the REST service and deliver them to entity tables."""

import json
from argparse import ArgumentParser, Namespace
from datetime import date
from pathlib import Path
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakeferry.cli.arguments import (
    add_job_subcommand,
    print_outcomes,
    print_report,
    seconds,
)
from lakeferry.functions.clock import utc_now
from lakeferry.jobs import catalog, extraction
from lakeferry.jobs.delivery import OUTPUT, EntityStore
from lakeferry.jobs.nightly import run_nightly_ingestion
from lakeferry.jobs.widening import widen_entities
from lakeferry.operators.conversion import entity_schemas
from lakeferry.operators.frames import union_all
from lakeferry.plans.requests import after_filter
from lakeferry.schemas import SCHEMAS
from lakeferry.settings import RATE_LIMIT, RATE_PERIOD
from lakeferry.sinks.partitioned import DAILY_PARTITIONS, HOURLY_PARTITIONS
from lakeferry.sources.http import HttpService
from lakeferry.sources.oauth import Credentials
from lakeferry.streaming.delivery import deliver_stream


def add_jobs(subparsers) -> None:
    parser = add_job_subcommand(subparsers, extract)
    parser.add_argument("entities", nargs="+", metavar="ENTITY")
    _add_run_options(parser)

    parser = add_job_subcommand(subparsers, nightly, "store", "schemas")
    parser.add_argument("--entity", help="the one entity to extract (default: all)")
    parser.add_argument(
        "--database", required=True, help="the catalog database to refresh"
    )
    parser.add_argument(
        "--hourly", action="store_true", help="partition by hour of arrival"
    )
    _add_run_options(parser)

    parser = add_job_subcommand(subparsers, deliver, "store", "schemas", "checkpoint")
    parser.add_argument(
        "--responses", required=True, metavar="PATH", help="fetched responses"
    )
    parser.add_argument("--entity", help="the one entity to deliver (default: all)")
    parser.add_argument(
        "--continuous", action="store_true", help="flush per minute or 64 MB"
    )
    parser.add_argument(
        "--hourly", action="store_true", help="partition by hour of arrival"
    )

    parser = add_job_subcommand(subparsers, repair, "store", "schemas")
    parser.add_argument(
        "--hourly", action="store_true", help="the store is partitioned by hour"
    )

    parser = add_job_subcommand(subparsers, widen, "store", "schemas")
    parser.add_argument(
        "--responses", required=True, metavar="PATH", help="fetched responses"
    )
    parser.add_argument("--entity", help="the one entity to widen (default: all)")
    parser.add_argument(
        "--database", required=True, help="the catalog database to refresh"
    )
    parser.add_argument(
        "--hourly", action="store_true", help="the store is partitioned by hour"
    )

    add_job_subcommand(subparsers, recrawl, "store").add_argument(
        "--database", required=True
    )


def extract(spark: SparkSession, options: Namespace) -> bool:
    """List and fetch the records of entities from the REST service, and retry failures."""
    service = _create_service(spark, options)
    runs_df = union_all(
        [
            service.runs(entity, **_get_run_kwargs(options))
            for entity in options.entities
        ]
    )
    return _print_summary(extraction.extract(service, runs_df, options.output))


def nightly(spark: SparkSession, options: Namespace) -> bool:
    """Extract entities, delivering their records while fetching, and refresh the catalog."""
    targets = _create_store(spark, options), options.output, options.database
    service = _create_service(spark, options)
    return _print_summary(
        run_nightly_ingestion(
            service, *targets, entity=options.entity, **_get_run_kwargs(options)
        )
    )


def deliver(spark: SparkSession, options: Namespace) -> bool:
    """Convert fetched responses to their declared schemas and append them to the entity tables."""
    store = _create_store(spark, options)
    stop_event = Event() if options.continuous else None
    deliver_stream(
        options.responses, store, options.checkpoint, options.entity, stop_event
    )
    return True


def repair(spark: SparkSession, options: Namespace) -> bool:
    """Deliver the quarantined documents without the columns that don't fit."""
    print_report(
        _create_store(spark, options).repair().groupBy("entity", "column_name").count()
    )
    return True


def widen(spark: SparkSession, options: Namespace) -> bool:
    """Add the fields that the declarations drop to the entity tables, for all past records too."""
    responses_df = spark.read.schema(SCHEMAS["api_responses"]).parquet(
        options.responses
    )
    store = _create_store(spark, options)
    return print_outcomes(
        widen_entities(store, responses_df, options.database, options.entity)
    )


def recrawl(spark: SparkSession, options: Namespace) -> bool:
    """Register the entity tables and their partitions afresh in Spark's catalog."""
    return print_outcomes(
        catalog.recrawl(spark, f"{options.store}/{OUTPUT}", options.database)
    )


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--url", required=True, help="the address that entity names are added to"
    )
    parser.add_argument(
        "--credentials", required=True, type=Path, help="JSON file with the tokens"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="folder for the responses"
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in UTC"
    )
    parser.add_argument(
        "--fullload", help="1 for all records (default: those modified yesterday)"
    )
    parser.add_argument(
        "--after", type=date.fromisoformat, help="all records modified after a day"
    )
    parser.add_argument(
        "--limit", type=int, default=RATE_LIMIT, help="requests per period"
    )
    parser.add_argument(
        "--period", type=seconds, default=RATE_PERIOD, metavar="SECONDS"
    )


def _create_service(spark: SparkSession, options: Namespace) -> HttpService:
    credentials = Credentials(**json.loads(options.credentials.read_text()))
    return HttpService(
        spark, options.url, credentials, limit=options.limit, period=options.period
    )


def _get_run_kwargs(options: Namespace) -> dict:
    return {
        "run_date": options.run_date or utc_now().date(),
        "fullload": options.fullload,
        "query_filter": after_filter(F.lit(options.after)) if options.after else None,
    }


def _print_summary(result: extraction.ExtractionResult) -> bool:
    return all(
        run.outcome in ("complete", "empty") for run in print_report(result.summary())
    )


def _create_store(spark: SparkSession, options: Namespace) -> EntityStore:
    schemas = entity_schemas(spark.read.parquet(options.schemas))
    return EntityStore(
        spark,
        options.store,
        schemas,
        HOURLY_PARTITIONS if options.hourly else DAILY_PARTITIONS,
    )
