"""End-to-end nightly ingestion: list, fetch and deliver records, then refresh the catalog."""

from datetime import date

from pyspark.sql import Column, DataFrame

from lakeferry.jobs.catalog import recrawl
from lakeferry.jobs.delivery import EntityStore
from lakeferry.jobs.extraction import ExtractionResult, extract
from lakeferry.operators.frames import union_all
from lakeferry.sources.service import Service


def run_nightly_ingestion(
    service: Service,
    store: EntityStore,
    output: str,
    database: str,
    run_date: date,
    fullload: str | None = None,
    entity: str | None = None,
    query_filter: Column | None = None,
) -> ExtractionResult:
    """Ingest one or all declared entities for `run_date` using `ingest_runs`."""
    runs = [
        service.runs(name, run_date, fullload, query_filter)
        for name in store.entities(entity)
    ]
    return ingest_runs(service, union_all(runs), store, output, database)


def ingest_runs(
    service: Service, runs: DataFrame, store: EntityStore, output: str, database: str
) -> ExtractionResult:
    """Extract to `output`, delivering each chunk as it is committed, then recrawl `database`.

    An interrupted job is safe to rerun: it fetches only records that it hasn't stored yet, and the
    store skips duplicates.
    """

    def deliver(calls: DataFrame) -> None:
        store.deliver(calls).or_raise()

    extraction = extract(service, runs, output, pass_on=deliver)
    recrawl(store.spark, store.output, database).or_raise()
    return extraction
