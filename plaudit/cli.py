"""Command-line interface for running built-in queries and managing a store fed by a review topic."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from plaudit import queries, schemas
from plaudit.drops.summaries import ModelSummaries
from plaudit.jobs import dashboards, maintenance
from plaudit.jobs.consumer import Consumer
from plaudit.operators import messages
from plaudit.session import build_session
from plaudit.settings import Batching, Credibility, DropRule, Flushing
from plaudit.sources import topics
from plaudit.sources.database import Database
from plaudit.sources.store import RESULT_TABLES, Store
from plaudit.streaming import sinks

# Each dataclass field becomes a CLI option, e.g. threshold_pct is set with --threshold-pct.
_SETTINGS_CLASSES = {"batching": Batching, "credibility": Credibility, "rule": DropRule}
_SCHEDULE_SETTINGS_CLASSES = {"flushing": Flushing}
_IMPORT_ARGUMENT_OPTIONS = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def list_queries(_: Arguments) -> None:
    """List the built-in queries."""
    for name, query in queries.get_query_registry().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def run_query(arguments: Arguments) -> None:
    """Run a built-in query on an archive, and show or save its result."""
    query = queries.get_query_registry()[arguments.query]
    signature = inspect.signature(query)
    store_param = "store" if "store" in signature.parameters else "output"
    options = {
        store_param: arguments.store,
        "products": arguments.product,
        "model": arguments.model,
    }
    query_kwargs = {
        name: value for name, value in options.items() if value
    } | _parse_settings(arguments)
    try:
        signature.bind_partial(**query_kwargs)
    except TypeError as error:
        raise SystemExit(f"{arguments.query}: {error}") from None
    if "model" in signature.parameters and not arguments.model:
        raise SystemExit(
            f"{arguments.query} needs --model; plaudit.models.offline has stand-ins"
        )
    if "summary_model" in signature.parameters:
        query_kwargs["summary_model"] = arguments.summary_model or arguments.model

    _output_result(
        query(build_session(arguments.master), arguments.archive, **query_kwargs),
        arguments,
    )


def init_store(arguments: Arguments) -> None:
    """Create the four result tables if they do not exist, or truncate them with --reset."""
    _open_store(arguments).set_up(reset=arguments.reset)


def consume(arguments: Arguments) -> None:
    """Consume a review topic and keep the store's result tables up to date."""
    consumer = _build_consumer(arguments)
    spark = consumer.store.spark
    if arguments.kafka:
        stream = topics.read_kafka_stream(spark, arguments.kafka, arguments.topic)
    else:
        stream = topics.read_folder_stream(
            spark, arguments.folder, schemas.REVIEW_MESSAGES
        )
    if arguments.once:
        sinks.run_once(consumer, stream)
        return
    flushing = _parse_settings(arguments, _SCHEDULE_SETTINGS_CLASSES).get(
        "flushing", Flushing()
    )
    with sinks.running(consumer, stream, flushing=flushing) as active_queries:
        active_queries.await_any()


def retry(arguments: Arguments) -> None:
    """Retry reviews the model failed to score. Stop the consumer first: a store is single-writer."""
    print(f"{_build_consumer(arguments).retry(arguments.label).count()} reviews scored")


def replay(arguments: Arguments) -> None:
    """Store quarantined messages that are valid under a newer catalogue. Stop the consumer first."""
    store = _open_store(arguments)
    outcomes = maintenance.replay_quarantine(store, _read_catalogue(store, arguments))
    outcomes.groupBy("outcome").count().orderBy("outcome").show()


def compact(arguments: Arguments) -> None:
    """Compact each table and list the directories that can be deleted. Stop the consumer first."""
    for path in maintenance.compact(_open_store(arguments)):
        print(path)


def report(arguments: Arguments) -> None:
    """Show or save one dashboard report, computed directly from the store's result tables."""
    _output_result(
        dashboards.report(_open_store(arguments), arguments.report, arguments.product),
        arguments,
    )


def refresh(arguments: Arguments) -> None:
    """Publish all dashboard reports from the store's result tables."""
    store = _open_store(arguments)
    dashboards.refresh(store, dashboards.Tables.of(store), arguments.product).show(
        truncate=False
    )


def publish(arguments: Arguments) -> None:
    """Send a Parquet table of reviews to Kafka in the topic's wire format."""
    reader = build_session(arguments.master).read.schema(schemas.REVIEWS)
    encoded = messages.encode(reader.parquet(arguments.reviews))
    topics.publish_to_kafka(encoded, arguments.kafka, arguments.topic)


def _build_parser() -> Parser:
    parser = Parser(prog="plaudit", description="Product review analytics on Spark.")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable[[Arguments], None]) -> Parser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", list_queries)
    _add_query_arguments(add_command("run", run_query))

    init_parser = _add_store_arguments(add_command("init", init_store))
    init_parser.add_argument("--reset", action="store_true", help="empty the tables")

    consume_parser = _add_consumer_arguments(add_command("consume", consume))
    source_group = consume_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", metavar="SERVERS")
    source_group.add_argument(
        "--folder", help="folder in which Parquet files of messages appear"
    )
    consume_parser.add_argument("--topic", default=topics.DEFAULT_TOPIC)
    consume_parser.add_argument(
        "--once", action="store_true", help="take what is there and end"
    )
    _add_settings_arguments(consume_parser, _SCHEDULE_SETTINGS_CLASSES)

    retry_parser = _add_consumer_arguments(add_command("retry", retry))
    retry_parser.add_argument(
        "--label", required=True, help="name of the run; repeat it to resume"
    )

    _add_catalogue_argument(_add_store_arguments(add_command("replay", replay)))
    _add_store_arguments(add_command("compact", compact))

    report_parser = _add_product_filter_argument(
        _add_store_arguments(add_command("report", report))
    )
    _add_output_arguments(report_parser).add_argument(
        "report", choices=dashboards.REPORTS, metavar="report"
    )

    _add_product_filter_argument(_add_store_arguments(add_command("refresh", refresh)))

    publish_parser = add_command("publish", publish)
    publish_parser.add_argument("reviews")
    publish_parser.add_argument("--kafka", metavar="SERVERS", required=True)
    publish_parser.add_argument("--topic", default=topics.DEFAULT_TOPIC)
    return parser


def _add_query_arguments(parser: Parser) -> None:
    parser.add_argument("query", choices=queries.get_query_registry(), metavar="query")
    parser.add_argument("archive", help="folder with a <table>.parquet per input table")
    parser.add_argument(
        "--store", help="folder of the tables that the query writes or serves"
    )
    parser.add_argument(
        "--model", **_IMPORT_ARGUMENT_OPTIONS, help="Model for a query that calls one"
    )
    parser.add_argument(
        "--summary-model",
        **_IMPORT_ARGUMENT_OPTIONS,
        help="another Model for alert summaries",
    )
    _add_settings_arguments(_add_product_filter_argument(_add_output_arguments(parser)))


def _add_output_arguments(parser: Parser) -> Parser:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --save"
    )
    return parser


def _add_catalogue_argument(parser: Parser) -> Parser:
    parser.add_argument("--catalogue", required=True, help="Parquet table of products")
    return parser


def _add_product_filter_argument(parser: Parser) -> Parser:
    parser.add_argument(
        "--product", action="append", help="only this product; may be repeated"
    )
    return parser


def _add_store_arguments(parser: Parser) -> Parser:
    parser.add_argument("store", help="folder of the store")
    parser.add_argument("--jdbc-url", help="database that mirrors the result tables")
    parser.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with user and password"
    )
    for spec in RESULT_TABLES:
        option = f"--{spec.name.replace('_', '-')}-batch"
        parser.add_argument(
            option, type=int, metavar="ROWS", help="rows per database insert"
        )
    return parser


def _add_consumer_arguments(parser: Parser) -> Parser:
    parser.add_argument(
        "--model",
        **_IMPORT_ARGUMENT_OPTIONS,
        required=True,
        help="Model that scores reviews",
    )
    parser.add_argument(
        "--summary-model",
        **_IMPORT_ARGUMENT_OPTIONS,
        help="another Model for alert summaries",
    )
    return _add_settings_arguments(
        _add_catalogue_argument(_add_store_arguments(parser))
    )


def _add_settings_arguments(
    parser: Parser, classes: Mapping[str, type] = _SETTINGS_CLASSES
) -> Parser:
    for name, settings_cls in classes.items():
        group = parser.add_argument_group(
            name, inspect.getdoc(settings_cls).splitlines()[0]
        )
        for field in dataclasses.fields(settings_cls):
            option = f"--{field.name.replace('_', '-')}"
            group.add_argument(
                option, type=type(field.default), help=f"default {field.default}"
            )
    return parser


def _parse_settings(
    arguments: Arguments, classes: Mapping[str, type] = _SETTINGS_CLASSES
) -> dict[str, Any]:
    """Build a settings object for each group that has at least one option set."""
    provided = {
        name: value for name, value in vars(arguments).items() if value is not None
    }
    settings = {}
    for name, settings_cls in classes.items():
        if (
            overridden := {field.name for field in dataclasses.fields(settings_cls)}
            & provided.keys()
        ):
            settings[name] = settings_cls(
                **{option: provided[option] for option in overridden}
            )
    return settings


def _open_store(arguments: Arguments) -> Store:
    spark = build_session(arguments.master)
    if not arguments.jdbc_url:
        return Store(spark, arguments.store)
    properties = arguments.jdbc_properties and json.loads(
        arguments.jdbc_properties.read_text()
    )
    batch_sizes = {
        spec.name: size
        for spec in RESULT_TABLES
        if (size := vars(arguments)[f"{spec.name}_batch"])
    }
    database = Database(spark, arguments.jdbc_url, properties, batch_sizes=batch_sizes)
    return Store(spark, arguments.store, database)


def _read_catalogue(store: Store, arguments: Arguments) -> DataFrame:
    return store.spark.read.schema(schemas.PRODUCTS).parquet(arguments.catalogue)


def _output_result(result: DataFrame, arguments: Arguments) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=40)


def _build_consumer(arguments: Arguments) -> Consumer:
    store = _open_store(arguments)
    catalogue = _read_catalogue(store, arguments)
    summariser = ModelSummaries(arguments.summary_model or arguments.model)
    return Consumer(
        store, catalogue, arguments.model, summariser, **_parse_settings(arguments)
    )
