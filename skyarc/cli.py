"""Keep a store of flight segments, answer request files from it, and run the ready-made jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyarc import catalog, schemas
from skyarc.ingest import loading, maintenance
from skyarc.ingest.routes import stored_routes
from skyarc.requests import replay, stale
from skyarc.requests.parsing import check_requests
from skyarc.session import build_session
from skyarc.sources.line_files import read_lines
from skyarc.sources.store import Store
from skyarc.sources.tables import MissingInputError, read_existing, read_table
from skyarc.streaming.requests import ingest_requests, serve_requests
from skyarc.streaming.runner import StreamRunner, read_parquet_stream


def init(args: argparse.Namespace) -> None:
    """Empty the store's segment table, and optionally load its airports and cities."""
    store = Store(build_session(), args.store)
    if args.places:
        store.airports.replace(read_table(store.spark, args.places, "airports"))
        store.cities.replace(read_table(store.spark, args.places, "cities"))
    print(loading.initialise(store))


def ingest(args: argparse.Namespace) -> None:
    """Store the flights of request files, without answering their reads."""
    store, airports, _ = _open_store(args)
    replay.load_request_files(store, args.requests, airports, args.tag)
    _merge_batches(store)


def append(args: argparse.Namespace) -> None:
    """Store a table of itineraries, and keep the tables of flown and of touching routes current."""
    store = Store(build_session(), args.store)
    loading.append_flights(
        store,
        read_existing(store.spark, args.itineraries, "itineraries"),
        args.airports,
    )
    _merge_batches(store)


def answer(args: argparse.Namespace) -> None:
    """Run request files against the store, and print the folder of their response lines."""
    store, airports, cities = _open_store(args)
    if not store.segments.find(args.tag):
        requests = check_requests(
            replay.read_request_files(store, args.requests, args.tag), airports, cities
        )
        run_all = (
            replay.run_files_strictly if args.stop_on_error else replay.run_requests
        )
        run_all(store, requests, airports, cities, args.tag)
        _merge_batches(store)
    written = (
        store.responses.find(args.tag) if args.tag else store.responses.batches()[-1]
    )
    if not written:
        raise MissingInputError(
            f"The tag {args.tag} belongs to a load, which has no responses."
        )
    print(written.path)


def reissue(args: argparse.Namespace) -> None:
    """Answer again the reads of request files that their later flights have changed, and print the lines' folder."""
    store = Store(build_session(), args.store)
    log = read_lines(store.spark, args.requests).withColumnRenamed("request_no", "seq")
    store.publish(
        "changed_answers", stale.reissue(store, log, args.airports, args.cities)
    )
    print(store.reissues.batches()[-1].path)


def serve(args: argparse.Namespace) -> None:
    """Answer the request log that arrives in a folder as Parquet files, one after another in seq order."""
    store, airports, cities = _open_store(args)
    runner = StreamRunner(store, args.interval)
    lines = read_parquet_stream(store.spark, schemas.REQUEST_LOG, args.inbox)
    if args.flights_only:
        ingest_requests(runner, lines, airports).awaitTermination()
    else:
        serve_requests(runner, lines, airports, cities).awaitTermination()


def compact(args: argparse.Namespace) -> None:
    """Rewrite the store's segments as one batch, without the legs that were stored twice."""
    store = Store(build_session(), args.store)
    maintenance.compact(store)
    stored_routes(store)


def export(args: argparse.Namespace) -> None:
    """Dump the store's segments as flight requests, and print the folder of those files."""
    store = Store(build_session(), args.store)
    maintenance.export_requests(store.segments.read(), store.exports)
    print(store.exports.batches()[-1].path)


def jobs(_args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in catalog.jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run a ready-made job over some tables, and write its result to a new folder as Parquet."""
    job = catalog.jobs()[args.job]
    options = (
        {"store_dir": args.store}
        if "store_dir" in inspect.signature(job).parameters
        else {}
    )
    job(build_session(), args.data, **options).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except MissingInputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    return 0


def _open_store(args: argparse.Namespace) -> tuple[Store, DataFrame, DataFrame]:
    """The store, with the airports and cities that the options name, or else with its own."""
    store = Store(build_session(), args.store)
    if not (args.airports or store.airports.batches()):
        raise MissingInputError(
            f"The store at {args.store} has no airports. Use --airports, or init --places."
        )
    airports = (
        read_existing(store.spark, args.airports, "airports")
        if args.airports
        else store.airports.read()
    )
    cities = (
        read_existing(store.spark, args.cities, "cities")
        if args.cities
        else store.cities.read()
    )
    return store, airports, cities


def _merge_batches(store: Store) -> None:
    for table in (store.segments, store.touches, store.quarantine, store.outcomes):
        table.merge()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyarc", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, **positionals: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for name, meaning in positionals.items():
            options.add_argument(name, help=meaning)
        return options

    store = "the store's folder"
    requests = "a JSON-lines file, or a folder of them that is taken in name order"
    places = {
        kind: f"the catalog name or the path of the {kind}' table"
        for kind in ("airports", "cities")
    }
    add(init, store=store).add_argument(
        "--places", help="a folder or catalog:NAMESPACE with airports and cities"
    )
    loader = add(ingest, store=store, requests=requests)
    loader.add_argument("--tag", help="a name under which a repeat loads nothing")
    add(
        append,
        store=store,
        itineraries="the catalog name or the path of their table",
        airports=places["airports"],
    )
    answering = add(answer, store=store, requests=requests)
    answering.add_argument(
        "--stop-on-error",
        action="store_true",
        help="stop each file at its first faulty line",
    )
    answering.add_argument(
        "--tag",
        help="a name under which a repeat writes only what an earlier try did not",
    )
    add(reissue, store=store, requests=requests, **places)
    server = add(serve, store=store, inbox="the folder to watch")
    server.add_argument(
        "--interval",
        help="keep running and look this often, such as '1 minute'; else stop when done",
    )
    server.add_argument(
        "--flights-only",
        action="store_true",
        help="store the flights and answer no reads",
    )
    for options in (loader, answering, server):
        for kind, meaning in places.items():
            options.add_argument(
                f"--{kind}", help=f"{meaning}; by default the store's own"
            )
    add(compact, store=store)
    add(export, store=store)
    add(jobs)
    runner = add(run)
    runner.add_argument(
        "job",
        choices=catalog.jobs(),
        metavar="job",
        help="a name from the 'jobs' command",
    )
    runner.add_argument("data", help="the folder of input tables, or catalog:NAMESPACE")
    runner.add_argument("output", help="the folder to create")
    runner.add_argument(
        "--store",
        help="the store for a job that keeps tables; by default a throwaway one",
    )
    return parser
