"""Command-line interface. Run `python -m starcast --help` to list the jobs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.evaluation import queries as evaluation_queries
from starcast.evaluation.reports import format_error_summary
from starcast.features import queries as feature_queries
from starcast.features.sides import SideTables
from starcast.models import queries as model_queries
from starcast.models.settings import PRESETS, BlendSettings
from starcast.plans import predict
from starcast.plans import queries as plan_queries
from starcast.plans.load import load_tables
from starcast.plans.resumable import STAGES, ResumableRun
from starcast.plans.serving import (
    ModelRegistry,
    promote_if_better,
    rescore,
    train_version,
)
from starcast.plans.store import BASE, FeatureStore
from starcast.recommend import queries as recommend_queries
from starcast.session import build_session
from starcast.sources import queries as source_queries
from starcast.sources.delivery import Delivery, locate_files, read_delivery
from starcast.sources.tables import open_dataset
from starcast.storage import files
from starcast.storage.outputs import overwrite_table
from starcast.streaming import features, ingest, scoring
from starcast.streaming.io import read_parquet_stream

QUERY_REGISTRY: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        source_queries,
        feature_queries,
        model_queries,
        recommend_queries,
        evaluation_queries,
        plan_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming jobs that depend only on their input streams, with the source tables for each.
TABLE_STREAMS = {
    "users": (features.keep_user_features, ["user_profiles"]),
    "tips": (features.keep_tip_counts, ["tips"]),
    "monthly-tips": (features.keep_monthly_tips, ["tips"]),
    "activity": (features.keep_business_activity, ["photos", "checkins"]),
    "ingest": (ingest.ingest_json, ["delivery_lines"]),
}

ARGUMENTS = {
    "folder": {"help": "folder of raw JSON-lines and CSV files"},
    "pairs": {"help": "CSV file of the pairs to score"},
    "tables": {"help": "folder of typed tables, as written by load"},
    "model": {"help": "folder of a saved blend"},
    "store": {"help": "folder of the feature store"},
    "work": {"help": "folder that keeps the finished stages"},
    "landing": {
        "help": "folder with one subfolder of arriving Parquet files per table"
    },
    "output": {"help": "where to write"},
    "name": {"help": "a new name; repeating one only completes what is missing"},
    "query": {
        "choices": QUERY_REGISTRY,
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": TABLE_STREAMS},
    "product": {"choices": ("features", "predictions", "errors")},
    "--model": {"help": "folder of a saved blend, for predictions and errors"},
    "--settings": {
        "help": f"a preset ({', '.join(PRESETS)}) or a JSON file of model settings"
    },
    "--rename": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("USUAL", "OWN"),
        "help": "the folder's own name for a file, as in: --rename train.csv ratings.csv",
    },
    "--quarantine": {"help": "set bad lines aside in this folder instead of stopping"},
    "--strict": {
        "action": "store_true",
        "help": "stop at a bad line or an absent file",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one file, not a folder of parts",
    },
    "--no-photos": {"action": "store_true", "help": "hold the photo feature at 0"},
    "--stop-after": {"choices": STAGES, "default": STAGES[-1]},
    "--every": {"help": 'keep running with this interval, as in "1 minute"'},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
}


def run_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a folder of raw files and write predictions for the given pairs to CSV."""
    run = predict.predict_folder(
        spark,
        args.folder,
        args.pairs,
        args.output,
        _load_settings(spark, args),
        names=dict(args.rename),
        quarantine=args.quarantine,
        single_file=args.single_file,
        use_photos=not args.no_photos,
    )
    print(format_error_summary(run.errors))


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw files into typed tables and show a line count reconciliation."""
    load_tables(_build_delivery(spark, args), args.tables).orderBy("file_name").show()


def run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the blended model on the ratings and save it."""
    predict.train_and_save(
        open_dataset(spark, args.tables), args.model, _load_settings(spark, args)
    )


def run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the requests with a saved blended model and write the predictions to CSV."""
    scored_df = predict.score_from_saved(open_dataset(spark, args.tables), args.model)
    run = predict.publish(scored_df, args.output, single_file=args.single_file)
    print(format_error_summary(run.errors))


def run_stages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and score in resumable stages; a restart runs only missing or stale stages."""
    run = ResumableRun(spark, args.tables, args.work, _load_settings(spark, args))
    print("Ran:", ", ".join(run.start(args.stop_after)) or "nothing")
    if args.stop_after == STAGES[-1]:
        print("Predictions:", run.predictions_csv())


def run_init_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Populate a feature store from typed tables."""
    store = FeatureStore(spark, args.store)
    dataset = open_dataset(spark, args.tables)
    store.merge(dataset, BASE)
    store.store_requests(dataset.requests)


def run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a raw delivery into a feature store, exactly once."""
    FeatureStore(spark, args.store).merge_delivery(
        _build_delivery(spark, args), args.name
    )


def run_retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model version on a feature store and promote it if it beats the serving model."""
    store = FeatureStore(spark, args.store)
    registry = ModelRegistry.of(store)
    train_version(store, registry, args.name, _load_settings(spark, args))
    promote_if_better(registry, args.name, store.request_features.read()).show()
    print("Serving:", registry.path(registry.serving()))


def run_rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a CSV of the serving model's predictions, scoring only requests that changed."""
    store = FeatureStore(spark, args.store)
    scored_df = rescore(store, ModelRegistry.of(store))
    run = predict.publish(scored_df, args.output, single_file=args.single_file)
    print(format_error_summary(run.errors))


def run_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from a stream of profiles, activity or raw lines."""
    job, tables = TABLE_STREAMS[args.job]
    streams = [_read_landing_stream(spark, args, table) for table in tables]
    job(*streams, args.output, args.every).awaitTermination()


def run_answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute features, predictions or running error metrics for a stream of requests."""
    requests_df = _read_landing_stream(spark, args, "score_requests")
    side_tables = SideTables.of(open_dataset(spark, args.tables))
    _start_scoring_stream(requests_df, side_tables, args).awaitTermination()


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, an experiment or an alternative predictor on typed tables."""
    query = QUERY_REGISTRY[args.query]
    use_settings = args.settings and "settings" in inspect.signature(query).parameters
    options = {"settings": _load_settings(spark, args)} if use_settings else {}
    result_df = query(spark, args.tables, **options)
    if args.output:
        overwrite_table(result_df, args.output)
    else:
        result_df.show(100, truncate=40)


COMMANDS = {
    "predict": (
        run_predict,
        "folder pairs output --settings --rename --quarantine --single-file --no-photos",
    ),
    "load": (run_load, "folder tables --rename --strict"),
    "train": (run_train, "tables model --settings"),
    "score": (run_score, "tables model output --single-file"),
    "stages": (run_stages, "tables work --settings --stop-after"),
    "init-store": (run_init_store, "tables store"),
    "merge": (run_merge, "folder store name --rename --strict"),
    "retrain": (run_retrain, "store name --settings"),
    "rescore": (run_rescore, "store output --single-file"),
    "follow": (run_follow, "job landing output --every"),
    "answer": (run_answer, "product tables landing output --model --every"),
    "query": (run_query, "query tables --settings --output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    parser = argparse.ArgumentParser(
        "starcast", description="Predict star ratings on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    if args.run is run_answer and args.product != "features" and not args.model:
        parser.error(f"{args.product} need --model")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (ValueError, FileExistsError, FileNotFoundError) as exc:
        print(f"starcast: {exc}", file=sys.stderr)
        return 1
    return 0


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> BlendSettings:
    name_or_path = args.settings or "full"
    return PRESETS.get(name_or_path) or BlendSettings.from_json(
        files.read_json(spark, name_or_path)
    )


def _build_delivery(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    if not files.exists(spark, args.folder):
        raise FileNotFoundError(f"There is no folder {args.folder}.")
    paths = locate_files(args.folder, dict(args.rename))
    delivery = read_delivery(spark, paths, missing_ok=not args.strict)
    return delivery.strict() if args.strict else delivery


def _read_landing_stream(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> DataFrame:
    return read_parquet_stream(spark, files.join(args.landing, table), table)


def _start_scoring_stream(
    requests_df: DataFrame, side_tables: SideTables, args: argparse.Namespace
) -> StreamingQuery:
    if args.product == "features":
        return scoring.enrich_requests(
            requests_df, side_tables, args.output, args.every
        )
    job = (
        scoring.score_requests
        if args.product == "predictions"
        else scoring.monitor_errors
    )
    return job(
        requests_df,
        scoring.load_predictor(side_tables, args.model),
        args.output,
        args.every,
    )
