"""Train and forecast, run a single job, or follow arriving files."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from regiocast.functions.periods import HALF_YEAR, WHOLE_YEAR
from regiocast.functions.regions import DISTRICT, MUNICIPALITY, NEIGHBOURHOOD
from regiocast.jobs import JOBS
from regiocast.models.grids import FULL_GRID, LINEAR_GRID, SEARCH_FOLDS, SHORT_GRID
from regiocast.models.scoring import MSE, METRICS
from regiocast.models.search import IncompleteSearchError
from regiocast.models.split import TrainTestSplit
from regiocast.plans.forecasting import RUN_MODES, SOURCES, run
from regiocast.plans.future import FORECAST_YEARS, ExtensionConfig
from regiocast.plans.stages import BEST_MODEL
from regiocast.plans.training import FEATURE_SETS, TrainingConfig
from regiocast.session import session_builder
from regiocast.sources.files import Location
from regiocast.sources.store import RunStore
from regiocast.sources.tables import read_table
from regiocast.streaming import feeds
from regiocast.streaming.inbox import FileStreamSource
from regiocast.vocabulary import CARE_LABEL

_LEVELS = (MUNICIPALITY, DISTRICT, NEIGHBOURHOOD)
_GRIDS = {"full": FULL_GRID, "short": SHORT_GRID, "linear": LINEAR_GRID}
# Maps each feed name to its streaming function and source table.
_FEEDS = {
    "care_use": (feeds.follow_care_use, "care_use"),
    "pages": (feeds.follow_pages, "source_pages"),
    "households": (feeds.follow_households, "households"),
    "missing_values": (feeds.follow_missing_values, "key_figures"),
    "scores": (feeds.follow_scores, "key_figures"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. Cluster settings come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except IncompleteSearchError as exc:
        print(f"{exc}; run it again for the other folds")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("regiocast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_cmd = subparsers.add_parser(
        "run", help="assemble the history, train, forecast, or all of it"
    )
    run_cmd.set_defaults(command=_run_forecast)
    run_cmd.add_argument(
        "--store", required=True, help="the folder for snapshots, models and logs"
    )
    run_cmd.add_argument(
        "--data", help="the folder with the source tables, for new inputs"
    )
    run_cmd.add_argument("--process", choices=RUN_MODES, default="train_and_predict")
    run_cmd.add_argument("--source", choices=SOURCES, default="new")
    run_cmd.add_argument("--years", type=int, nargs="+", default=FORECAST_YEARS)
    run_cmd.add_argument(
        "--note", help="ends the names of the results; default: process and source"
    )
    run_cmd.add_argument(
        "--model", default=BEST_MODEL, help="part of a saved model's name"
    )
    run_cmd.add_argument("--level", choices=_LEVELS, default=MUNICIPALITY)
    run_cmd.add_argument("--grain", choices=(WHOLE_YEAR, HALF_YEAR), default=WHOLE_YEAR)
    run_cmd.add_argument("--label", default=CARE_LABEL, help="any measure of the panel")
    run_cmd.add_argument(
        "--scoring", choices=METRICS, default=MSE, help="chooses the best model"
    )
    run_cmd.add_argument(
        "--test-share", type=float, default=0.3, help="the share of rows held out"
    )
    run_cmd.add_argument(
        "--seed", type=int, default=42, help="decides the test rows and the folds"
    )
    run_cmd.add_argument("--folds", type=int, default=SEARCH_FOLDS)
    run_cmd.add_argument(
        "--recipe", choices=FEATURE_SETS, default="default", help="the features"
    )
    run_cmd.add_argument(
        "--grid", choices=_GRIDS, default="full", help="the models to search"
    )
    run_cmd.add_argument(
        "--only-folds", type=int, nargs="+", help="leave the others to a later run"
    )
    run_cmd.add_argument(
        "--skip-unreadable", action="store_true", help="go on past bad extracts"
    )
    run_cmd.add_argument(
        "--base-year", type=int, help="whose shares are kept; default: the latest"
    )
    run_cmd.add_argument(
        "--whole-horizon-only", action="store_true", help="project no other region"
    )
    run_cmd.add_argument(
        "--keep-overlap", action="store_true", help="keep forecasts of past years"
    )
    run_cmd.add_argument(
        "--no-save", dest="save", action="store_false", help="only read the store"
    )

    job_cmd = subparsers.add_parser("job", help="run one job")
    job_cmd.set_defaults(command=_run_job)
    job_cmd.add_argument(
        "name", choices=JOBS, metavar="name", help="see the command 'list'"
    )
    job_cmd.add_argument(
        "--data", required=True, help="the folder with the source tables"
    )
    job_cmd.add_argument(
        "--store", help="the folder for what the job saves; default: a new one"
    )
    job_cmd.add_argument(
        "--output", help="a new folder for the result; default: show some rows"
    )

    follow_cmd = subparsers.add_parser(
        "follow", help="take newly arrived files into a store"
    )
    follow_cmd.set_defaults(command=_ingest_feed)
    follow_cmd.add_argument("feed", choices=_FEEDS)
    follow_cmd.add_argument(
        "--inbox", required=True, help="the folder that Parquet files arrive in"
    )
    follow_cmd.add_argument(
        "--store", required=True, help="the folder for the tables and the progress"
    )
    follow_cmd.add_argument(
        "--data", help="the folder with the source tables, for the crosswalk"
    )
    follow_cmd.add_argument(
        "--poll", help="keep looking this often, such as '5 minutes'"
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_forecast(options: argparse.Namespace) -> None:
    split = TrainTestSplit.of(options.test_share, options.seed, options.folds)
    result = run(
        RunStore(session_builder().getOrCreate(), options.store),
        options.data,
        process=options.process,
        source=options.source,
        years=options.years,
        note=options.note or f"{options.process}_{options.source}",
        save=options.save,
        skip_unreadable=options.skip_unreadable,
        model_name=options.model,
        level=options.level,
        grain=options.grain,
        goal=TrainingConfig(options.label, split, options.scoring),
        recipe=FEATURE_SETS[options.recipe],
        grid=_GRIDS[options.grid],
        only_folds=options.only_folds,
        extension=ExtensionConfig(
            options.base_year, options.whole_horizon_only, options.keep_overlap
        ),
    )
    if result.model is not None:
        print(f"Model: {result.model.family} {result.model.parameters}")
    if result.search is not None:
        best = result.search.best
        test_scores = result.search.test_scores
        metric = options.scoring
        print(f"RMSE: {best.cv_rmse} validated, {result.search.test_rmse} tested")
        print(
            f"{metric}: {best.cv_score(metric)} validated, {test_scores.get(metric)} tested"
        )
    if result.forecast is not None:
        result.forecast.show()


def _run_job(options: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    job = JOBS[options.name]
    if options.store and "store" in inspect.signature(job).parameters:
        result_df = job(spark, options.data, store=RunStore(spark, options.store))
    else:
        result_df = job(spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _ingest_feed(options: argparse.Namespace) -> None:
    spark, (run_feed, table_name) = (
        session_builder().getOrCreate(),
        _FEEDS[options.feed],
    )
    if run_feed is feeds.follow_households:
        if options.data is None:
            raise SystemExit("The household feed needs --data for its crosswalk")
        run_feed = partial(
            run_feed, key_figures=read_table(spark, options.data, "key_figures")
        )
    source = FileStreamSource(
        Location(spark, options.inbox), table_name, poll=options.poll
    )
    run_feed(source, RunStore(spark, options.store)).show()


def _list_jobs(_options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
    }
    print("\n".join(f"{name}: {summary}" for name, summary in summaries.items()))
