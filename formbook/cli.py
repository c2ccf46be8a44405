"""Command-line interface: ``python -m formbook <job> --option value``. Options are derived from job signatures."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formbook.jobs import ingest, lifecycle, serving, store, training
from formbook.models.recipes import Recipe
from formbook.models.training import read_report
from formbook.session import build_session
from formbook.sources.batch_folders import compact_batches
from formbook.streaming import form, predictions, totals

JOBS: dict[str, Callable] = {
    "audit": ingest.audit,
    "publish": ingest.publish,
    "decode": ingest.decode,
    "deduplicate": ingest.deduplicate,
    "merge-matches": ingest.merge_matches,
    "backfill": store.backfill,
    "backfill-form": store.backfill_form,
    "compact": store.compact,
    "compact-batches": compact_batches,
    "import-online": store.import_online,
    "materialize": store.materialize,
    "materialize-form": store.materialize_form,
    "update-totals": store.update_totals,
    "export-pushes": store.export_pushes,
    "train-team": training.train_team,
    "train-future-performance": training.train_future_performance,
    "train-match": training.train_match,
    "tune-match": training.tune_match,
    "train-no-odds": training.train_no_odds,
    "train-form": training.train_form,
    "model-report": read_report,
    "validate": serving.validate,
    "score-teams": serving.score_teams,
    "score-fixtures": serving.score_fixtures,
    "score-without-odds": serving.score_without_odds,
    "forecast": serving.forecast,
    "log-attributions": serving.log_attributions,
    "tag-reasons": serving.tag_reasons,
    "track-predictions": lifecycle.track_predictions,
    "calibrate": lifecycle.calibrate,
    "apply-calibration": lifecycle.apply_calibration,
    "retrain-on-drift": lifecycle.retrain_on_drift,
    "run-all": lifecycle.run_all,
    "live-totals": totals.live_totals,
    "deduplicated-totals": totals.deduplicated_totals,
    "timely-totals": totals.timely_totals,
    "live-form": form.live_form,
    "roll-out-form": form.roll_out_form,
    "receive-pushes": totals.receive_pushes,
    "serve-fixtures": predictions.serve_fixtures,
    "serve-explained": predictions.serve_explained,
    "pair-outcomes": predictions.pair_outcomes,
}

_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="formbook", description="Match events to features and predictions."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    result = JOBS[job_name](build_session(f"formbook {job_name}"), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
    if param_type is Recipe:
        parser.add_argument(
            "--partitions",
            dest=parameter.name,
            metavar="PARTITIONS",
            type=lambda count: parameter.default.with_settings(partitions=int(count)),
            default=parameter.default,
            help=f"training tasks for each class; default: {parameter.default.boosting.partitions}",
        )
    if param_type not in _CONVERTERS:
        return
    flag = "--" + parameter.name.replace("_", "-")
    kwargs = {
        "type": _CONVERTERS[param_type],
        "nargs": "+" if get_origin(parameter.annotation) is Sequence else None,
    }
    if parameter.default is parameter.empty:
        parser.add_argument(flag, **kwargs, required=True)
    else:
        parser.add_argument(
            flag, **kwargs, default=parameter.default, help="default: %(default)s"
        )
    if parameter.name == "every":
        parser.add_argument(
            "--once",
            dest="every",
            action="store_const",
            const=None,
            help="take what has arrived, then stop",
        )
