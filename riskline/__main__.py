"""Run jobs and the intake streams from the command line.

    python -m riskline list
    python -m riskline run metrics_by_day /data/risk --show 20
    python -m riskline run score_patient_records /data/risk --out /data/out/scores --master local[8]
    python -m riskline run refresh_dashboard_reports /data/risk --ages 40 80 --classes 1 --out /data/out/reports
    python -m riskline streams /data/risk /data/live --model-dir /data/models
    python -m riskline stop-streams /data/live
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from riskline.catalog import JOBS
from riskline.config import build_session
from riskline.plans.artifacts import MODEL_DIR
from riskline.streaming.service import ask_to_stop, intake_service


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskline", description="Stroke-risk analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job over a tables folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding patient_records/intake_messages/prediction_log .parquet")
    run.add_argument("--out", help="write the result as Parquet to this folder (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--model-dir", help="folder of the saved features and forests, shared between runs")
    run.add_argument("--master", help="Spark master, for example local[8]")
    run.add_argument("--ages", type=int, nargs=2, metavar=("LOW", "HIGH"), help="ages of the cohort to report on")
    run.add_argument("--classes", type=int, nargs="+", help="predicted classes of the cohort to report on")
    serve = sub.add_parser("streams", help="count, featurize and score incoming messages until told to stop")
    serve.add_argument("tables_dir", help="folder in which intake_messages.parquet arrives")
    serve.add_argument("folder", help="folder of the streams' checkpoints and stores; a new start goes on from there")
    serve.add_argument("--model-dir", help="folder of the saved features and forests")
    serve.add_argument("--master", help="Spark master, for example local[8]")
    stop = sub.add_parser("stop-streams", help="tell the streams that work in a folder to stop")
    stop.add_argument("folder")
    stop.add_argument("--master", help="Spark master, for example local[1]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    models = getattr(args, "model_dir", None)
    spark = build_session(f"riskline-{getattr(args, 'job', args.command)}", master=args.master,
                          conf={MODEL_DIR: models} if models else None)
    if args.command == "stop-streams":
        ask_to_stop(spark, args.folder)
    elif args.command == "streams":
        service = intake_service(spark, args.tables_dir, args.folder)
        service.start()
        service.run()
        service.report().show()
    else:
        _run(spark, args, parser)
    spark.stop()
    return 0


def _run(spark: SparkSession, args: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    job, options = JOBS[args.job], {}
    if args.ages:
        options |= {"lo": args.ages[0], "hi": args.ages[1]}
    if args.classes:
        options["classes"] = args.classes
    if options and not set(options) <= set(inspect.signature(job).parameters):
        parser.error(f"{args.job} has no choice of ages and classes")
    result = job(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    sys.exit(main())
