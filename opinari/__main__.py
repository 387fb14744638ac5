"""Command line: ``python -m opinari <job> ...``.

Jobs: ``ingest``, ``train``, ``backfill``, ``refresh``, ``stream``, ``predict`` (texts given
as arguments) and ``query`` (any job of
:mod:`opinari.plans.catalog` over a folder of tables, e.g. ``query list_predictions
/data/tables --param sentiment=negativo --param limit=50``) and ``live`` (any report of
:mod:`opinari.plans.live` over the prediction table). A job that fails prints the
error and exits with status 1, so schedulers stop the chain there.
"""

from __future__ import annotations

import argparse
import sys

from opinari.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="opinari")
    p.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("ingest", help="CSV exports -> bronze")
    s.add_argument("csv_path")
    s.add_argument("bronze_path")
    s.add_argument("--seed", type=int, default=42)
    s.add_argument("--single-line", action="store_true",
                   help="no field holds a line break: large files are split and read by many tasks")
    s.add_argument("--append", action="store_true",
                   help="add the files that are new; stored comments keep their ids, copies of files are skipped")

    s = sub.add_parser("train", help="bronze -> model and metrics")
    s.add_argument("bronze_path")
    s.add_argument("model_root")
    s.add_argument("--model-version", default="v1.0.0")

    s = sub.add_parser("backfill", help="rescore bronze and replace the prediction table")
    s.add_argument("bronze_path")
    s.add_argument("model_path")
    s.add_argument("table_root")
    s.add_argument("--model-version", default="v1.0.0")

    s = sub.add_parser("refresh", help="ingest, train, backfill and print stats")
    s.add_argument("csv_path")
    s.add_argument("work_root")
    s.add_argument("--model-version", default="v1.0.0")

    s = sub.add_parser("stream", help="score landing files into the prediction table")
    s.add_argument("landing_path")
    s.add_argument("model_path")
    s.add_argument("table_root")
    s.add_argument("checkpoint_dir")
    s.add_argument("--model-version", default="v1.0.0")
    s.add_argument("--available-now", action="store_true", help="drain landed files and stop")
    s.add_argument("--max-files-per-trigger", type=int, default=None)
    s.add_argument("--line-sep", default="\n", help="separator between landed lines (default newline)")

    s = sub.add_parser("predict", help="score texts given on the command line with a saved model")
    s.add_argument("model_path")
    s.add_argument("texts", nargs="+")

    for job, source, text in (("query", "tables_dir", "run a catalog job over a folder of tables"),
                              ("live", "table_root", "report on the prediction table that streams and backfills write")):
        s = sub.add_parser(job, help=text)
        s.add_argument("name", help="job name, e.g. prediction_stats, list_predictions, top_words")
        s.add_argument("source", metavar=source)
        s.add_argument("--param", action="append", default=[], metavar="KEY=VALUE",
                       help="job parameter; whole numbers are passed as integers")
        s.add_argument("--out", default=None, help="write the result as JSON lines to this folder")
        s.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    return p


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
    return out


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"opinari-{args.job}", master=args.master)
    try:
        if args.job == "ingest":
            from opinari.plans.ingest import ingest_bronze
            from opinari.plans.new_exports import ingest_new_exports
            ingest = ingest_new_exports if args.append else ingest_bronze
            print(ingest(spark, args.csv_path, args.bronze_path, seed=args.seed, multi_line=not args.single_line).count(), "rows")
        elif args.job == "train":
            from opinari.plans.training import train_model
            train_model(spark, args.bronze_path, args.model_root, args.model_version).metrics.show(truncate=False)
        elif args.job == "backfill":
            from opinari.plans.scoring import backfill_predictions
            rows = backfill_predictions(spark, args.bronze_path, args.table_root, model_path=args.model_path,
                                        model_version=args.model_version)
            print(rows.count(), "rows")
        elif args.job == "refresh":
            from opinari.plans.refresh import batch_refresh
            root = args.work_root.rstrip("/")
            report = batch_refresh(spark, args.csv_path, f"{root}/bronze", f"{root}/models", f"{root}/predictions",
                                   args.model_version).orderBy("kind", "key")
            report.show(report.count(), truncate=False)
        elif args.job == "stream":
            from opinari.operators.naive_bayes import SentimentModel
            from opinari.sources.streams import line_stream
            from opinari.streaming.classify import start_stream_classify
            lines = line_stream(spark, args.landing_path, line_sep=args.line_sep,
                                max_files_per_trigger=args.max_files_per_trigger)
            trigger = {"availableNow": True} if args.available_now else None
            start_stream_classify(spark, lines, SentimentModel.load(args.model_path), args.table_root,
                                  args.checkpoint_dir, args.model_version, trigger).awaitTermination()
        elif args.job == "predict":
            from opinari.operators.naive_bayes import SentimentModel
            from opinari.plans.scoring import predict_texts
            requests = spark.createDataFrame(list(enumerate(args.texts)), "request_id long, text string")
            scored, rejects = predict_texts(requests, model=SentimentModel.load(args.model_path))
            for row in scored.orderBy("request_id").collect():
                print(row["request_id"], row["prediction"], round(row["confidence"], 6),
                      {k: round(v, 6) for k, v in row["probabilities"].items()}, sep="\t")
            for row in rejects.orderBy("request_id").collect():
                print(row["request_id"], "rejected", row["reason"], sep="\t")
        elif args.job in ("query", "live"):
            from opinari.plans import catalog, live
            job = getattr(catalog if args.job == "query" else live, args.name, None)
            if job is None or args.name.startswith("_") or not callable(job):
                raise ValueError(f"unknown job {args.name!r}")
            result = job(spark, args.source, **_params(args.param))
            if args.out:
                result.write.mode("overwrite").json(args.out)
            else:
                result.show(args.show, truncate=False)
    except Exception as exc:
        print(f"opinari {args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
