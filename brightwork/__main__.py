"""Command-line entry: ``python -m brightwork <job> [options]`` or via spark-submit.

Jobs and their arguments::

    station-means   INPUT... --output DIR [--format csv|parquet] [--sep ", "]
    element-vs-rest INPUT... --output DIR [--format csv|parquet] [--element TMIN]
    station-series  INPUT... --output DIR [--format csv|parquet]
    summary-upsert  INPUT... --store DIR [--through YYYY-MM-DD]
    word-count      INPUT... --output DIR [--format text|parquet]
    link-graph      INPUT... --output DIR [--format text|parquet]
    rank            GRAPH_DIR --output DIR [--iterations 10] [--top 100]
    resume-rank     SNAPSHOT_DIR --output DIR [--rounds 10] [--top 100]
    top-pages       INPUT... --output DIR [--format text|parquet] [--top 100]
    train           INPUT... --model DIR --output DIR [--format text|parquet] [--seed 42]
    score           INPUT... --model DIR --output DIR [--format text|parquet]
    search-index    INPUT... --output DIR [--format text|parquet]
    presence-map    LABELED... --unlabeled PATH... --model DIR --output DIR [--format text|parquet]

Outputs are never overwritten unless ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brightwork", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, fmt: str | None = "csv", output: bool = True) -> argparse.ArgumentParser:
        p = sub.add_parser(name)
        p.add_argument("inputs", nargs="+")
        if output:
            p.add_argument("--output", required=True)
        if fmt:
            p.add_argument("--format", default=fmt)
        p.add_argument("--overwrite", action="store_true")
        return p

    job("station-means").add_argument("--sep", default=", ")
    job("element-vs-rest").add_argument("--element", default="TMIN")
    job("station-series")
    up = job("summary-upsert", fmt="parquet", output=False)
    up.add_argument("--store", required=True)
    up.add_argument("--through", type=dt.date.fromisoformat)
    job("word-count", fmt="text")
    job("link-graph", fmt="text")
    rank = job("rank", fmt=None)
    rank.add_argument("--iterations", type=int, default=10)
    rank.add_argument("--top", type=int, default=100)
    rank.add_argument("--snapshot-every", type=int)
    resume = job("resume-rank", fmt=None)
    resume.add_argument("--rounds", type=int, default=10)
    resume.add_argument("--top", type=int, default=100)
    job("top-pages", fmt="text").add_argument("--top", type=int, default=100)
    train = job("train", fmt="text")
    train.add_argument("--model", required=True)
    train.add_argument("--seed", type=int, default=42)
    score = job("score", fmt="text")
    score.add_argument("--model", required=True)
    job("search-index", fmt="text")
    presence = job("presence-map", fmt="text")
    presence.add_argument("--unlabeled", nargs="+", required=True)
    presence.add_argument("--model", required=True)
    return parser


def run(argv: list[str] | argparse.Namespace, spark: SparkSession) -> None:
    from brightwork.plans import climate_jobs, forest_jobs, link_jobs, text_jobs
    from brightwork.sources import read_observations
    from brightwork.streaming import summary_store

    args = argv if isinstance(argv, argparse.Namespace) else _parser().parse_args(argv)
    mode = "overwrite" if args.overwrite else "errorifexists"
    if args.job == "station-means":
        climate_jobs.station_means_job(spark, args.inputs, args.output, args.format, args.sep, mode)
    elif args.job == "element-vs-rest":
        climate_jobs.element_vs_rest_job(spark, args.inputs, args.output, args.element, args.format,
                                         mode=mode)
    elif args.job == "station-series":
        climate_jobs.station_series_job(spark, args.inputs, args.output, args.format, mode)
    elif args.job == "summary-upsert":
        obs = read_observations(spark, args.inputs, args.format)
        summary_store.apply_load_days(spark, obs, args.store, args.through)
    elif args.job == "word-count":
        text_jobs.word_count_job(spark, args.inputs, args.output, args.format, mode)
    elif args.job == "link-graph":
        link_jobs.link_graph_job(spark, args.inputs, args.output, args.format, mode)
    elif args.job == "rank":
        link_jobs.rank_job(spark, args.inputs[0], args.output, args.iterations, k=args.top, mode=mode,
                           snapshot_every=args.snapshot_every)
    elif args.job == "resume-rank":
        link_jobs.resume_rank_job(spark, args.inputs[0], args.output, args.rounds, k=args.top, mode=mode)
    elif args.job == "top-pages":
        link_jobs.top_pages_job(spark, args.inputs, args.output, args.format, args.top, mode)
    elif args.job == "train":
        metrics = forest_jobs.forest_training_job(spark, args.inputs, args.model, args.output,
                                                  args.format, args.seed, mode=mode).collect()[0]
        print(f"n_train={metrics.n_train} n_test={metrics.n_test} "
              f"n_wrong={metrics.n_wrong} test_error={metrics.test_error}")
    elif args.job == "score":
        forest_jobs.forest_scoring_job(spark, args.model, args.inputs, args.output, args.format, mode)
    elif args.job == "search-index":
        link_jobs.search_index_job(spark, args.inputs, args.output, args.format, mode)
    elif args.job == "presence-map":
        forest_jobs.presence_map_job(spark, args.model, args.inputs, args.unlabeled, args.output, args.format, mode)


def main(argv: list[str] | None = None) -> None:
    # Arguments are checked before any Spark session starts.
    args = _parser().parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("brightwork").getOrCreate()
    try:
        run(args, spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
