"""Command-line runner: ``python -m reelframe <job> --tables DIR [--out DIR]``.

Runs one job over the tables in ``--tables`` and performs its output step:
text lines, typed tables with a quarantine, saved models, or a printed
figure.  Without ``--out`` every row of the result is printed, as the lines
that ``--out`` would hold or as tuples.  Long-running
jobs keep their state under ``--state`` (default: a new folder under the
session's ``spark.checkpoint.dir``), so a rerun with the same ``--state``
resumes.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from reelframe.operators import classification as CL
from reelframe.plans import (
    approximate,
    catalog,
    classifiers,
    clusters,
    colon_files,
    history,
    incremental,
    ingest,
    quality,
    recommender,
)
from reelframe.session import build_session, job_folder
from reelframe.sources import raw_drop as R
from reelframe.sources import sinks as S
from reelframe.sources import tables as T
from reelframe.sources import text
from reelframe.sources.folders import write_new
from reelframe.streaming import jobs as streams


def _lines(render):
    def write(spark, tables, df, out):
        if out:
            S.write_lines(render(df), out)
        else:
            S.print_lines(render(df))
    write.prints = True
    return write


def _table(keys=None):
    def write(spark, tables, df, out):
        if keys:
            S.write_keyed(df, out, keys)
        else:
            write_new(df, out)
    return write


def _print_accuracy(spark, tables, df, out):
    row = df.first()
    print(f"accuracy={row['accuracy']} n_test={row['n_test']} n_correct={row['n_correct']}")


_print_accuracy.prints = True


def _loaded(source_file, loader):
    def write(spark, tables, df, out):
        R.write_loaded_file(loader(T.dat_lines(spark, tables), source_file), source_file,
                            f"{out}/{R.TABLE_NAMES[source_file]}", f"{out}/quarantine")
    return write


def _drop(spark, tables, df, out):
    R.write_drop(T.dat_lines(spark, tables), out)


def _vectors_with_quarantine(spark, tables, df, out):
    write_new(df, f"{out}/vectors")
    write_new(text.rejected_item_vectors(T.vector_lines(spark, tables)), f"{out}/quarantine")


def _cluster_report(spark, tables, df, out):
    S.write_lines(clusters.report_line(df), f"{out}/report")
    write_new(text.rejected_item_vectors(T.vector_lines(spark, tables)), f"{out}/quarantine")


def _naive_bayes_model(spark, tables, df, out):
    data = classifiers.split_specimens(spark, tables)
    CL.fit_naive_bayes(data.filter("is_train"), classifiers.FEATURES).save(f"{out}/model")
    write_new(df, f"{out}/parameters")


def _factors(spark, tables, df, out):
    for side in ("user", "movie"):
        S.write_keyed(df.filter(F.col("side") == side).select(F.col("id").alias(f"{side}_id"), "factors"),
                      f"{out}/{side}_factors", [f"{side}_id"])


MOVIE_BAG = ("movie_id", "title", "genres")
RATING_BAG = ("user_id", "movie_id", "rating", "ts")

# Job name -> (job function, output step).  A missing output step writes Parquet.
JOBS = {
    "lowest_rated_action_war_raters": (catalog.lowest_rated_action_war_raters,
                                       _lines(lambda d: S.tuple_lines(d, "user_id"))),
    "cogroup_preview": (catalog.cogroup_preview,
                        _lines(lambda d: S.cogroup_text(d, "movie_id", {"movies": MOVIE_BAG,
                                                                        "ratings": RATING_BAG}))),
    "lowest_rated_raters_from_files": (colon_files.lowest_rated_raters_from_files,
                                       _lines(lambda d: S.tuple_lines(d, "user_id"))),
    "catalog_file_as_tuples": (colon_files.catalog_file_as_tuples, _lines(lambda d: d.select("tuple"))),
    "movie_rating_cogroup": (catalog.movie_rating_cogroup, None),
    "formatted_catalog": (catalog.formatted_catalog, _lines(lambda d: S.tuple_lines(d, "title", "genres"))),
    "latest_rating_per_pair": (catalog.latest_rating_per_pair, _table(["user_id", "movie_id"])),
    "movie_mean_ratings": (catalog.movie_mean_ratings, _table(["movie_id"])),
    "user_rating_bags": (catalog.user_rating_bags, None),
    "validate_ratings": (quality.validate_ratings, None),
    "validate_users": (quality.validate_users, None),
    "load_movie_catalog": (ingest.load_movie_catalog, _loaded("movies.dat", R.movie_lines)),
    "load_users_file": (ingest.load_users_file, _loaded("users.dat", R.user_lines)),
    "load_ratings_file": (ingest.load_ratings_file, _loaded("ratings.dat", R.rating_lines)),
    "load_labeled_samples": (ingest.load_labeled_samples, _loaded("samples.data", R.sample_lines)),
    "load_raw_drop": (ingest.load_raw_drop, _drop),
    "parse_item_vectors": (ingest.item_vectors, _vectors_with_quarantine),
    "strip_leading_field": (ingest.strip_vector_ids, _lines(lambda d: d.select("rest"))),
    "naive_bayes_model": (classifiers.naive_bayes_model, _naive_bayes_model),
    "naive_bayes_holdout_accuracy": (classifiers.naive_bayes_holdout_accuracy, _print_accuracy),
    "tree_holdout_accuracy": (classifiers.tree_holdout_accuracy, _print_accuracy),
    "movie_cluster_report": (clusters.movie_cluster_report, _cluster_report),
    "cluster_report_lines": (clusters.cluster_report_lines, _lines(lambda d: d.select("line"))),
    "kmeans_assignments": (clusters.kmeans_assignments,
                           _lines(lambda d: S.tuple_lines(d, "item_id", "cluster"))),
    "kmeans_assignments_in_order": (clusters.kmeans_assignments_in_order,
                                    _lines(lambda d: S.tuple_lines(d, "item_id", "cluster"))),
    "kmeans_fixed_start": (clusters.kmeans_fixed_start, None),
    "kmeans_fixed_start_scaled": (clusters.kmeans_fixed_start_scaled, None),
    "rating_vector_clusters": (clusters.rating_vector_clusters, None),
    "als_factorise": (recommender.als_factorise, _factors),
    "als_predictions": (recommender.als_predictions, None),
    "predict_requested_pairs": (recommender.predict_requested_pairs, None),
    "top_movies_for_requested_users": (recommender.top_movies_for_requested_users, None),
    "approx_distinct_raters_per_movie": (approximate.approx_distinct_raters_per_movie, None),
    "approx_heavy_hitter_movies": (approximate.approx_heavy_hitter_movies, None),
    "movie_stats_upsert": (incremental.movie_stats_upsert, _table(["movie_id"])),
    "ratings_stream_latest": (streams.ratings_stream_latest, None),
    "ratings_stream_movie_stats": (streams.ratings_stream_movie_stats, None),
    "ratings_stream_daily_counts": (streams.ratings_stream_daily_counts, None),
    "ratings_stream_quarantine": (streams.ratings_stream_quarantine, None),
    "ratings_stream_dedup": (streams.ratings_stream_dedup, None),
    "ratings_stream_lowest_action_war": (streams.ratings_stream_lowest_action_war, None),
    "dat_lines_stream_load": (streams.dat_lines_stream_load, None),
    "score_requests_stream_predictions": (streams.score_requests_stream_predictions, None),
    "segment_users": (catalog.segment_users, None),
    "segment_raters_of_lowest_per_genre": (catalog.segment_raters_of_lowest_per_genre,
                                           _lines(lambda d: S.tuple_lines(d, "genres", "user_id"))),
    "zip_pattern_users": (catalog.zip_pattern_users, None),
    "movies_with_exact_genres": (catalog.movies_with_exact_genres, None),
    "movies_with_genres_in": (catalog.movies_with_genres_in, None),
    "movies_without_ratings": (catalog.movies_without_ratings, None),
    "ratings_without_catalog": (catalog.ratings_without_catalog, None),
    "ratings_without_user": (catalog.ratings_without_user, None),
    "lowest_mean_movies": (catalog.lowest_mean_movies, None),
    "lowest_mean_per_genre_string": (catalog.lowest_mean_per_genre_string, None),
    "segment_movie_means": (catalog.segment_movie_means, None),
    "genre_string_rating_summary": (catalog.genre_string_rating_summary, None),
    "gender_movie_means": (catalog.gender_movie_means, None),
    "ratings_with_catalog": (catalog.ratings_with_catalog, None),
    "user_activity_summary": (catalog.user_activity_summary, None),
    "distinct_rater_and_movie_counts": (catalog.distinct_rater_and_movie_counts, None),
    "first_ratings_per_movie": (catalog.first_ratings_per_movie, _table(["movie_id", "pos"])),
    "duplicate_specimens": (quality.duplicate_specimens, None),
    "parse_fields_lenient": (ingest.parse_fields_lenient, None),
    "specimen_split": (classifiers.specimen_split, None),
    "naive_bayes_holdout_predictions": (classifiers.naive_bayes_holdout_predictions, None),
    "naive_bayes_confusion": (classifiers.naive_bayes_confusion, None),
    "naive_bayes_score_all": (classifiers.naive_bayes_score_all, None),
    "naive_bayes_class_metrics": (classifiers.naive_bayes_class_metrics, None),
    "classifier_model_reload": (classifiers.classifier_model_reload, None),
    "tree_holdout_predictions": (classifiers.tree_holdout_predictions, None),
    "tree_feature_importances": (classifiers.tree_feature_importances, None),
    "classifier_cross_validation": (classifiers.classifier_cross_validation, None),
    "kmeans_cluster_count_search": (clusters.kmeans_cluster_count_search, None),
    "kmeans_centres": (clusters.kmeans_centres, None),
    "kmeans_within_cost": (clusters.kmeans_within_cost, None),
    "kmeans_model_reload": (clusters.kmeans_model_reload, None),
    "cluster_genre_profile": (clusters.cluster_genre_profile, None),
    "als_user_half_step": (recommender.als_user_half_step, _table(["user_id"])),
    "als_item_half_step": (recommender.als_item_half_step, _table(["movie_id"])),
    "als_objective": (recommender.als_objective, None),
    "als_training_curve": (recommender.als_training_curve, None),
    "als_regularisation_search": (recommender.als_regularisation_search, None),
    "recommendation_ranking_quality": (recommender.recommendation_ranking_quality, None),
    "recommendation_reasons": (recommender.recommendation_reasons, _table(["user_id", "pos", "reason_pos"])),
    "rating_features_as_of": (history.rating_features_as_of, None),
    "rating_history_periods": (history.rating_history_periods, _table(["user_id", "movie_id", "valid_from"])),
    "similar_movies": (recommender.similar_movies, _table(["movie_id", "pos"])),
    "rating_events_stream_current": (streams.rating_events_stream_current, _table(["user_id", "movie_id"])),
    "sample_lines_stream_classify": (streams.sample_lines_stream_classify, None),
    "lookup_movie_factors": (recommender.lookup_movie_factors, None),
    "movie_factor_gram": (recommender.movie_factor_gram, None),
    "unscorable_requests": (recommender.unscorable_requests, None),
    "prediction_vs_known_rating": (recommender.prediction_vs_known_rating, None),
    "approx_distinct_totals": (approximate.approx_distinct_totals, None),
    "approx_user_activity_quantiles": (approximate.approx_user_activity_quantiles, None),
}

STATEFUL = {"als_factorise", "als_predictions", "als_training_curve", "als_regularisation_search",
            "recommendation_ranking_quality", "rating_events_stream_current", "sample_lines_stream_classify",
            "movie_stats_upsert", "ratings_stream_latest",
            "ratings_stream_movie_stats", "ratings_stream_daily_counts", "ratings_stream_quarantine",
            "ratings_stream_dedup", "ratings_stream_lowest_action_war", "dat_lines_stream_load",
            "score_requests_stream_predictions"}


# Stream jobs that can also read a landing folder and keep running.
STREAM_RUNNERS = {
    "ratings_stream_latest": streams.run_ratings_latest,
    "ratings_stream_movie_stats": streams.run_ratings_movie_stats,
    "ratings_stream_daily_counts": streams.run_ratings_daily_counts,
    "ratings_stream_quarantine": streams.run_ratings_quarantine,
    "ratings_stream_dedup": streams.run_ratings_dedup,
    "ratings_stream_lowest_action_war": streams.run_ratings_lowest_action_war,
    "dat_lines_stream_load": streams.run_dat_lines_load,
    "score_requests_stream_predictions": streams.run_score_requests,
    "rating_events_stream_current": streams.run_rating_events,
    "sample_lines_stream_classify": streams.run_sample_lines_classify,
}


# Jobs that can read text files instead of the table of their lines.
FILE_JOBS = {"lowest_rated_raters_from_files": colon_files.lowest_rated_raters,
             "catalog_file_as_tuples": colon_files.catalog_tuples}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB",
                        help="one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--files", help="jobs on colon-separated text: folder holding movies.dat, users.dat, ratings.dat")
    parser.add_argument("--out", help="output folder for the job's output step")
    parser.add_argument("--state", help="state folder for resumable jobs")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--source", help="stream jobs: landing folder of Parquet files to stream")
    parser.add_argument("--follow", action="store_true",
                        help="stream jobs: keep running, one micro-batch per trigger interval")
    args = parser.parse_args(argv)
    if not args.tables and not (args.files and args.job in FILE_JOBS):
        parser.error("--tables is required")
    spark = build_session(f"reelframe-{args.job}", master=args.master)
    job, write = JOBS[args.job]
    if args.job in STREAM_RUNNERS and (args.source or args.follow):
        state = args.state or job_folder(spark, args.job)
        df = STREAM_RUNNERS[args.job](spark, args.tables, state, source_dir=args.source,
                                      keep_running=args.follow)
    elif args.files and args.job in FILE_JOBS:
        names = ("movies", "users", "ratings")
        df = FILE_JOBS[args.job](colon_files.read_files(spark, **{n: f"{args.files}/{n}.dat" for n in names}))
    elif args.job in STATEFUL:
        df = job(spark, args.tables, state_dir=args.state)
    else:
        df = job(spark, args.tables)
    if getattr(write, "prints", False):
        write(spark, args.tables, df, args.out)
    elif args.out:
        (write or _table())(spark, args.tables, df, args.out)
    else:
        S.dump(df)
    return 0


if __name__ == "__main__":
    sys.exit(main())
