import pytest

from reelframe.plans import catalog as C
from reelframe.plans import ingest as I
from reelframe.plans import quality as Q
from tests.oracle import assert_same

CASES = [
    (C.lowest_rated_action_war_raters, C.LOWEST_RATED_ACTION_WAR_RATERS_SQL),
    (C.segment_users, C.SEGMENT_USERS_SQL),
    (C.segment_raters_of_lowest_per_genre, C.SEGMENT_RATERS_OF_LOWEST_PER_GENRE_SQL),
    (C.zip_pattern_users, C.ZIP_PATTERN_USERS_SQL),
    (C.formatted_catalog, C.FORMATTED_CATALOG_SQL),
    (C.movies_with_exact_genres, C.MOVIES_WITH_EXACT_GENRES_SQL),
    (C.movies_with_genres_in, C.MOVIES_WITH_GENRES_IN_SQL),
    (C.movies_without_ratings, C.MOVIES_WITHOUT_RATINGS_SQL),
    (C.ratings_without_catalog, C.RATINGS_WITHOUT_CATALOG_SQL),
    (C.ratings_without_user, C.RATINGS_WITHOUT_USER_SQL),
    (C.movie_mean_ratings, C.MOVIE_MEAN_RATINGS_SQL),
    (C.lowest_mean_movies, C.LOWEST_MEAN_MOVIES_SQL),
    (C.lowest_mean_per_genre_string, C.LOWEST_MEAN_PER_GENRE_STRING_SQL),
    (C.segment_movie_means, C.SEGMENT_MOVIE_MEANS_SQL),
    (C.genre_string_rating_summary, C.GENRE_STRING_RATING_SUMMARY_SQL),
    (C.gender_movie_means, C.GENDER_MOVIE_MEANS_SQL),
    (C.ratings_with_catalog, C.RATINGS_WITH_CATALOG_SQL),
    (C.user_activity_summary, C.USER_ACTIVITY_SUMMARY_SQL),
    (C.distinct_rater_and_movie_counts, C.DISTINCT_RATER_AND_MOVIE_COUNTS_SQL),
    (C.first_ratings_per_movie, C.FIRST_RATINGS_PER_MOVIE_SQL),
    (C.latest_rating_per_pair, C.LATEST_RATING_PER_PAIR_SQL),
    (Q.validate_ratings, Q.VALIDATE_RATINGS_SQL),
    (Q.validate_users, Q.VALIDATE_USERS_SQL),
    (Q.duplicate_specimens, Q.DUPLICATE_SPECIMENS_SQL),
    (I.load_movie_catalog, I.LOAD_MOVIE_CATALOG_SQL),
    (I.load_users_file, I.LOAD_USERS_FILE_SQL),
    (I.load_ratings_file, I.LOAD_RATINGS_FILE_SQL),
    (I.load_labeled_samples, I.LOAD_LABELED_SAMPLES_SQL),
    (I.load_raw_drop, I.LOAD_RAW_DROP_SQL),
    (I.parse_fields_lenient, I.PARSE_FIELDS_LENIENT_SQL),
    (I.item_vectors, I.ITEM_VECTORS_SQL),
    (I.strip_vector_ids, I.STRIP_VECTOR_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), tables, sql)


def test_known_viewers_leave_before_pairs_are_counted(spark, data_root):
    plan = C.ratings_without_user(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.rindex("Aggregate") < plan.index("LeftAnti")
