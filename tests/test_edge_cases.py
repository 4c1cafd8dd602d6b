"""Hand-built inputs for the rules that the generated tables rarely hit."""

import pytest
from pyspark.sql import functions as F

from reelframe.functions import format_genres, full_match, format_tuple
from reelframe.operators.relational import cogroup, first_n_per_group
from reelframe.plans import catalog as C
from reelframe.plans import ingest as I
from reelframe.plans import quality as Q
from tests.tables import write_tables

MOVIES = [
    (1, "Low One (1990)", "Action|War"),
    (2, "Low Two (1991)", "Action|War"),
    (3, "Higher (1992)", "Action|War"),
    (4, "Lower But Wider (1993)", "Action|Drama|War"),
    (5, "Unrated (1994)", "Action|War"),
    (6, "Spacey (1995)", "Action|War "),
]
USERS = [
    (10, "F", 25, "1", "10027"),
    (11, "F", 21, "2", "10001"),
    (12, "F", 34, "3", "21000"),
    (13, "F", 20, "4", "10000"),
    (14, "F", 35, "5", "10000"),
    (15, "f", 25, "6", "10000"),
    (16, "F", None, "7", "10000"),
    (17, "F", 25, "8", " 10027"),
    (18, "F", 25, "9", "10027-1234"),
]
RATINGS = [
    (10, 1, 1.0, 100), (10, 2, 1.0, 101), (11, 1, 1.0, 102), (11, 1, 1.0, 102),
    (12, 1, 1.0, 103), (13, 2, 1.0, 104), (18, 2, None, 105),
    (10, 3, 5.0, 106), (10, 4, 0.0, 107), (99, 3, 4.0, 108), (10, 6, 0.0, 109),
]


@pytest.fixture()
def small(spark, scratch):
    return write_tables(spark, scratch, movies=MOVIES, users=USERS, ratings=RATINGS)


def test_flagship_keeps_ties_and_repeats(spark, small):
    got = sorted(r.user_id for r in C.lowest_rated_action_war_raters(spark, small).collect())
    # movies 1 and 2 tie at mean 1.0; 4 is not exactly Action|War, 6 has a trailing space,
    # 5 is unrated; user 11 rated movie 1 twice; 18's null rating of movie 2 still counts.
    assert got == [10, 10, 11, 11, 18]


def test_segment_filter_is_strict_and_whole_value(spark, small):
    got = sorted(r.user_id for r in C.segment_users(spark, small).collect())
    assert got == [10, 11, 18]


def test_full_match_rejects_substrings(spark):
    df = spark.createDataFrame([("10001",), ("21000",), ("01234",), ("1\n",), (None,)], "z string")
    assert [r.z for r in df.filter(full_match("z", "1.*")).collect()] == ["10001"]


def test_validate_counts(spark, small):
    got = {r.check_name: r.n_rows for r in Q.validate_ratings(spark, small).collect()}
    assert got == {"total": 11, "null_rating": 1, "bad_rating": 2, "null_ts": 0, "unknown_user": 1,
                   "unknown_movie": 0, "repeat": 1, "rerated": 2}


def test_cogroup_empty_bags_and_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n1"), (2, "b")], "k bigint, v string")
    right = spark.createDataFrame([(1, "x"), (1, "x"), (None, "n2"), (3, "z")], "k bigint, w string")
    rows = cogroup(left, right, "k", ["k", "v"], ["k", "w"], "l", "r").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.k, []).append((len(r.l), len(r.r)))
    assert by_key[1] == [(1, 2)]
    assert by_key[2] == [(1, 0)]
    assert by_key[3] == [(0, 1)]
    assert sorted(by_key[None]) == [(0, 1), (1, 0)]


def test_first_n_per_group_sizes(spark):
    rows = [(g, i) for g, n in (("a", 1), ("b", 5), ("c", 7)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int")
    got = first_n_per_group(df, ["g"], [F.col("i")], 5).groupBy("g").count().collect()
    assert {r.g: r["count"] for r in got} == {"a": 1, "b": 5, "c": 5}


def test_format_genres_lookup(spark):
    values = ["Children's", "Animation|Children's", "Children's|Adventure|Animation",
              "Children's|Animation", None]
    df = spark.createDataFrame([(v,) for v in values], "g string")
    got = [r[0] for r in df.select(format_genres("g", "<tag>")).collect()]
    assert got == ["1) Children's<tag>", "1) Children's &  2) Animation<tag>",
                   "1) Children's, 2) Adventure & 3) Animation <tag>", "Children's|Animation", None]


def test_format_tuple_nulls_and_commas(spark):
    df = spark.createDataFrame([(3, 7, "Long Road, The (1991)", None)], "c int, i bigint, t string, g string")
    line = df.select(format_tuple("c", "i", format_tuple("t", "g"))).first()[0]
    assert line == "(3,7,(Long Road, The (1991),null))"


# Made-up raw lines for the loader rules, including deliberately broken ones.
DAT_LINES = [
    (1, "movies.dat", "7::Long Road: The Sequel (1991)::Action|War"),
    (2, "movies.dat", '8::"Quoted" Title (1990)::Drama\r'),
    (3, "movies.dat", "9::Short"),
    (4, "movies.dat", "x12::Bad (1999)::Drama"),
    (5, "movies.dat", "7::Again (1992)::Comedy"),
    (6, "movies.dat", "12.0::Bad Id (1999)::Drama"),
    (7, "users.dat", "3::F::25::4::01234"),
    (8, "users.dat", "4::M::twenty::4::10027"),
    (9, "users.dat", ""),
    (10, "ratings.dat", "3::7::4::900000000"),
    (11, "ratings.dat", "3::7::3.5::900000000"),
    (12, "ratings.dat", "3::7::4::"),
    (13, "ratings.dat", "3::7::four::900000000"),
    (14, "samples.data", "1,1.5,13.1,3.5,1.2,72.5,0.5,8.6,0,0,2"),
    (15, "samples.data", "2,1.5,NA,3.5,1.2,72.5,0.5,8.6,0,0,2"),
    (16, "samples.data", "3,1.5,13.1,3.5,1.2,72.5,0.5,8.6,0,0,4.0"),
    (17, "samples.data", "4,-1.5,13.1,3.5,1.2,72.5,0.5,8.6,0,0,3,extra"),
    (18, "other.txt", "whatever"),
]


@pytest.fixture()
def drop(spark, scratch):
    return write_tables(spark, scratch, dat_lines=DAT_LINES)


def test_movie_loader_verdicts(spark, drop):
    got = {r.line_id: (r.status, r.movie_id, r.title) for r in I.load_movie_catalog(spark, drop).collect()}
    assert got[1] == ("ok", 7, "Long Road: The Sequel (1991)")
    assert got[2] == ("ok", 8, '"Quoted" Title (1990)')
    assert got[3][0] == "short" and got[4][0] == "bad_id" and got[6][0] == "bad_id"
    assert got[5] == ("duplicate", None, None)


def test_other_loaders(spark, drop):
    users = {r.line_id: (r.status, r.zip_code) for r in I.load_users_file(spark, drop).collect()}
    assert users == {7: ("ok", "01234"), 8: ("bad_age", None), 9: ("short", None)}
    ratings = {r.line_id: r.status for r in I.load_ratings_file(spark, drop).collect()}
    assert ratings == {10: "ok", 11: "bad_rating", 12: "bad_ts", 13: "bad_rating"}
    samples = {r.line_id: (r.status, r.label) for r in I.load_labeled_samples(spark, drop).collect()}
    assert samples == {14: ("ok", 2), 15: ("bad_feature", None), 16: ("bad_label", None), 17: ("ok", 3)}
    counts = {(r.source_file, r.status): r.n_lines for r in I.load_raw_drop(spark, drop).collect()}
    assert counts[("other.txt", "unknown_file")] == 1
    assert sum(counts.values()) == len(DAT_LINES)


def test_lenient_split_pads_and_ignores(spark, drop):
    got = {r.line_id: tuple(r)[1:] for r in
           I.parse_fields_lenient(spark, drop, "movies.dat", "::", 5).collect()}
    assert got[3] == (9, "9", "Short", None, None, None)
    assert got[2][3] == "Drama\r"


def test_item_vector_parsing(spark, scratch):
    # Made-up vector lines: trailing space, id written 12.0, doubled space, id alone.
    lines = [(1, "12.0 1 0 2 "), (2, "13 1  2 0"), (3, "14"), (4, "15 0.5 0 1"), (5, "x 1 2 3")]
    folder = write_tables(spark, scratch, vector_lines=lines)
    got = {r.line_id: (r.item_id, list(r.features)) for r in I.item_vectors(spark, folder, d=3).collect()}
    assert got == {1: (12, [1.0, 0.0, 2.0]), 4: (15, [0.5, 0.0, 1.0])}
    rest = {r.line_id: r.rest for r in I.strip_vector_ids(spark, folder).collect()}
    assert rest[2] == "1  2 0" and 3 not in rest
