"""Questions answered from text files with single colons (all lines made up for the tests)."""

import contextlib
import io
import os

import pytest

from reelframe import cli
from reelframe.plans import colon_files as CF
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(CF.lowest_rated_raters_from_files(spark, tables), tables, CF.LOWEST_RATED_RATERS_FROM_FILES_SQL)
    assert_same(CF.catalog_file_as_tuples(spark, tables), tables, CF.CATALOG_FILE_AS_TUPLES_SQL)


FILES = {
    "movies.dat": ["1:War One (1990):Action|War", "2:War Two (1991):Action|War", "2:War Two (1991):Action|War",
                   "3:War: Three (1992):Action|War", "7:Long Road, The (1991):Children's", ""],
    "users.dat": ["5:F:25:3:10001", "5:F:25:3:10001", "6:F:24:1:1", "7:M:25:1:10001", "8:F:x:1:10001"],
    # Movie 3 has the lowest mean, but a colon in its title shifts its genres.
    "ratings.dat": ["5:1:5:0", "5:2:2:0", "6:2:2.5:0", "6:2:four:0", "7:2:1:0", "8:2:1:0", "5:3:1:0", "5:2"],
}


@pytest.fixture()
def files(scratch):
    for name, lines in FILES.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    return scratch


def test_answers_from_files_are_printed_as_tuples(spark, files):
    for job, want in (("lowest_rated_raters_from_files", ["(5)"] * 4 + ["(6)"] * 2),
                      ("catalog_file_as_tuples", ["(,)", "(Long Road, The (1991),1) Children's<tag>)", "(War One (1990),Action|War)",
                                                  "(War Two (1991),Action|War)", "(War Two (1991),Action|War)",
                                                  "(War, Three (1992))"])):
        printed = io.StringIO()
        with contextlib.redirect_stdout(printed):
            assert cli.main([job, "--files", files]) == 0
        assert sorted(printed.getvalue().splitlines()) == want


def test_every_row_is_printed(spark, scratch):
    spark.range(1000).selectExpr("id AS movie_id", "'t' AS title", "'g' AS genres").write.parquet(f"{scratch}/movies.parquet")
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        cli.main(["movies_with_exact_genres", "--tables", scratch])
        cli.main(["formatted_catalog", "--tables", scratch])
    assert printed.getvalue().splitlines() == ["(t,g)"] * 1000


def test_relation_keeps_every_line(spark):
    lines = spark.createDataFrame([(1, "users.dat", "a::3"), (2, "users.dat", "")], "line_id long, source_file string, line string")
    assert rows_of_spark(CF.relation(lines, "users.dat")) == [(1, "a", None, "3", None, None), (2, None, None, None, None, None)]
