"""Text sources and sinks: round trips through fresh folders."""

import os

import pytest
from pyspark.sql import functions as F

from reelframe.functions.udf import register_udf
from reelframe.sources import sinks, text
from reelframe.sources.folders import add_rows, read_rows, write_new


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_read_delimited_double_colon_keeps_quotes_and_colons(spark, scratch):
    # Made-up catalog lines: a title with ':' and one starting with a quote; a short line.
    path = _write(scratch, "movies.dat", ['7::Long Road: Part 2 (1991)::Action|War',
                                          '8::"Quoted" (1990)::Drama', '9::Short'])
    df = text.read_delimited(spark, path, "movie_id long, title string, genres string", sep="::")
    rows = {r.movie_id: (r.title, r.genres) for r in df.collect()}
    assert rows == {7: ("Long Road: Part 2 (1991)", "Action|War"), 8: ('"Quoted" (1990)', "Drama"),
                    9: ("Short", None)}


def test_keyed_vectors_and_labelled_points_from_files(spark, scratch):
    vec = _write(scratch, "vectors.txt", ["12.0 1 0 2 ", "13 1  2 0", "14"])
    got = text.read_keyed_vectors(spark, vec, 3).collect()
    assert [(r.item_id, list(r.features)) for r in got] == [(12, [1.0, 0.0, 2.0])]
    pts = _write(scratch, "samples.data", ["1,1.5,13.1,3.5,1.2,72.5,0.5,8.6,0,0,2", "2,NA,1,1,1,1,1,1,1,1,1"])
    rows = sorted(text.read_labeled_points(spark, pts).collect(), key=lambda r: r.line_id)
    assert [r.status for r in rows] == ["ok", "bad_feature"] and rows[0].label == 2


def test_tuple_lines_round_trip(spark, scratch):
    df = spark.createDataFrame([(0, 5, "A, B (1999)", "Drama"), (1, 6, None, "War")],
                               "cluster int, item_id long, title string, genres string")
    out = os.path.join(scratch, "report")
    sinks.write_lines(sinks.tuple_lines(df, "cluster", "item_id", F.lit(None)), out)
    back = sorted(r.line for r in text.read_lines(spark, out).collect())
    assert back == ["(0,5,null)", "(1,6,null)"]
    printed = []
    sinks.dump(df.select("item_id", "title"), out=printed.append)
    assert sorted(printed) == ["(5,A, B (1999))", "(6,null)"]


def test_registered_python_function_in_sql(spark):
    register_udf(spark, "shout", lambda s: None if s is None else s.upper() + "!", "string")
    got = spark.sql("SELECT shout(g) AS s FROM VALUES ('war'), (NULL) AS t(g)").collect()
    assert sorted(r.s or "" for r in got) == ["", "WAR!"]


def test_strip_leading_field_file(spark, scratch):
    path = _write(scratch, "lines.txt", ["7 1  2", "7", "8 3 "])
    rest = text.strip_leading_field(text.read_lines(spark, path, with_line_id=True)).collect()
    assert sorted(r.rest for r in rest) == ["1  2", "3 "]


def test_cli_writes_flagship_lines(spark, data_root, scratch):
    from reelframe.cli import main
    from reelframe.plans.catalog import lowest_rated_action_war_raters
    tables = f"{data_root}/sf0.01"
    out = os.path.join(scratch, "flagship")
    assert main(["lowest_rated_action_war_raters", "--tables", tables, "--out", out]) == 0
    lines = sorted(r.line for r in text.read_lines(spark, out).collect())
    want = sorted(f"({r.user_id})" for r in lowest_rated_action_war_raters(spark, tables).collect())
    assert lines == want and lines


def test_results_are_never_replaced(spark, scratch):
    out = os.path.join(scratch, "out")
    write_new(spark.range(3), out)
    with pytest.raises(FileExistsError):
        write_new(spark.range(5), out)
    assert spark.read.parquet(out).count() == 3


def test_a_table_grows_by_deliveries(spark, scratch):
    schema, out = "x long, kind string", os.path.join(scratch, "table")
    first, second = [(1, "a"), (1, "a"), (None, None)], [(2, "b"), (None, "b")]

    def rows():
        return sorted(map(str, (tuple(r) for r in read_rows(spark, out, schema).select("x", "kind").collect())))

    add_rows(spark.createDataFrame(first, schema), out, ["kind"])
    # Made-up leftover of a stopped write: it has no mark of success.
    os.makedirs(f"{out}/attempt=stopped/kind=a")
    with open(f"{out}/attempt=stopped/kind=a/part-0.parquet", "w") as file:
        file.write("half a file")
    for delivery in (first, second, second, first + second):
        add_rows(spark.createDataFrame(delivery, schema), out, ["kind"])
    assert rows() == sorted(map(str, first + second))


def test_loading_a_file_twice_and_a_second_delivery(spark, scratch):
    from reelframe.sources import raw_drop
    # Made-up raw lines: two deliveries of one file, each with a line that cannot be read.
    schema = "line_id long, source_file string, line string"
    deliveries = [[(1, "ratings.dat", "1::2::3::978300760"), (2, "ratings.dat", "junk")],
                  [(3, "ratings.dat", "1::3::4::978300761"), (4, "ratings.dat", "more junk")]]
    for delivery in (deliveries[0], deliveries[1], deliveries[1]):
        lines = spark.createDataFrame(delivery, schema)
        raw_drop.write_loaded_file(raw_drop.rating_lines(lines, "ratings.dat"), "ratings.dat",
                                   f"{scratch}/ratings", f"{scratch}/quarantine")
    assert sorted(r.line_id for r in spark.read.parquet(f"{scratch}/ratings").collect()) == [1, 3]
    assert sorted(r.line_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [2, 4]
