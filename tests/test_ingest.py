"""Line parsing: which lines are accepted, what they become, and the reject messages."""

from __future__ import annotations

import datetime

from cinestat.operators import ingest as I

TAB = "\t"


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


def test_rating_acceptance(spark):
    accepted = {
        "1\t2\t5\t100": (1, 2, 5, 100),
        "+1\t02\t5\t100\textra": (1, 2, 5, 100),
        "3\t4\t10\t1700000000000": (3, 4, 10, 1700000000000),
        "-1\t4\t0\t-5": (-1, 4, 0, -5),
    }
    rejected = [
        "", " 1\t2\t5\t100", "1\t2\t5.0\t100", "1\t2\t5\t", "1\t2\t5\t100\r", "2147483648\t1\t5\t1",
        "1,2,5,100", '1\t2\t"5"\t100', "user_id\tmovie_id\trating\ttimestamp", "1\t2\t5",
        "1\t2\t 5\t100", "1\t2\t5\t99999999999999999999",
    ]
    df = lines(spark, list(accepted) + rejected)
    got = sorted(tuple(r) for r in I.ingest_ratings(df).collect())
    assert got == sorted(accepted.values())
    assert I.rejected_ratings(df).count() == len(rejected)


def test_rating_reject_messages(spark):
    df = lines(spark, ["1\t1\t5\t", "", "a\tb", "x\t\t"])
    got = {r.raw_line: r.message for r in I.rejected_ratings(df).collect()}
    assert got == {
        "1\t1\t5\t": "corrupted rating record: 1|1|5",
        "": "corrupted rating record: ",
        "a\tb": "corrupted rating record: a|b",
        "x\t\t": "corrupted rating record: x",
    }


FLAGS = "|".join(["0"] * 19)


def movie(id_="1", title="T (1995)", release="01-Jan-1995", video="", url="u", flags=FLAGS):
    return "|".join([id_, title, release, video, url, flags])


def test_movie_dates(spark):
    cases = {
        movie(release="4-Feb-1971"): datetime.date(1971, 2, 4),
        movie(release="04-FEBRUARY-1971"): datetime.date(1971, 2, 4),
        movie(release="04-feb-1971"): datetime.date(1971, 2, 4),
        movie(release="01-Jan-1922"): datetime.date(1922, 1, 1),
    }
    bad = [movie(release=r) for r in ["31-Feb-1995", "01-Jan-95", "1995-01-01", "", "1-Janx-1995"]]
    df = lines(spark, list(cases) + bad)
    got = sorted(r.release for r in I.ingest_movies(df).collect())
    assert got == sorted(cases.values())
    assert I.rejected_movies(df).count() == len(bad)


def test_movie_fields_and_flags(spark):
    flags = ["0"] * 19
    flags[0], flags[4], flags[16], flags[5] = "1", "1", "1", "2"
    good = [
        movie(id_="0012", title="Odd title ", video="n/a", url="", flags="|".join(flags)),
        movie(id_="+5", video="05-Mar-1987", flags=FLAGS + "|extra"),
    ]
    bad = [
        movie(flags="|".join(["x"] + ["0"] * 18)),
        movie(flags="|".join([" 1"] + ["0"] * 18)),
        movie(flags="|".join(["0"] * 18)),
        movie(id_="1a"),
        movie(id_="2147483648"),
    ]
    df = lines(spark, good + bad)
    rows = {r.movie_id: r for r in I.ingest_movies(df).collect()}
    assert set(rows) == {12, 5}
    assert rows[12].title == "Odd title " and rows[12].imdb_url == "" and rows[12].video_release is None
    assert rows[12].genres == ["unknown", "Children's", "Thriller"]
    assert rows[5].genres == [] and rows[5].video_release == datetime.date(1987, 3, 5)
    compat = {r.movie_id: r for r in I.ingest_movies(df, compat=True).collect()}
    assert compat[12].genres == ["unknown", "Children", "Thrille"]
    assert compat[5].video_release == compat[5].release
    messages = [r.message for r in I.rejected_movies(df).collect()]
    assert all(m.startswith("corrupted movie record: ") for m in messages)
    assert len(messages) == len(bad)


def test_genre_list_decodes_flags(spark):
    genre_lines = lines(spark, [f"{name}|{i}" for i, name in enumerate(
        ["unknown", "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary",
         "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi",
         "Thriller", "War", "Western"])] + [""])
    flags = ["0"] * 19
    flags[1], flags[18] = "1", "1"
    movies = lines(spark, [movie(flags="|".join(flags))])
    assert I.ingest_genres(genre_lines).count() == 19
    assert [r.genres for r in I.decode_genres(movies, genre_lines).collect()] == [["Action", "Western"]]


def test_users(spark):
    df = lines(spark, ["1|24|M|technician|85711", "2||f| Writer |0213A", "3|x|M|a|b|extra", "4|1|M", "", "z|1|M|a|b"])
    rows = {r.user_id: r for r in I.ingest_users(df).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[2].age is None and rows[2].occupation == " Writer " and rows[2].zip == "0213A"
    assert rows[3].age is None


def test_accepted_plus_rejected_is_input(spark, data_root):
    import os

    from cinestat.sources.tables import read_table

    for folder in ("odd", "sf0.001"):
        source = os.path.join(data_root, folder)
        rl = read_table(spark, source, "rating_lines")
        assert I.ingest_ratings(rl).count() + I.rejected_ratings(rl).count() == rl.count()
        ml = read_table(spark, source, "movie_lines")
        assert I.ingest_movies(ml).count() + I.rejected_movies(ml).count() == ml.count()
