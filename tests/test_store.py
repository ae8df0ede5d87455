"""Typed collections, their export from text files, and replacing stored movies by the catalog's.

All lines and documents are made up for the test.
"""

from __future__ import annotations

import datetime
import json
import os

import pytest

from cinestat.plans import store
from cinestat.operators.ingest import ingest_ratings
from cinestat.plans.versions import current_version, merge_movies, merge_ratings, replace_table
from cinestat.session import fresh_dir
from cinestat.sources.collections import Collection, append_documents, configured_collection, read_collection

from row_bags import bag

FLAGS = "|".join(["0"] * 19)
DRAMA = "|".join("1" if i == 8 else "0" for i in range(19))
MOVIES = [
    f"1|Höhenflug |05-Mar-1987||http://x|{DRAMA}",
    f"2||1-January-2001|02-Feb-2002||{FLAGS}",
    f"2||1-January-2001|02-Feb-2002||{FLAGS}",
    "broken",
]
RATINGS = ["1\t2\t5\t-3", "1\t2\t5\t-3", "7\t1\t9\t99999999999", "7\t1\t4.5\t1", ""]


def write_lines(folder, lines):
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))


def test_export_keeps_types_and_repeats(spark, tmp_path):
    write_lines(tmp_path / "movies", MOVIES)
    write_lines(tmp_path / "ratings", RATINGS)
    stored = store.stored_documents(spark, store.export_text_to_store(spark, str(tmp_path / "movies"), str(tmp_path / "ratings")))
    assert [f.dataType.simpleString() for f in stored.schema.fields] == [
        "string", "int", "string", "date", "date", "string", "array<string>", "int", "int", "bigint",
    ]
    second = ("movies", 2, "", datetime.date(2001, 1, 1), datetime.date(2002, 2, 2), "", [], None, None, None)
    assert bag(stored.collect()) == bag([
        ("movies", 1, "Höhenflug ", datetime.date(1987, 3, 5), None, "http://x", ["Drama"], None, None, None),
        second, second,
        *[("ratings", 2, None, None, None, None, None, 1, 5, -3)] * 2,
        ("ratings", 1, None, None, None, None, None, 7, 9, 99999999999),
    ])


def test_second_export_appends(spark, tmp_path):
    collection = Collection(target=str(tmp_path / "numbers"))
    rows = spark.range(3)
    append_documents(rows, collection)
    append_documents(rows, collection)
    assert read_collection(spark, collection, rows.schema).count() == 6


@pytest.mark.parametrize("zone", ["UTC", "America/Lima", "Asia/Tokyo"])
def test_dates_become_utc_midnight_where_a_store_keeps_times(spark, tmp_path, zone, monkeypatch):
    monkeypatch.setattr("cinestat.sources.collections.FOLDER_FORMATS", ())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        collection = Collection(target=str(tmp_path / "dates"))
        days = spark.sql("SELECT explode(array(DATE '1969-12-31', DATE '2024-02-29', NULL)) AS day")
        append_documents(days, collection)
        stored = spark.read.parquet(collection.target)
        assert stored.schema["day"].dataType.typeName() == "timestamp"
        assert sorted(r[0] for r in stored.selectExpr("unix_seconds(day)").collect() if r[0] is not None) == [-86400, 1709164800]
        assert bag(read_collection(spark, collection, days.schema).collect()) == bag(days.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_fields_stored_as_text_are_refused(spark, tmp_path):
    collection = Collection(target=str(tmp_path / "texts"))
    append_documents(spark.sql("SELECT '1' AS user_id"), collection)
    with pytest.raises(TypeError, match="user_id"):
        read_collection(spark, collection, "user_id INT")
    assert read_collection(spark, collection, "user_id STRING, age INT").first() == ("1", None)


def test_addresses_come_from_settings_and_are_not_shown(spark, tmp_path):
    options = tmp_path / "options.json"
    options.write_text(json.dumps({"connection.uri": "store://someone:made-up-password@host"}))
    settings = {"format": "somestore", "target": "somewhere", "options_file": str(options)}
    for key, value in settings.items():
        spark.conf.set(f"spark.cinestat.store.movies.{key}", value)
    try:
        found = configured_collection(spark, "movies")
    finally:
        for key in settings:
            spark.conf.unset(f"spark.cinestat.store.movies.{key}")
    assert (found.format, found.target, list(found.options)) == ("somestore", "somewhere", ["connection.uri"])
    assert "somewhere" not in repr(found) and "password" not in repr(found)


# --- synchronising ----------------------------------------------------------------

def document(oid, movie_id, title="old", **more):
    return json.dumps({"_id": {"$oid": oid * 24}, "movie_id": movie_id, "title": title, **more})


DOCS = [document("b", 1), document("a", 1, "older"), document("c", 5, genres=["Children"]), document("d", 5, genres=["Children"])]


def lines_of(spark, values):
    return spark.createDataFrame([(v, "a.item", i) for i, v in enumerate(values)], "value STRING, file_name STRING, line_no INT")


def test_sync_replaces_by_movie_and_settles(spark):
    folder, docs = fresh_dir(spark, "sync"), spark.createDataFrame([(d,) for d in DOCS], "value STRING")
    assert store.sync_movie_collection(spark, folder, lines_of(spark, MOVIES), docs)
    synced = bag(current_version(spark, folder).collect())
    other = (5, "old", None, None, None, ["Children"])
    assert synced == bag([
        ("a" * 24, 1, "Höhenflug ", datetime.date(1987, 3, 5), None, "http://x", ["Drama"]),
        (None, 2, "", datetime.date(2001, 1, 1), datetime.date(2002, 2, 2), "", []),
        ("c" * 24, *other), ("d" * 24, *other),
    ])
    assert not store.sync_movie_collection(spark, folder, lines_of(spark, MOVIES))
    assert bag(current_version(spark, folder).collect()) == synced
    assert store.sync_movie_collection(spark, folder, lines_of(spark, [MOVIES[0].replace("flug", "punkt")]))


def test_malformed_document_leaves_the_collection_untouched(spark):
    folder = fresh_dir(spark, "sync")
    docs = spark.createDataFrame([(d,) for d in [*DOCS, '{"movie_id": "x"}']], "value STRING")
    with pytest.raises(Exception, match="malformed movie document"):
        store.sync_movie_collection(spark, folder, lines_of(spark, MOVIES), docs)
    assert current_version(spark, folder) is None


def test_unfinished_version_is_passed_over(spark):
    folder = fresh_dir(spark, "table")
    assert replace_table(spark, folder, spark.range(2))
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(f"{folder}/version=1")
    assert current_version(spark, folder).count() == 2
    assert not replace_table(spark, folder, spark.range(2))
    assert replace_table(spark, folder, spark.range(3)) and current_version(spark, folder).count() == 3


def test_merging_a_batch_twice_changes_nothing(spark):
    folder = fresh_dir(spark, "ratings")
    first, second = (ingest_ratings(lines_of(spark, v)) for v in (["1\t2\t5\t10", "1\t3\t1\t10"], ["1\t2\t4\t20", "1\t3\t5\t9"]))
    assert merge_ratings(spark, folder, second) and merge_ratings(spark, folder, first)
    assert not merge_ratings(spark, folder, second) and not merge_ratings(spark, folder, first)
    assert bag(current_version(spark, folder).collect()) == [(1, 2, 4, 20), (1, 3, 1, 10)]


def test_late_catalog_file_does_not_undo_a_newer_one(spark):
    folder = fresh_dir(spark, "movies")
    newer = lines_of(spark, [MOVIES[0].replace("flug", "punkt")]).selectExpr("value", "'b.item' AS file_name", "line_no")
    assert merge_movies(spark, folder, newer)
    assert merge_movies(spark, folder, lines_of(spark, MOVIES))
    assert not merge_movies(spark, folder, newer) and not merge_movies(spark, folder, lines_of(spark, MOVIES))
    assert {r.movie_id: r.title for r in current_version(spark, folder).collect()} == {1: "Höhenpunkt ", 2: ""}


def test_collections_without_targets_work_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    with pytest.warns(UserWarning, match="no target"):
        collection = configured_collection(spark, "ratings")
    append_documents(spark.range(3), collection)
    assert read_collection(spark, collection, "id BIGINT").count() == 3
