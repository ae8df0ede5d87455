"""Document shapes, strict reads, and maintenance of stored collections."""

from __future__ import annotations

import datetime

import pytest
from cinestat.plans.landing import export_collections, export_target, migrate_movie_collection
from cinestat.session import fresh_dir

MOVIE_SCHEMA = "movie_id INT, title STRING, release DATE, video_release DATE, imdb_url STRING, genres ARRAY<STRING>"
OID = "5f0c2a9b1d3e4f5a6b7c8d9e"


def docs(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


def test_migration_refuses_a_used_target(spark):
    stored = docs(spark, ['{"_id":{"$oid":"%s"},"movie_id":1,"title":"A","genres":["Thrille"]}' % OID])
    name = "spark.cinestat.export.movies_migrated.target"
    spark.conf.set(name, fresh_dir(spark, "migrated"))
    try:
        assert migrate_movie_collection(spark, stored).first().genres == ["Thriller"]
        with pytest.raises(ValueError, match="must be new"):
            migrate_movie_collection(spark, stored)
    finally:
        spark.conf.unset(name)


def test_writer_options_come_from_a_file(spark, tmp_path):
    # The address is made up for the test.
    (tmp_path / "options.json").write_text('{"connection.uri": "store://user:word@host"}')
    name = "spark.cinestat.export.movies.options_file"
    spark.conf.set(name, str(tmp_path / "options.json"))
    try:
        assert export_target(spark, "movies")[2] == {"connection.uri": "store://user:word@host"}
    finally:
        spark.conf.unset(name)


def test_export_without_targets_runs_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    movies = docs(spark, ["1|H|05-Mar-1987||u|" + "|".join(["0"] * 19)])
    with pytest.warns(UserWarning, match="no target"):
        counts = export_collections(spark, movies, docs(spark, ["1\t1\t5\t100", "1\t2\t5\t100"])).collect()
    assert {r.collection: r.n_documents for r in counts} == {"movies": 1, "ratings": 2}


def test_migration_without_a_target_runs_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    stored = docs(spark, ['{"_id":{"$oid":"%s"},"movie_id":1,"title":"A","genres":["Children"]}' % OID])
    with pytest.warns(UserWarning, match="no target"):
        assert migrate_movie_collection(spark, stored).first().genres == ["Children's"]
