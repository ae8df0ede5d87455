"""Ready-to-run forms of every operator over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding the raw
Parquet tables (``rating_lines``, ``movie_lines``, ``user_lines``,
``genre_lines``, ``movie_docs``, ``rating_docs``) and returns a DataFrame.
Nothing is collected: the caller decides when to run it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators import activity as T
from cinestat.operators import analytics as A
from cinestat.operators import catalog as C
from cinestat.operators import documents as D
from cinestat.operators import ingest as I
from cinestat.operators import mart as W
from cinestat.operators import quality as Q
from cinestat.operators import sketches as S
from cinestat.plans import landing as L
from cinestat.plans import report as R
from cinestat.plans import store
from cinestat.plans.versions import current_version, merge_movies, merge_ratings, table_folder
from cinestat.session import fresh_dir
from cinestat.sources.tables import read_table


def _ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.ingest_ratings(read_table(spark, source_dir, "rating_lines"))


def _movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.ingest_movies(read_table(spark, source_dir, "movie_lines"))


def _users(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.ingest_users(read_table(spark, source_dir, "user_lines"))


def _profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.current_profiles(read_table(spark, source_dir, "user_lines"))


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.current_catalog(read_table(spark, source_dir, "movie_lines"))


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.ingest_ratings(read_table(spark, source_dir, "panel_lines"))


def _joined(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.join_year_ratings(_movies(spark, source_dir), _ratings(spark, source_dir))


# --- ingest -----------------------------------------------------------------

def ingest_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ratings from the tab-separated feed, corrupt lines dropped."""
    return _ratings(spark, source_dir)


def ingest_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed movies from the pipe-separated catalog, corrupt lines dropped."""
    return _movies(spark, source_dir)


def ingest_movies_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies parsed as the original exporter did (copied video date, old labels)."""
    return I.ingest_movies(read_table(spark, source_dir, "movie_lines"), compat=True)


def rejected_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating lines that the ingest drops, written to a quarantine table and read from it."""
    return L.land_and_read(spark, I.rejected_ratings(read_table(spark, source_dir, "rating_lines")), "rejected-ratings")


def rejected_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog lines that the ingest drops, written to a quarantine table and read from it."""
    return L.land_and_read(spark, I.rejected_movies(read_table(spark, source_dir, "movie_lines")), "rejected-movies")


def decode_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.decode_genres(
        read_table(spark, source_dir, "movie_lines"), read_table(spark, source_dir, "genre_lines")
    )


def parse_release_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.parse_release_dates(read_table(spark, source_dir, "movie_lines"))


def ingest_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _users(spark, source_dir)


def ingest_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.ingest_genres(read_table(spark, source_dir, "genre_lines"))


# --- analytics --------------------------------------------------------------

def movie_rating_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.movie_rating_pairs(_ratings(spark, source_dir))


def movie_release_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.movie_release_years(_movies(spark, source_dir))


def join_year_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _joined(spark, source_dir)


def count_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.count_rows(_ratings(spark, source_dir), "n_ratings")


def count_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.count_rows(_movies(spark, source_dir), "n_movies")


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rating_distribution(_ratings(spark, source_dir))


def rating_distribution_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rating_distribution_sorted(_ratings(spark, source_dir))


def year_rating_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.year_rating_totals(_movies(spark, source_dir), _ratings(spark, source_dir))


def avg_rating_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.avg_rating_by_year(_movies(spark, source_dir), _ratings(spark, source_dir))


def best_rated_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release years ranked by rounded mean rating: the flagship report."""
    return A.best_rated_years(_movies(spark, source_dir), _ratings(spark, source_dir))


def avg_rating_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.avg_rating_by_genre(_movies(spark, source_dir), _ratings(spark, source_dir))


def avg_rating_by_genre_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.avg_rating_by_genre_year(_movies(spark, source_dir), _ratings(spark, source_dir))


def genre_movie_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.genre_movie_counts(_movies(spark, source_dir))


def rating_distribution_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rating_distribution_by_year(_movies(spark, source_dir), _ratings(spark, source_dir))


def movies_per_release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.movies_per_release_year(_movies(spark, source_dir))


def movie_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.movie_rating_stats(_ratings(spark, source_dir))


def ratings_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.ratings_per_user(_ratings(spark, source_dir))


def most_rated_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.most_rated_movies(_movies(spark, source_dir), _ratings(spark, source_dir))


def top_movies_per_release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_movies_per_release_year(_movies(spark, source_dir), _ratings(spark, source_dir))


def monthly_rating_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_rating_volume(_ratings(spark, source_dir))


def avg_rating_by_occupation(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.avg_rating_by_profile(
        _ratings(spark, source_dir), _users(spark, source_dir), "occupation", upper=False
    )


def avg_rating_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.avg_rating_by_profile(
        _ratings(spark, source_dir), _users(spark, source_dir), "gender", upper=True
    )


def avg_rating_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating per age band of the rating users (profiles joined on user id)."""
    return Q.avg_rating_by_age_group(_ratings(spark, source_dir), _users(spark, source_dir))


def catalog_quality_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog file: lines read, accepted and rejected."""
    return Q.catalog_quality_by_file(read_table(spark, source_dir, "movie_lines"))


def rejected_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile lines the user ingest drops, with their warning message."""
    return I.rejected_users(read_table(spark, source_dir, "user_lines"))


def users_without_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.users_without_profile(_ratings(spark, source_dir), _users(spark, source_dir))


def orphan_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.orphan_ratings(_ratings(spark, source_dir), _movies(spark, source_dir))


def unrated_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.unrated_movies(_movies(spark, source_dir), _ratings(spark, source_dir))


def duplicate_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_titles(_movies(spark, source_dir))


def title_year_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.title_year_mismatch(_movies(spark, source_dir))


def repeated_movie_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.repeated_movie_ids(_movies(spark, source_dir))


def duplicate_rating_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_rating_lines(_ratings(spark, source_dir))


def ingest_quality_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.ingest_quality_by_file(read_table(spark, source_dir, "rating_lines"))


def rerated_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rerated_pairs(_ratings(spark, source_dir))


def current_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of current ratings after the feed's ratings are merged into it."""
    folder = table_folder(spark, "current-ratings")
    merge_ratings(spark, folder, _ratings(spark, source_dir))
    return current_version(spark, folder)


def late_rating_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.late_rating_lines(read_table(spark, source_dir, "rating_lines"))


def future_rating_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.future_rating_lines(read_table(spark, source_dir, "rating_lines"))


def out_of_range_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.out_of_range_ratings(read_table(spark, source_dir, "rating_lines"))


def user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users of each starting month still rate in every later month."""
    return A.user_retention(_ratings(spark, source_dir))


def genre_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.genre_pair_counts(_movies(spark, source_dir))


def upsert_movie_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movie table, one current row per movie id, after the catalog files are merged into it."""
    folder = table_folder(spark, "movies")
    merge_movies(spark, folder, read_table(spark, source_dir, "movie_lines"))
    return current_version(spark, folder).select(*I.MOVIE_COLUMNS)


def dedupe_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rating events, landed as a table and read back."""
    return L.land_and_read(spark, A.dedupe_ratings(_ratings(spark, source_dir)), "deduped-ratings")


def rating_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sittings of every user: ratings at most half an hour apart."""
    return T.rating_sessions(dedupe_ratings(spark, source_dir))


def rating_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a movie's ratings surge against the weeks before."""
    return T.rating_bursts(A.dedupe_ratings(_ratings(spark, source_dir)))


def rating_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and means by genre, release decade and gender, with all subtotals."""
    ratings = A.dedupe_ratings(_ratings(spark, source_dir))
    return W.rating_subtotals(ratings, _catalog(spark, source_dir), _profiles(spark, source_dir))


# --- landing jobs and the report ---------------------------------------------

def build_ratings_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table of ratings with their movie and user, landed and read back."""
    ratings = A.dedupe_ratings(_ratings(spark, source_dir))
    wide = W.ratings_mart(ratings, _catalog(spark, source_dir), _profiles(spark, source_dir))
    return L.land_and_read(spark, wide, "ratings-mart")


def load_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.load_ratings(spark, read_table(spark, source_dir, "rating_lines"))[1]


def load_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.load_movies(spark, read_table(spark, source_dir, "movie_lines"))[1]


def analytics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.analytics_report(
        spark, read_table(spark, source_dir, "rating_lines"), read_table(spark, source_dir, "movie_lines")
    )


# --- documents ---------------------------------------------------------------

def _stored_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.movies_from_documents(read_table(spark, source_dir, "movie_docs"))


def _stored_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.ratings_from_documents(read_table(spark, source_dir, "rating_docs"))


def movies_to_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.movies_to_documents(_movies(spark, source_dir))


def movies_to_documents_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.movies_to_documents(I.ingest_movies(read_table(spark, source_dir, "movie_lines"), compat=True))


def ratings_to_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.ratings_to_documents(_ratings(spark, source_dir))


def write_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie documents appended to a new folder target, as stored there."""
    return L.round_trip_documents(spark, D.movies_to_documents(_movies(spark, source_dir)))


def movies_from_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_movies(spark, source_dir)


def ratings_from_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_ratings(spark, source_dir)


def dedupe_movie_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dedupe_movie_documents(_stored_movies(spark, source_dir))


def dedupe_rating_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dedupe_rating_documents(_stored_ratings(spark, source_dir))


def migrate_movie_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored movies in catalog genre spelling, written as documents to a new target and read back.

    The target is the ``movies_migrated`` collection of the session
    configuration; reading it back goes through the strict document read.
    """
    return L.migrate_movie_collection(spark, read_table(spark, source_dir, "movie_docs"))


def catalog_store_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.catalog_store_diff(_movies(spark, source_dir), _stored_movies(spark, source_dir))


def rating_store_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.rating_store_diff(_ratings(spark, source_dir), _stored_ratings(spark, source_dir))


def export_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.export_collections(
        spark, read_table(spark, source_dir, "movie_lines"), read_table(spark, source_dir, "rating_lines")
    )


def import_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.import_collections(
        spark, read_table(spark, source_dir, "movie_docs"), read_table(spark, source_dir, "rating_docs")
    )[1]


def sync_movie_collection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored movie collection brought in line with the catalog files, read back after the run."""
    folder = fresh_dir(spark, "movie-collection")
    store.sync_movie_collection(
        spark, folder, read_table(spark, source_dir, "movie_lines"), read_table(spark, source_dir, "movie_docs")
    )
    return current_version(spark, folder)


# --- estimates ---------------------------------------------------------------

def approx_distinct_raters_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.approx_distinct_raters_by_year(_movies(spark, source_dir), _ratings(spark, source_dir))


def approx_most_rated_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.heavy_hitter_movies(_ratings(spark, source_dir))


def approx_movie_popularity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.movie_popularity_quantiles(_ratings(spark, source_dir))


# --- rating model ---------------------------------------------------------------

def predict_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out (user, movie) pairs with their rating and the model's prediction."""
    from cinestat.operators import model as M

    return M.held_out_predictions(_ratings(spark, source_dir))


def backtest_rating_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last rating of every panel member beside the prediction of a model that learned from the earlier ones.

    The errors of the model and of the plain mean are landed as the table ``backtest-errors``.
    """
    from cinestat.operators import model as M

    predictions, errors = M.backtest(_panel(spark, source_dir))
    L.land(spark, errors, "backtest-errors")
    return predictions


def similar_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten partners of every rated catalog movie, most similar first."""
    from cinestat.operators import similar

    return similar.similar_movies(_ratings(spark, source_dir), _catalog(spark, source_dir))


def segment_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel members in five segments of like taste."""
    from cinestat.operators import segments

    return segments.segment_viewers(_panel(spark, source_dir), _catalog(spark, source_dir))


# --- recommendations ------------------------------------------------------------

def recommend_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten unseen movies per rating user, ranked by the ratings of users of the same taste."""
    from cinestat.operators import recommend as RM

    return RM.recommend_movies(_movies(spark, source_dir), _ratings(spark, source_dir))
