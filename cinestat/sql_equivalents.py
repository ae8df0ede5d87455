"""The same results as the jobs, written as plain SQL for DuckDB.

Each constant computes one job's result from the raw tables, registered as
views under their own names (``rating_lines``, ``movie_lines``,
``user_lines``, ``movie_docs``, ``rating_docs``). They are an independent
statement of what the Spark jobs return: the tests run both and compare.
They parse lines with DuckDB's own functions, so a parser mistake on the
Spark side shows up as a difference.
"""

from __future__ import annotations

# Ratings accepted by the ingest: four tab-separated strict integers, then
# any further fields; the casts catch overflow.
_RATINGS = r"""
parsed_ratings AS (
    SELECT file_name, line_no, file_time, value,
           string_split(value, chr(9)) AS f,
           regexp_full_match(value, '(?s)[+-]?[0-9]+\t[+-]?[0-9]+\t[+-]?[0-9]+\t[+-]?[0-9]+(\t.*)?') AS shaped
    FROM rating_lines
),
typed_ratings AS (
    SELECT file_name, line_no, file_time, value,
           CASE WHEN shaped THEN TRY_CAST(f[1] AS INTEGER) END AS user_id,
           CASE WHEN shaped THEN TRY_CAST(f[2] AS INTEGER) END AS movie_id,
           CASE WHEN shaped THEN TRY_CAST(f[3] AS INTEGER) END AS rating,
           CASE WHEN shaped THEN TRY_CAST(f[4] AS BIGINT) END AS "timestamp"
    FROM parsed_ratings
),
ratings AS (
    SELECT * FROM typed_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND "timestamp" IS NOT NULL
)"""

# Movies accepted by the ingest: id, title, a day-month-year release date,
# video date, URL and nineteen integer flags; labels in catalog spelling.
_MOVIES = r"""
parsed_movies AS (
    SELECT file_name, line_no, value, string_split(value, '|') AS f
    FROM movie_lines
    WHERE regexp_full_match(value, '(?s)[+-]?[0-9]+\|[^|]*\|[^|]*\|[^|]*\|[^|]*(\|[+-]?[0-9]+){19}(\|.*)?')
),
dated_movies AS (
    SELECT file_name, line_no, f,
           TRY_CAST(f[1] AS INTEGER) AS movie_id,
           CASE WHEN regexp_full_match(f[3], '[0-9]{1,2}-[A-Za-z]+-[0-9]{4}')
                THEN COALESCE(try_strptime(f[3], '%d-%b-%Y'), try_strptime(f[3], '%d-%B-%Y'))::DATE END AS release,
           CASE WHEN regexp_full_match(f[4], '[0-9]{1,2}-[A-Za-z]+-[0-9]{4}')
                THEN COALESCE(try_strptime(f[4], '%d-%b-%Y'), try_strptime(f[4], '%d-%B-%Y'))::DATE END AS video_release,
           [TRY_CAST(x AS INTEGER) FOR x IN f[6:24]] AS flags
    FROM parsed_movies
),
movies AS (
    SELECT file_name, line_no, flags, movie_id, f[2] AS title, release, video_release, f[5] AS imdb_url,
           [['unknown', 'Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime',
             'Documentary', 'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery',
             'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western'][i]
            FOR i IN range(1, 20) IF flags[i] = 1] AS genres
    FROM dated_movies
    WHERE movie_id IS NOT NULL AND release IS NOT NULL
      AND list_bool_and([x IS NOT NULL FOR x IN flags])
)"""

# Users accepted by the ingest: at least five fields and an integer id.
_USERS = r"""
users AS (
    SELECT TRY_CAST(f[1] AS INTEGER) AS user_id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
           f[3] AS gender, f[4] AS occupation, f[5] AS zip
    FROM (SELECT string_split(value, '|') AS f FROM user_lines)
    WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
)"""

_JOINED = """
joined AS (
    SELECT m.movie_id, year(m.release)::INTEGER AS release_year, r.rating, r.user_id
    FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


def _mean(total: str, count: str) -> str:
    return f"round_even({total}::DOUBLE / {count} * 100, 0) / 100"


INGEST_RATINGS = _with(_RATINGS) + 'SELECT user_id, movie_id, rating, "timestamp" FROM ratings'

COUNT_RATINGS = _with(_RATINGS) + "SELECT COUNT(*)::BIGINT AS n_ratings FROM ratings"

COUNT_MOVIES = _with(_MOVIES) + "SELECT COUNT(*)::BIGINT AS n_movies FROM movies"

INGEST_MOVIES = _with(_MOVIES) + (
    "SELECT movie_id, title, release, video_release, imdb_url, genres FROM movies"
)

MOVIE_RATING_PAIRS = _with(_RATINGS) + "SELECT movie_id, rating FROM ratings"

MOVIE_RELEASE_YEARS = _with(_MOVIES) + (
    "SELECT movie_id, year(release)::INTEGER AS release_year FROM movies"
)

JOIN_YEAR_RATINGS = _with(_RATINGS, _MOVIES, _JOINED) + "SELECT movie_id, release_year, rating FROM joined"

RATING_DISTRIBUTION = _with(_RATINGS) + (
    "SELECT rating, COUNT(*)::BIGINT AS n_ratings FROM ratings GROUP BY rating"
)

RATING_DISTRIBUTION_SORTED = _with(_RATINGS) + (
    "SELECT (ROW_NUMBER() OVER (ORDER BY rating DESC))::INTEGER AS position, rating, COUNT(*)::BIGINT AS n_ratings "
    "FROM ratings GROUP BY rating"
)

YEAR_RATING_TOTALS = _with(_RATINGS, _MOVIES, _JOINED) + (
    "SELECT release_year, SUM(rating)::BIGINT AS rating_sum, COUNT(*)::BIGINT AS n_ratings "
    "FROM joined GROUP BY release_year"
)

AVG_RATING_BY_YEAR = _with(_RATINGS, _MOVIES, _JOINED) + (
    f"SELECT release_year, {_mean('SUM(rating)', 'COUNT(*)')} AS avg_rating FROM joined GROUP BY release_year"
)

BEST_RATED_YEARS = _with(_RATINGS, _MOVIES, _JOINED) + f"""
SELECT (ROW_NUMBER() OVER (ORDER BY avg_rating DESC, release_year ASC))::INTEGER AS position,
       release_year, avg_rating
FROM (SELECT release_year, {_mean('SUM(rating)', 'COUNT(*)')} AS avg_rating FROM joined GROUP BY release_year)"""

RATING_DISTRIBUTION_BY_YEAR = _with(_RATINGS, _MOVIES, _JOINED) + (
    "SELECT release_year, rating, COUNT(*)::BIGINT AS n_ratings FROM joined GROUP BY release_year, rating"
)

MOVIES_PER_RELEASE_YEAR = _with(_MOVIES) + (
    "SELECT year(release)::INTEGER AS release_year, COUNT(*)::BIGINT AS n_movies FROM movies GROUP BY 1"
)

GENRE_MOVIE_COUNTS = _with(_MOVIES) + (
    "SELECT genre, COUNT(*)::BIGINT AS n_movies FROM (SELECT UNNEST(genres) AS genre FROM movies) GROUP BY genre"
)

AVG_RATING_BY_GENRE = _with(_RATINGS, _MOVIES) + f"""
SELECT genre, COUNT(*)::BIGINT AS n_ratings, {_mean('SUM(rating)', 'COUNT(*)')} AS avg_rating
FROM (SELECT UNNEST(m.genres) AS genre, r.rating FROM ratings r JOIN movies m ON r.movie_id = m.movie_id)
GROUP BY genre"""

AVG_RATING_BY_GENRE_YEAR = _with(_RATINGS, _MOVIES) + f"""
SELECT genre, release_year, COUNT(*)::BIGINT AS n_ratings, {_mean('SUM(rating)', 'COUNT(*)')} AS avg_rating
FROM (SELECT UNNEST(m.genres) AS genre, year(m.release)::INTEGER AS release_year, r.rating
      FROM ratings r JOIN movies m ON r.movie_id = m.movie_id)
GROUP BY genre, release_year"""

MOVIE_RATING_STATS = _with(_RATINGS) + f"""
SELECT movie_id, COUNT(*)::BIGINT AS n_ratings, COUNT(DISTINCT user_id)::BIGINT AS n_users,
       SUM(rating)::BIGINT AS rating_sum, {_mean('SUM(rating)', 'COUNT(*)')} AS avg_rating,
       MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp
FROM ratings GROUP BY movie_id"""

RATINGS_PER_USER = _with(_RATINGS) + f"""
SELECT user_id, COUNT(*)::BIGINT AS n_ratings, COUNT(DISTINCT movie_id)::BIGINT AS n_movies,
       {_mean('SUM(rating)', 'COUNT(*)')} AS avg_rating,
       MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp
FROM ratings GROUP BY user_id"""

MOST_RATED_MOVIES = _with(_RATINGS, _MOVIES) + """
SELECT (ROW_NUMBER() OVER (ORDER BY n_ratings DESC, movie_id))::INTEGER AS position, movie_id, n_ratings
FROM (SELECT movie_id, COUNT(*)::BIGINT AS n_ratings FROM ratings
      WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id)
ORDER BY n_ratings DESC, movie_id LIMIT 20"""

TOP_MOVIES_PER_RELEASE_YEAR = _with(_RATINGS, _MOVIES, _JOINED) + """
SELECT release_year, position, movie_id, n_ratings FROM (
    SELECT release_year, movie_id, n_ratings,
           (ROW_NUMBER() OVER (PARTITION BY release_year ORDER BY n_ratings DESC, movie_id))::INTEGER AS position
    FROM (SELECT release_year, movie_id, COUNT(*)::BIGINT AS n_ratings FROM joined GROUP BY 1, 2))
WHERE position <= 3"""

MONTHLY_RATING_VOLUME = _with(_RATINGS) + """
SELECT date_trunc('month', make_date(1970, 1, 1) + CAST(floor("timestamp" / 86400) AS INTEGER))::DATE AS month,
       COUNT(*)::BIGINT AS n_ratings, COUNT(DISTINCT user_id)::BIGINT AS n_users,
       COUNT(DISTINCT movie_id)::BIGINT AS n_movies, SUM(rating)::BIGINT AS rating_sum
FROM ratings WHERE "timestamp" >= 0 AND "timestamp" < 253402300800 GROUP BY 1"""

USER_RETENTION = _with(_RATINGS) + """
, months AS (
    SELECT DISTINCT user_id,
           date_trunc('month', make_date(1970, 1, 1) + CAST(floor("timestamp" / 86400) AS INTEGER))::DATE AS month
    FROM ratings WHERE "timestamp" >= 0 AND "timestamp" < 253402300800
),
cohorts AS (SELECT user_id, MIN(month) AS cohort_month FROM months GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later, COUNT(*)::BIGINT AS n_users
FROM months JOIN cohorts USING (user_id) GROUP BY 1, 2"""

AVG_RATING_BY_OCCUPATION = _with(_RATINGS, _USERS) + f"""
SELECT lower(regexp_replace(u.occupation, '^\\s+|\\s+$', '', 'g')) AS occupation, COUNT(*)::BIGINT AS n_ratings,
       {_mean('SUM(r.rating)', 'COUNT(*)')} AS avg_rating
FROM ratings r JOIN users u ON r.user_id = u.user_id GROUP BY 1"""

AVG_RATING_BY_GENDER = _with(_RATINGS, _USERS) + f"""
SELECT upper(regexp_replace(u.gender, '^\\s+|\\s+$', '', 'g')) AS gender, COUNT(*)::BIGINT AS n_ratings,
       {_mean('SUM(r.rating)', 'COUNT(*)')} AS avg_rating
FROM ratings r JOIN users u ON r.user_id = u.user_id GROUP BY 1"""

USERS_WITHOUT_PROFILE = _with(_RATINGS, _USERS) + """
SELECT user_id, COUNT(*)::BIGINT AS n_ratings FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id"""

ORPHAN_RATINGS = _with(_RATINGS, _MOVIES) + """
SELECT movie_id, COUNT(*)::BIGINT AS n_ratings FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

UNRATED_MOVIES = _with(_RATINGS, _MOVIES) + """
SELECT movie_id, COUNT(*)::BIGINT AS n_lines FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings) GROUP BY movie_id"""

DUPLICATE_TITLES = _with(_MOVIES) + """
SELECT title, COUNT(DISTINCT movie_id)::BIGINT AS n_ids, list_sort(list_distinct(list(movie_id))) AS movie_ids
FROM movies GROUP BY title HAVING COUNT(DISTINCT movie_id) >= 2"""

TITLE_YEAR_MISMATCH = _with(_MOVIES) + """
SELECT movie_id, title, title_year, release_year FROM (
    SELECT movie_id, title,
           TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)\\s*$', 1), '') AS INTEGER) AS title_year,
           year(release)::INTEGER AS release_year
    FROM movies)
WHERE title_year IS NOT NULL AND title_year <> release_year"""

REPEATED_MOVIE_IDS = _with(_MOVIES) + """
SELECT movie_id, COUNT(*)::BIGINT AS n_lines,
       COUNT(DISTINCT (title, release, video_release, imdb_url, genres))::BIGINT AS n_versions
FROM movies GROUP BY movie_id HAVING COUNT(*) >= 2"""

DUPLICATE_RATING_LINES = _with(_RATINGS) + """
SELECT user_id, movie_id, rating, "timestamp", COUNT(*)::BIGINT AS n_copies
FROM ratings GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2"""

DEDUPE_RATINGS = _with(_RATINGS) + 'SELECT DISTINCT user_id, movie_id, rating, "timestamp" FROM ratings'

RERATED_PAIRS = _with(_RATINGS) + """
SELECT user_id, movie_id, COUNT(*)::BIGINT AS n_ratings, COUNT(DISTINCT rating)::BIGINT AS n_values,
       arg_max(rating, ("timestamp", rating)) AS latest_rating
FROM ratings GROUP BY user_id, movie_id HAVING COUNT(DISTINCT rating) >= 2"""

CURRENT_RATINGS = _with(_RATINGS) + """
SELECT user_id, movie_id, arg_max(rating, ("timestamp", rating)) AS rating, MAX("timestamp") AS "timestamp"
FROM ratings GROUP BY user_id, movie_id"""

_ARRIVAL = "CAST(floor(epoch_us(file_time) / 1000000) AS BIGINT)"

LATE_RATING_LINES = _with(_RATINGS) + f"""
SELECT file_name, line_no, user_id, movie_id, rating, "timestamp", {_ARRIVAL} - "timestamp" AS lateness_seconds
FROM ratings WHERE "timestamp" < {_ARRIVAL} - 86400"""

FUTURE_RATING_LINES = _with(_RATINGS) + f"""
SELECT file_name, line_no, "timestamp", "timestamp" - {_ARRIVAL} AS seconds_ahead
FROM ratings WHERE "timestamp" > {_ARRIVAL}"""

OUT_OF_RANGE_RATINGS = _with(_RATINGS) + """
SELECT file_name, line_no, user_id, movie_id, rating FROM ratings WHERE rating < 1 OR rating > 5"""

INGEST_QUALITY_BY_FILE = _with(_RATINGS) + f"""
SELECT file_name, MAX(file_time) AS file_time, COUNT(*)::BIGINT AS n_lines,
       COUNT(user_id)::BIGINT AS n_accepted, (COUNT(*) - COUNT(user_id))::BIGINT AS n_rejected,
       COUNT(CASE WHEN user_id IS NOT NULL AND "timestamp" < {_ARRIVAL} - 86400 THEN 1 END)::BIGINT AS n_late
FROM (SELECT t.file_name, t.file_time, r.user_id, r."timestamp"
      FROM typed_ratings t LEFT JOIN ratings r ON t.file_name = r.file_name AND t.line_no = r.line_no)
GROUP BY file_name"""

GENRE_PAIR_COUNTS = _with(_MOVIES) + """
SELECT genre_a, genre_b, COUNT(*)::BIGINT AS n_movies FROM (
    SELECT UNNEST(flatten([[{'genre_a': genres[i], 'genre_b': genres[j]} FOR j IN range(i + 1, len(genres) + 1)]
                           FOR i IN range(1, len(genres))]), recursive := true)
    FROM movies WHERE len(genres) >= 2)
GROUP BY genre_a, genre_b"""

UPSERT_MOVIE_CATALOG = _with(_MOVIES) + """
SELECT movie_id, title, release, video_release, imdb_url, genres FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY file_name COLLATE "C" DESC, line_no DESC) AS k
    FROM movies)
WHERE k = 1"""

REJECTED_RATINGS = _with(_RATINGS) + """
SELECT value AS raw_line,
       'corrupted rating record: ' || replace(regexp_replace(value, '\t+$', ''), chr(9), '|') AS message
FROM typed_ratings
WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR "timestamp" IS NULL"""

PARSE_RELEASE_DATES = """
SELECT file_name, line_no, raw_release,
       CASE WHEN regexp_full_match(raw_release, '[0-9]{1,2}-[A-Za-z]+-[0-9]{4}')
            THEN COALESCE(try_strptime(raw_release, '%d-%b-%Y'), try_strptime(raw_release, '%d-%B-%Y'))::DATE
       END AS release,
       year(release)::INTEGER AS release_year
FROM (SELECT file_name, line_no, string_split(value, '|')[3] AS raw_release FROM movie_lines)"""

INGEST_USERS = _with(_USERS) + "SELECT user_id, age, gender, occupation, zip FROM users"

INGEST_GENRES = """
SELECT f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS position
FROM (SELECT string_split(value, '|') AS f FROM genre_lines)
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL"""

# The original exporter's parse: the video date copies the release date and
# two labels keep that exporter's spelling.
_MOVIES_COMPAT = (
    _MOVIES.replace("'Children''s'", "'Children'").replace("'Thriller'", "'Thrille'")
    .replace("movie_id, f[2] AS title, release, video_release,", "movie_id, f[2] AS title, release, release AS video_release,")
)

_DATE_DOCUMENT = """CASE WHEN {d} IS NOT NULL THEN json_object('$date', json_object('$numberLong', CAST(epoch_ms({d}) AS VARCHAR))) END"""

_MOVIE_DOCUMENT = (
    "json_object('movie_id', movie_id, 'title', title, 'release', " + _DATE_DOCUMENT.format(d="release")
    + ", 'video_release', " + _DATE_DOCUMENT.format(d="video_release")
    + ", 'imdb_url', imdb_url, 'genres', genres)::VARCHAR AS document"
)

MOVIES_TO_DOCUMENTS = _with(_MOVIES) + "SELECT " + _MOVIE_DOCUMENT + " FROM movies"

MOVIES_TO_DOCUMENTS_COMPAT = _with(_MOVIES_COMPAT) + "SELECT " + _MOVIE_DOCUMENT + " FROM movies"

INGEST_MOVIES_COMPAT = _with(_MOVIES_COMPAT) + (
    "SELECT movie_id, title, release, video_release, imdb_url, genres FROM movies"
)

RATINGS_TO_DOCUMENTS = _with(_RATINGS) + """
SELECT json_object('user_id', user_id, 'movie_id', movie_id, 'rating', rating,
                   'timestamp', json_object('$numberLong', CAST("timestamp" AS VARCHAR)))::VARCHAR AS document
FROM ratings"""

REJECTED_MOVIES = _with(_MOVIES) + r"""
SELECT l.value AS raw_line, 'corrupted movie record: ' || regexp_replace(l.value, '\|+$', '') AS message
FROM movie_lines l ANTI JOIN movies m ON l.file_name = m.file_name AND l.line_no = m.line_no"""

DECODE_GENRES = _with(_MOVIES) + r"""
, genre_names AS (
    SELECT list(f[1] ORDER BY TRY_CAST(f[2] AS INTEGER)) AS names
    FROM (SELECT string_split(value, '|') AS f FROM genre_lines)
    WHERE len(f) >= 2 AND TRY_CAST(f[2] AS INTEGER) BETWEEN 0 AND 18
)
SELECT movie_id, [g.names[i] FOR i IN range(1, 20) IF flags[i] = 1] AS genres FROM movies, genre_names g"""

LOAD_RATINGS = _with(_RATINGS) + """
SELECT 'ratings' AS table_name, (SELECT COUNT(*) FROM ratings)::BIGINT AS n_rows
UNION ALL
SELECT 'rejected_ratings', ((SELECT COUNT(*) FROM rating_lines) - (SELECT COUNT(*) FROM ratings))::BIGINT"""

LOAD_MOVIES = _with(_MOVIES) + """
SELECT 'movies' AS table_name, (SELECT COUNT(*) FROM movies)::BIGINT AS n_rows
UNION ALL
SELECT 'rejected_movies', ((SELECT COUNT(*) FROM movie_lines) - (SELECT COUNT(*) FROM movies))::BIGINT"""

EXPORT_COLLECTIONS = _with(_RATINGS, _MOVIES) + """
SELECT 'movies' AS collection, (SELECT COUNT(*) FROM movies)::BIGINT AS n_documents
UNION ALL
SELECT 'ratings', (SELECT COUNT(*) FROM ratings)::BIGINT"""

ANALYTICS_REPORT = _with(_RATINGS, _MOVIES, _JOINED) + f"""
SELECT 'totals' AS section, 1 AS position, 'Number of ratings processed: ' || (SELECT COUNT(*) FROM ratings) AS line
UNION ALL
SELECT 'totals', 2, 'Number of movies processed: ' || (SELECT COUNT(*) FROM movies)
UNION ALL
SELECT 'rating_distribution', (ROW_NUMBER() OVER (ORDER BY rating DESC))::INTEGER,
       rating || ' stars  -->  ' || COUNT(*)
FROM ratings GROUP BY rating
UNION ALL
SELECT 'best_rated_years', (ROW_NUMBER() OVER (ORDER BY avg_rating DESC, release_year))::INTEGER,
       release_year || ' (year)  -->  ' || CAST(avg_rating AS VARCHAR) || ' Stars'
FROM (SELECT release_year, {_mean('SUM(rating)', 'COUNT(*)')} AS avg_rating FROM joined GROUP BY release_year)"""

# Stored rating documents, read with DuckDB's JSON functions.
_STORED_RATINGS = """
stored_ratings AS (
    SELECT json_extract_string(value, '$."_id"."$oid"') AS _id,
           CAST(json_extract(value, '$.user_id') AS INTEGER) AS user_id,
           CAST(json_extract(value, '$.movie_id') AS INTEGER) AS movie_id,
           CAST(json_extract(value, '$.rating') AS INTEGER) AS rating,
           CASE json_type(value, '$.timestamp')
                WHEN 'OBJECT' THEN CAST(json_extract_string(value, '$.timestamp."$numberLong"') AS BIGINT)
                WHEN 'BIGINT' THEN CAST(json_extract(value, '$.timestamp') AS BIGINT)
                WHEN 'UBIGINT' THEN CAST(json_extract(value, '$.timestamp') AS BIGINT)
                ELSE 0 END AS "timestamp"
    FROM rating_docs
)"""

_STORED_DATE = """CASE json_type(value, '$.{k}') WHEN 'OBJECT' THEN
    DATE '1970-01-01' + CAST(floor(CAST(json_extract_string(value, '$.{k}."$date"."$numberLong"') AS BIGINT) / 86400000) AS INTEGER)
    END"""

_STORED_MOVIES = f"""
stored_movies AS (
    SELECT json_extract_string(value, '$."_id"."$oid"') AS _id,
           CAST(json_extract(value, '$.movie_id') AS INTEGER) AS movie_id,
           json_extract_string(value, '$.title') AS title,
           {_STORED_DATE.format(k="release")} AS release,
           {_STORED_DATE.format(k="video_release")} AS video_release,
           json_extract_string(value, '$.imdb_url') AS imdb_url,
           CASE json_type(value, '$.genres') WHEN 'ARRAY' THEN CAST(json_extract(value, '$.genres') AS VARCHAR[]) END AS genres
    FROM movie_docs
)"""

RATINGS_FROM_DOCUMENTS = _with(_STORED_RATINGS) + 'SELECT _id, user_id, movie_id, rating, "timestamp" FROM stored_ratings'

MOVIES_FROM_DOCUMENTS = _with(_STORED_MOVIES) + (
    "SELECT _id, movie_id, title, release, video_release, imdb_url, genres FROM stored_movies"
)

DEDUPE_RATING_DOCUMENTS = _with(_STORED_RATINGS) + """
SELECT arg_min(_id, lower(_id)) AS _id, user_id, movie_id, rating, "timestamp"
FROM stored_ratings GROUP BY user_id, movie_id, rating, "timestamp\""""

DEDUPE_MOVIE_DOCUMENTS = _with(_STORED_MOVIES) + """
SELECT arg_min(_id, lower(_id)) AS _id, movie_id, title, release, video_release, imdb_url, genres
FROM stored_movies GROUP BY ALL"""

_RESPELLED = ("[CASE g WHEN 'Children' THEN 'Children''s' WHEN 'Thrille' THEN 'Thriller' ELSE g END "
              "FOR g IN genres]")

MIGRATE_MOVIE_DOCUMENTS = _with(_STORED_MOVIES) + f"""
SELECT _id, movie_id, title, release, video_release, imdb_url, {_RESPELLED} AS genres FROM stored_movies"""

CATALOG_STORE_DIFF = _with(_MOVIES, _STORED_MOVIES) + f"""
, catalog_versions AS (SELECT DISTINCT movie_id, title, release, imdb_url, genres FROM movies)
, store_versions AS (SELECT DISTINCT movie_id, title, release, imdb_url, {_RESPELLED} AS genres FROM stored_movies)
, differing AS (
    SELECT movie_id FROM (SELECT * FROM catalog_versions EXCEPT SELECT * FROM store_versions)
    UNION
    SELECT movie_id FROM (SELECT * FROM store_versions EXCEPT SELECT * FROM catalog_versions)
)
SELECT movie_id,
       CASE WHEN movie_id NOT IN (SELECT movie_id FROM store_versions) THEN 'new'
            WHEN movie_id NOT IN (SELECT movie_id FROM catalog_versions) THEN 'missing'
            ELSE 'changed' END AS status
FROM differing"""

RATING_STORE_DIFF = _with(_RATINGS, _STORED_RATINGS) + """
, feed AS (SELECT DISTINCT user_id, movie_id, rating, "timestamp" FROM ratings)
, store AS (SELECT DISTINCT user_id, movie_id, rating, "timestamp" FROM stored_ratings)
SELECT *, 'only_feed' AS status FROM (SELECT * FROM feed EXCEPT SELECT * FROM store)
UNION ALL
SELECT *, 'only_store' FROM (SELECT * FROM store EXCEPT SELECT * FROM feed)"""

IMPORT_COLLECTIONS = """
SELECT 'movies' AS collection, (SELECT COUNT(*) FROM movie_docs)::BIGINT AS n_documents
UNION ALL
SELECT 'ratings', (SELECT COUNT(*) FROM rating_docs)::BIGINT"""


AVG_RATING_BY_AGE_GROUP = _with(_RATINGS, _USERS) + f"""
SELECT CASE WHEN u.age BETWEEN 1 AND 17 THEN 'under 18' WHEN u.age BETWEEN 18 AND 24 THEN '18-24'
            WHEN u.age BETWEEN 25 AND 34 THEN '25-34' WHEN u.age BETWEEN 35 AND 44 THEN '35-44'
            WHEN u.age BETWEEN 45 AND 49 THEN '45-49' WHEN u.age BETWEEN 50 AND 55 THEN '50-55'
            WHEN u.age >= 56 THEN '56+' ELSE 'unknown' END AS age_group,
       COUNT(*)::BIGINT AS n_ratings, {_mean('SUM(r.rating)', 'COUNT(*)')} AS avg_rating
FROM ratings r JOIN users u ON r.user_id = u.user_id GROUP BY 1"""

CATALOG_QUALITY_BY_FILE = _with(_MOVIES) + """
SELECT l.file_name, COUNT(*)::BIGINT AS n_lines, COUNT(m.line_no)::BIGINT AS n_accepted,
       (COUNT(*) - COUNT(m.line_no))::BIGINT AS n_rejected
FROM movie_lines l LEFT JOIN movies m ON l.file_name = m.file_name AND l.line_no = m.line_no
GROUP BY l.file_name"""

REJECTED_USERS = r"""
SELECT value AS raw_line, 'corrupted user record: ' || regexp_replace(value, '\|+$', '') AS message
FROM (SELECT value, string_split(value, '|') AS f FROM user_lines)
WHERE NOT (len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)"""


# Job name to its SQL equivalent.
# The tables that the wide ratings table joins: each rating event once, the
# current catalog row of each movie and the last profile of each user.
_MART = r"""
events AS (SELECT DISTINCT user_id, movie_id, rating, "timestamp" FROM ratings),
catalog AS (
    SELECT * FROM movies
    QUALIFY ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY file_name COLLATE "C" DESC, line_no DESC) = 1
),
placed_users AS (
    SELECT TRY_CAST(f[1] AS INTEGER) AS user_id, file_name, line_no,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
           f[3] AS gender, f[4] AS occupation, f[5] AS zip
    FROM (SELECT string_split(value, '|') AS f, file_name, line_no FROM user_lines)
    WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
),
profiles AS (
    SELECT * FROM placed_users
    QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY file_name COLLATE "C" DESC, line_no DESC) = 1
)"""

BUILD_RATINGS_MART = _with(_RATINGS, _MOVIES, _MART) + """
SELECT e.user_id, e.movie_id, e.rating, e."timestamp", m.title, m.release, m.genres,
       u.age, u.gender, u.occupation, u.zip
FROM events e LEFT JOIN catalog m ON e.movie_id = m.movie_id LEFT JOIN profiles u ON e.user_id = u.user_id"""

RATING_SUBTOTALS = _with(_RATINGS, _MOVIES, _MART) + f"""
, known AS (
    SELECT m.genres, CAST(year(m.release) - year(m.release) % 10 AS INTEGER) AS decade, e.rating,
           upper(regexp_replace(u.gender, '^\\s+|\\s+$', '', 'g')) AS gender
    FROM events e JOIN catalog m ON e.movie_id = m.movie_id JOIN profiles u ON e.user_id = u.user_id
)
SELECT NULL AS genre, decade, gender, COUNT(*)::BIGINT AS n_ratings, {_mean('SUM(rating)', 'COUNT(*)')} AS avg_rating
FROM known GROUP BY CUBE (decade, gender) HAVING COUNT(*) > 0
UNION ALL
SELECT genre, decade, gender, COUNT(*)::BIGINT, {_mean('SUM(rating)', 'COUNT(*)')}
FROM (SELECT unnest(genres) AS genre, decade, gender, rating FROM known)
GROUP BY GROUPING SETS ((genre, decade, gender), (genre, decade), (genre, gender), (genre))"""

RATING_SESSIONS = _with(_RATINGS, _MOVIES, _MART) + """
, marked AS (
    SELECT *, CASE WHEN "timestamp"::HUGEINT - LAG("timestamp") OVER w <= 1800 THEN 0 ELSE 1 END AS starts
    FROM events WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp")
)
, numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end,
       COUNT(*)::BIGINT AS n_ratings, COUNT(DISTINCT movie_id)::BIGINT AS n_movies
FROM numbered GROUP BY user_id, session"""

RATING_BURSTS = _with(_RATINGS, _MOVIES, _MART) + """
, daily AS (
    SELECT movie_id, "timestamp" // 86400 AS day, COUNT(*) AS n
    FROM events WHERE "timestamp" >= 0 AND "timestamp" < 253402300800 GROUP BY ALL
)
, counted AS (
    SELECT movie_id, day, SUM(n) OVER (w RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS n_week,
           COALESCE(SUM(n) OVER (w RANGE BETWEEN 34 PRECEDING AND 7 PRECEDING), 0) AS n_before
    FROM daily WINDOW w AS (PARTITION BY movie_id ORDER BY day)
)
SELECT movie_id, DATE '1970-01-01' + day::INTEGER AS day, n_week::BIGINT AS n_week, n_before::BIGINT AS n_before
FROM counted WHERE n_week >= 20 AND 4 * n_week >= 3 * n_before"""

SYNC_MOVIE_COLLECTION = _with(_RATINGS, _MOVIES, _MART, _STORED_MOVIES) + """
SELECT (SELECT MIN(_id) FROM stored_movies s WHERE s.movie_id = c.movie_id) AS _id,
       movie_id, title, release, video_release, imdb_url, genres
FROM catalog c
UNION ALL
SELECT _id, movie_id, title, release, video_release, imdb_url, genres
FROM stored_movies WHERE movie_id NOT IN (SELECT movie_id FROM catalog)"""

BY_JOB = {
    "build_ratings_mart": BUILD_RATINGS_MART,
    "rating_subtotals": RATING_SUBTOTALS,
    "rating_sessions": RATING_SESSIONS,
    "rating_bursts": RATING_BURSTS,
    "sync_movie_collection": SYNC_MOVIE_COLLECTION,
    "ingest_ratings": INGEST_RATINGS,
    "ingest_movies": INGEST_MOVIES,
    "count_ratings": COUNT_RATINGS,
    "count_movies": COUNT_MOVIES,
    "movie_rating_pairs": MOVIE_RATING_PAIRS,
    "movie_release_years": MOVIE_RELEASE_YEARS,
    "join_year_ratings": JOIN_YEAR_RATINGS,
    "rating_distribution": RATING_DISTRIBUTION,
    "rating_distribution_sorted": RATING_DISTRIBUTION_SORTED,
    "year_rating_totals": YEAR_RATING_TOTALS,
    "avg_rating_by_year": AVG_RATING_BY_YEAR,
    "best_rated_years": BEST_RATED_YEARS,
    "rating_distribution_by_year": RATING_DISTRIBUTION_BY_YEAR,
    "movies_per_release_year": MOVIES_PER_RELEASE_YEAR,
    "genre_movie_counts": GENRE_MOVIE_COUNTS,
    "avg_rating_by_genre": AVG_RATING_BY_GENRE,
    "avg_rating_by_genre_year": AVG_RATING_BY_GENRE_YEAR,
    "movie_rating_stats": MOVIE_RATING_STATS,
    "ratings_per_user": RATINGS_PER_USER,
    "most_rated_movies": MOST_RATED_MOVIES,
    "top_movies_per_release_year": TOP_MOVIES_PER_RELEASE_YEAR,
    "monthly_rating_volume": MONTHLY_RATING_VOLUME,
    "user_retention": USER_RETENTION,
    "avg_rating_by_occupation": AVG_RATING_BY_OCCUPATION,
    "avg_rating_by_gender": AVG_RATING_BY_GENDER,
    "users_without_profile": USERS_WITHOUT_PROFILE,
    "orphan_ratings": ORPHAN_RATINGS,
    "unrated_movies": UNRATED_MOVIES,
    "duplicate_titles": DUPLICATE_TITLES,
    "title_year_mismatch": TITLE_YEAR_MISMATCH,
    "repeated_movie_ids": REPEATED_MOVIE_IDS,
    "duplicate_rating_lines": DUPLICATE_RATING_LINES,
    "dedupe_ratings": DEDUPE_RATINGS,
    "rerated_pairs": RERATED_PAIRS,
    "current_ratings": CURRENT_RATINGS,
    "late_rating_lines": LATE_RATING_LINES,
    "future_rating_lines": FUTURE_RATING_LINES,
    "out_of_range_ratings": OUT_OF_RANGE_RATINGS,
    "ingest_quality_by_file": INGEST_QUALITY_BY_FILE,
    "genre_pair_counts": GENRE_PAIR_COUNTS,
    "upsert_movie_catalog": UPSERT_MOVIE_CATALOG,
    "rejected_ratings": REJECTED_RATINGS,
    "parse_release_dates": PARSE_RELEASE_DATES,
    "ingest_users": INGEST_USERS,
    "ingest_genres": INGEST_GENRES,
    "movies_to_documents": MOVIES_TO_DOCUMENTS,
    "movies_to_documents_compat": MOVIES_TO_DOCUMENTS_COMPAT,
    "ingest_movies_compat": INGEST_MOVIES_COMPAT,
    "ratings_to_documents": RATINGS_TO_DOCUMENTS,
    "rejected_movies": REJECTED_MOVIES,
    "decode_genres": DECODE_GENRES,
    "load_ratings": LOAD_RATINGS,
    "load_movies": LOAD_MOVIES,
    "export_collections": EXPORT_COLLECTIONS,
    "analytics_report": ANALYTICS_REPORT,
    "ratings_from_documents": RATINGS_FROM_DOCUMENTS,
    "movies_from_documents": MOVIES_FROM_DOCUMENTS,
    "dedupe_rating_documents": DEDUPE_RATING_DOCUMENTS,
    "dedupe_movie_documents": DEDUPE_MOVIE_DOCUMENTS,
    "migrate_movie_documents": MIGRATE_MOVIE_DOCUMENTS,
    "catalog_store_diff": CATALOG_STORE_DIFF,
    "rating_store_diff": RATING_STORE_DIFF,
    "import_collections": IMPORT_COLLECTIONS,
    "avg_rating_by_age_group": AVG_RATING_BY_AGE_GROUP,
    "catalog_quality_by_file": CATALOG_QUALITY_BY_FILE,
    "rejected_users": REJECTED_USERS,
}
