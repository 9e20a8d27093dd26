"""Declared schemas of the inputs, the catalogue responses and the warehouse tables.

Every schema is declared, never inferred; loads bind columns by name.
"""

from pyspark.sql import types as T

S, L, D, B, I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
TS, NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One viewing-export line: title and day-first date text, both kept exactly as exported.
EXPORT = struct(("title", S), ("date", S))

# Catalogue detail fields of one search candidate, in the catalogue's field order.
CANDIDATE_FIELDS = [
    ("adult", B), ("backdrop_path", S), ("genre_ids", T.ArrayType(L)), ("id", L),
    ("original_language", S), ("original_title", S), ("overview", S), ("popularity", D),
    ("poster_path", S), ("release_date", S), ("title", S), ("video", B),
    ("vote_average", D), ("vote_count", L),
]
CANDIDATE = struct(*CANDIDATE_FIELDS)
SEARCH_BODY = struct(("page", L), ("total_pages", L), ("total_results", L),
                     ("results", T.ArrayType(CANDIDATE)))
GENRE_BODY = struct(("genres", T.ArrayType(struct(("id", L), ("name", S)))))

# Raw detail row: the chosen candidate with ONE genre id as text.
DETAIL_FIELDS = [(n, S if n == "genre_ids" else t) for n, t in CANDIDATE_FIELDS]

# Input tables (the raw zone and the state earlier loads left behind).
WATCH_LOG = struct(("title", S), ("date", S), ("insert_timestamp", TS))
TITLE_LOOKUPS = struct(("lookup_id", L), ("query_title", S), ("status_code", I), ("body", S),
                       ("fetched_at", TS))
GENRE_LISTS = struct(("fetch_id", L), ("fetched_at", TS), ("status_code", I), ("body", S))
DETAIL_ROWS = struct(*DETAIL_FIELDS, ("insert_timestamp", TS))
KNOWN_MOVIES = struct(("id_movie", L), ("title", S), ("release_date", NTZ), ("vote_average", D),
                      ("vote_count", L), ("insert_timestamp", TS))
KNOWN_LINKS = struct(("id_movie", L), ("id_genre", L), ("insert_timestamp", TS))
FLOW_MARKS = struct(("flow_name", S), ("last_value", TS), ("insert_timestamp", TS))

# Warehouse tables. Every stored table ends with the audit column insert_timestamp.
MOVIE_COLS = struct(("id_movie", L), ("title", S), ("release_date", NTZ), ("vote_average", D),
                    ("vote_count", L))
GENRE_COLS = struct(("id_genre", L), ("name", S))
BRIDGE_COLS = struct(("id_movie", L), ("id_genre", L))
FACT_COLS = struct(("fct_streaming_id", L), ("title", S), ("streaming_date", NTZ), ("id_movie", L))
STAGED_FACT_COLS = struct(("title", S), ("streaming_date", NTZ), ("id_movie", L))
QUARANTINE = struct(("title", S), ("date", S), ("insert_timestamp", TS), ("reason", S))
RAW_GENRE = struct(("id", L), ("name", S), ("insert_timestamp", TS))
SEARCH_RESPONSES = struct(("lookup_id", L), ("query_title", S), ("status_code", I), ("body", S),
                          ("fetched_at", TS), ("insert_timestamp", TS))
GENRE_RESPONSES = struct(("fetch_id", L), ("fetched_at", TS), ("status_code", I), ("body", S),
                         ("insert_timestamp", TS))


def with_audit(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("insert_timestamp", TS, True)])


WAREHOUSE = {
    "raw_movie": WATCH_LOG,
    "raw_movie_details": DETAIL_ROWS,
    "raw_genre_details": RAW_GENRE,
    "raw_search_responses": SEARCH_RESPONSES,
    "raw_genre_responses": GENRE_RESPONSES,
    "cfg_flow_manager": FLOW_MARKS,
    "stg_movie": with_audit(MOVIE_COLS),
    "dim_movie": with_audit(MOVIE_COLS),
    "stg_genre": with_audit(GENRE_COLS),
    "dim_genre": with_audit(GENRE_COLS),
    "stg_bridge_movie_genre": with_audit(BRIDGE_COLS),
    "bridge_movie_genre": with_audit(BRIDGE_COLS),
    "stg_streaming": with_audit(STAGED_FACT_COLS),
    "fct_streaming": with_audit(FACT_COLS),
    "quarantine_streaming": QUARANTINE,
    "failed_genre_calls": struct(("fetch_id", L), ("status_code", I), ("fetched_at", TS),
                                 ("insert_timestamp", TS)),
    "genre_names": struct(("id_genre", L), ("name", S), ("first_seen", TS), ("last_seen", TS)),
    "movie_current": with_audit(MOVIE_COLS),
    # What a correction of the movie dimension changes, one row per title.
    "movie_corrections": struct(("title", S), ("id_movie", L), ("n_replaced", L), ("release_date", NTZ), ("vote_average", D),
                                ("vote_count", L), ("genre_ids", T.ArrayType(L)), ("n_links", L), ("n_facts", L)),
    "failed_lookups": struct(("title", S), ("reason", S), ("n_calls", L), ("insert_timestamp", TS)),
}

# Tables stored with a partition column derived from their rows: facts by viewing month,
# so that a load reads only the months its new viewings touch.
PARTITIONED = {"fct_streaming": ("streaming_month", DATE, "streaming_date")}

SERVING_VIEW = struct(("fct_streaming_id", L), ("streaming_date", NTZ), ("title", S),
                      ("release_date", NTZ), ("vote_average", D), ("vote_count", L),
                      ("genre", S), ("flag_movie_detail", B))
