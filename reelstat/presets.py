"""Film-catalogue preset: column names, placeholder texts and default thresholds.

Every analysis in :mod:`reelstat.plans` reads its column names and constants
from here, so a catalogue with other column names only needs a new preset.
"""

from __future__ import annotations

# Columns of a raw film record, in stored order (``src_order`` first).
ORDER_COLUMN = "src_order"
KEY = "movie_id"
TITLE = "title"
YEAR = "year"
RATING = "rating_score"
VOTES = "rating_count"
COLLECTS = "collect_count"
GENRES = "genres"
COUNTRIES = "countries"
DIRECTORS = "directors"
SUMMARY = "summary"

FILM_COLUMNS = [KEY, TITLE, YEAR, RATING, VOTES, COLLECTS, GENRES, COUNTRIES, DIRECTORS, SUMMARY]
RAW_COLUMNS = [ORDER_COLUMN, *FILM_COLUMNS]

# Placeholder texts that strict cleaning writes into missing text fields:
# unknown genre, unknown country, unknown director, no synopsis.
UNKNOWN_GENRE = "未知类型"
UNKNOWN_COUNTRY = "未知国家"
UNKNOWN_DIRECTOR = "未知导演"
NO_SUMMARY = "暂无简介"
STRICT_FILLS = {
    GENRES: UNKNOWN_GENRE,
    COUNTRIES: UNKNOWN_COUNTRY,
    DIRECTORS: UNKNOWN_DIRECTOR,
    SUMMARY: NO_SUMMARY,
}

# Four ASCII question marks: the export's marker for an unreadable genre.
JUNK_GENRE = "????"

# Tokens dropped from the genre and director bridges.
GENRE_EXCLUDED = ("", UNKNOWN_GENRE, JUNK_GENRE)
DIRECTOR_EXCLUDED = ("", UNKNOWN_DIRECTOR)
COUNTRY_EXCLUDED = ("",)

# Separator of multi-valued text columns.
LIST_SEP = "/"

# Ratings are stored with one decimal place; exact means rely on it.
RATING_SCALE = 1

# Decimal places of the numeric film columns (years and counts are whole).
FIXED_DECIMALS = {YEAR: 0, RATING: RATING_SCALE, VOTES: 0, COLLECTS: 0}

# Strict cleaning types (fractional years are cut off).
STRICT_TYPES = {YEAR: "int", RATING: "double", VOTES: "bigint", COLLECTS: "bigint"}

# Default thresholds and sizes of the analyses.
GENRE_MIN_COUNT = 100
DIRECTOR_MIN_COUNT = 5
TOP_N = 10
RECENT_SINCE = 1980
RECENT_N = 20
DECADE_K = 3
DECADE_WIDTH = 10
WEIGHTED_P = 0.75
WEIGHTED_N = 15
PERCENTILE_ACCURACY = 10000
MEDIAN_RELATIVE_ERROR = 0.01
LIFT_MIN_COUNTRY = 500
LIFT_MIN_GENRE = 300
LIFT_MIN_CELL = 50
LIFT_N = 20
GENRE_TOP_K = 3
PREVIEW_N = 5
PREVIEW_COLUMNS = [KEY, TITLE, YEAR, RATING, GENRES, COUNTRIES]
