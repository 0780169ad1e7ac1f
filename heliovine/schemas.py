"""Column groups and the declared schemas of the input tables."""

# The origin hierarchy, from broadest to most specific. Together these identify a *region*.
REGION_LEVELS = ("country", "province", "region_1", "region_2")

# The deduplication key for reviews: two rows are duplicates when all ten columns match.
REVIEW_COLUMNS = (
    "country",
    "description",
    "designation",
    "points",
    "price",
    "province",
    "region_1",
    "region_2",
    "variety",
    "winery",
)

# Extended review files add the taster and wine title columns immediately before variety.
TASTER_COLUMNS = ("taster_name", "taster_twitter_handle", "title")
EXTENDED_COLUMNS = (*REVIEW_COLUMNS[:-2], *TASTER_COLUMNS, *REVIEW_COLUMNS[-2:])

# Solar radiation from January to December, in MJ per square metre per day.
MONTH_COLUMNS = tuple(f"m{month:02d}" for month in range(1, 13))

# The schema of a station record. Two records are duplicates when all these fields match.
STATION_FIELDS = {
    "country_code": "string",
    "place": "string",
    "lat": "double",
    "lon": "double",
    **dict.fromkeys(MONTH_COLUMNS, "double"),
}

# Headers of the published files, in STATION_FIELDS order. "Lattitude" is misspelled upstream.
MONTH_NAMES = """
    January February March April May June July August September October November December
""".split()
PUBLISHED_STATION_HEADERS = (
    "Country (ISO 3166-1)",
    "Place",
    "Lattitude",
    "Longitude",
    *(f"Radiation {month}" for month in MONTH_NAMES),
)

REVIEW_TABLES = ("reviews_base", "reviews_extended")

TABLE_SCHEMAS = {
    "reviews_base": {"row_no": "bigint", **dict.fromkeys(REVIEW_COLUMNS, "string")},
    "reviews_extended": {
        "row_no": "bigint",
        **dict.fromkeys(EXTENDED_COLUMNS, "string"),
    },
    "review_feed": {
        "message_id": "bigint",
        "published_at": "timestamp",
        "received_at": "timestamp",
        **dict.fromkeys(EXTENDED_COLUMNS, "string"),
    },
    "review_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "csv_text": "string",
    },
    "geocoder_pages": {
        "page_id": "bigint",
        "search_text": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "html": "string",
    },
    "stations": {"line_id": "bigint", "source_file": "string", **STATION_FIELDS},
    "station_years": {
        "report_id": "bigint",
        "country_code": "string",
        "place": "string",
        "obs_year": "int",
        "reported_at": "timestamp",
        **dict.fromkeys(MONTH_COLUMNS, "double"),
    },
    "station_files": {"file_id": "bigint", "file_name": "string", "csv_text": "string"},
    "countries": {"country": "string", "country_code": "string"},
}


def to_ddl(fields: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
