"""Explicit schemas for all input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


NAMED_ENTITY = _struct(id=_LONG, name=_STRING)

MOVIES = _struct(
    id=_LONG,
    adult=_BOOLEAN,
    belongs_to_collection=NAMED_ENTITY,
    budget=_LONG,
    genres=ArrayType(NAMED_ENTITY),
    homepage=_STRING,
    imdb_id=_STRING,
    original_language=_STRING,
    original_title=_STRING,
    overview=_STRING,
    popularity=_DOUBLE,
    poster_path=_STRING,
    production_companies=ArrayType(NAMED_ENTITY),
    production_countries=ArrayType(_struct(iso_3166_1=_STRING, name=_STRING)),
    release_date=DateType(),
    revenue=_LONG,
    runtime=_DOUBLE,
    spoken_languages=ArrayType(_struct(iso_639_1=_STRING, name=_STRING)),
    status=_STRING,
    tagline=_STRING,
    title=_STRING,
    video=_BOOLEAN,
    vote_average=_DOUBLE,
    vote_count=_INT,
)

CREDITS = _struct(
    id=_LONG,
    cast_members=ArrayType(
        _struct(id=_LONG, name=_STRING, character=_STRING, profile_path=_STRING)
    ),
    crew=ArrayType(_struct(id=_LONG, name=_STRING, job=_STRING)),
)

KEYWORDS = _struct(id=_LONG, keywords=_STRING)

LINKS = _struct(movieid=_LONG, imdbid=_STRING, tmdbid=_LONG)

RATINGS = _struct(userid=_LONG, movieid=_LONG, rating=_DOUBLE, rated_at=_LONG)

# One raw CSV record per row, numbered in file order.
RECORDS = _struct(record_no=_LONG, record=_STRING)

# One market exporter request per row; status, duration_s and body are null on timeout.
POLLS = _struct(
    feed=_STRING,
    polled_at=_TIMESTAMP,
    status=_INT,
    duration_s=_DOUBLE,
    body=_STRING,
    received_at=_TIMESTAMP,
)

# One scraped value per row; labels is a JSON object and a null value marks the end of a series.
SAMPLES = _struct(
    metric=_STRING,
    job=_STRING,
    instance=_STRING,
    labels=_STRING,
    ts=_TIMESTAMP,
    value=_DOUBLE,
    received_at=_TIMESTAMP,
)

TABLES = {
    "movies_metadata": MOVIES,
    "credits": CREDITS,
    "keywords": KEYWORDS,
    "links": LINKS,
    "ratings": RATINGS,
    "movies_csv": RECORDS,
    "credits_csv": RECORDS,
    "links_csv": RECORDS,
    "keywords_csv": RECORDS,
    "ratings_csv": RECORDS,
    "market_polls": POLLS,
    "coin_watchlist": _struct(coin_id=_STRING),
    "metric_samples": SAMPLES,
}
