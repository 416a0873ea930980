"""Parse market poll responses into quotes and gauge updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    posexplode,
    size,
    when,
)

from reelstream.frames import repartition_for_compute
from reelstream.functions.cells import to_number
from reelstream.functions.evaluation import evaluate_once
from reelstream.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_array,
    top_level_items,
    nullify_stringified_objects,
)
from reelstream.functions.times import iso_to_epoch_seconds
from reelstream.operators.carry import last_non_null

# Numeric fields of a coin quote in a response.
QUOTE_NUMERIC_FIELDS = (
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "circulating_supply",
    "total_supply",
    "ath",
    "ath_change_percentage",
    "price_change_percentage_24h",
    "price_change_percentage_7d_in_currency",
    "price_change_percentage_7d",
)

COIN_PREFIX = "external_coin_"

# Coin gauges mapped directly from a quote field, keyed by gauge name without the prefix.
_REPORTED_GAUGES = {
    "price_usd": "current_price",
    "market_cap_usd": "market_cap",
    "market_cap_rank": "market_cap_rank",
    "total_volume_usd": "total_volume",
    "high_24h_usd": "high_24h",
    "low_24h_usd": "low_24h",
    "circulating_supply": "circulating_supply",
    "total_supply": "total_supply",
    "ath_usd": "ath",
    "ath_change_percent": "ath_change_percentage",
    "price_change_24h_percent": "price_change_percentage_24h",
    "last_updated_timestamp": "last_updated",
}

# Coin gauges derived from a single quote. An in-currency 7-day change of 0 is treated as missing.
_DERIVED_GAUGES = {
    "price_change_7d_percent": (
        "coalesce(nullif(price_change_percentage_7d_in_currency, 0), price_change_percentage_7d)"
    ),
    "price_to_market_cap_ratio": "try_divide(current_price, market_cap)",
    "volume_to_market_cap_ratio": "try_divide(total_volume, market_cap)",
}

PRICE = f"{COIN_PREFIX}price_usd"
UP = "custom_exporter_up"
COINS_SCRAPED = "custom_exporter_coins_scraped_total"
REQUEST_DURATION = "custom_exporter_request_duration_seconds"

COIN_GAUGES = tuple(COIN_PREFIX + name for name in _REPORTED_GAUGES | _DERIVED_GAUGES)
HEALTH_GAUGES = (UP, COINS_SCRAPED, REQUEST_DURATION)
ALL_GAUGES = COIN_GAUGES + HEALTH_GAUGES

POLL_KEY = ("feed", "polled_at")
COIN_KEY = ("coin", "symbol")


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse each response body once, adding the poll's health gauges and an ``items`` array.

    A poll is up if its HTTP status is below 400 and its body is any valid JSON value.
    """
    body = when(col("status") < 400, col("body"))
    has_array = col("parsed").isNotNull() & is_json_array(col("body"))
    elements = nullify_stringified_objects(col("parsed"), col("body"))
    item_count = when(has_array, size("parsed")).otherwise(0)
    return polls.select("*", evaluate_once(parsed=top_level_items(body))).withColumns(
        {
            "items": when(has_array, elements).otherwise(array()),
            UP: col("parsed").isNotNull().cast("double"),
            COINS_SCRAPED: item_count.cast("double"),
            REQUEST_DURATION: col("duration_s"),
        }
    )


def explode_items(polls: DataFrame) -> DataFrame:
    """Explode each poll into a poll-level row at ``position`` 0 and item rows numbered from 1.

    Item rows hold the typed quote and coin gauges; the poll-level row holds the health gauges.
    Fields are read as strings first, so quoted numbers are accepted and invalid values become null.
    """
    fields = ("id", "symbol", "last_updated", *QUOTE_NUMERIC_FIELDS)
    raw_quote = from_json(
        "item", ", ".join(f"{name} string" for name in fields), STRICT_JSON_OPTIONS
    )
    quote_cols = {
        "coin": coalesce("raw.id", lit("")),
        "symbol": coalesce("raw.symbol", lit("")),
        **{name: to_number(col("raw")[name]) for name in QUOTE_NUMERIC_FIELDS},
        "last_updated": iso_to_epoch_seconds(col("raw.last_updated")),
    }
    coin_gauges = {
        COIN_PREFIX + name: expr(sql_expr).cast("double")
        for name, sql_expr in (_REPORTED_GAUGES | _DERIVED_GAUGES).items()
    }
    health_gauges = {
        name: when(col("position") == 0, col(name)) for name in HEALTH_GAUGES
    }
    padded_items = concat(array(lit(None).cast("string")), "items")
    return (
        parse_polls(polls)
        .select("*", posexplode(padded_items).alias("position", "item"))
        .select("*", evaluate_once(raw=raw_quote))
        .withColumns(quote_cols)
        .withColumns(coin_gauges | health_gauges)
    )


def settings(polls: DataFrame, gauges: Sequence[str] = ALL_GAUGES) -> DataFrame:
    """Return one row per poll and coin, with a column per gauge (null if not set by the poll).

    Polls are deduplicated. If a response lists a coin more than once, the last non-null value of
    each gauge is kept. Health gauges are in the row with an empty coin and symbol.
    """
    return (
        explode_items(polls)
        .groupBy(*POLL_KEY, *COIN_KEY)
        .agg(*[last_non_null(g, "position") for g in gauges])
    )


def extract_gauge_updates(
    polls: DataFrame, gauges: Sequence[str] = ALL_GAUGES
) -> DataFrame:
    """Return the output of :func:`settings` unpivoted to one row per gauge.

    Nothing else reuses the aggregation's shuffle here, so repartition first to parallelize parsing.
    """
    return unpivot_gauges(settings(repartition_for_compute(polls, *POLL_KEY), gauges))


def unpivot(wide_df: DataFrame) -> DataFrame:
    """Unpivot the gauge columns into ``metric`` and ``value`` rows, dropping null values."""
    gauge_cols = [name for name in wide_df.columns if name in ALL_GAUGES]
    id_cols = [name for name in wide_df.columns if name not in ALL_GAUGES]
    return (
        wide_df.select(*id_cols, posexplode(array(gauge_cols)).alias("gauge", "value"))
        .filter(col("value").isNotNull())
        .select(*id_cols, lit(gauge_cols)[col("gauge")].alias("metric"), "value")
    )


def unpivot_gauges(wide_df: DataFrame) -> DataFrame:
    """Unpivot the gauge columns into ``(feed, polled_at, metric, coin, symbol, value)`` rows."""
    return unpivot(wide_df).select(*POLL_KEY, "metric", *COIN_KEY, "value")
