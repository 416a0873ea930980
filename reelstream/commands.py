"""Registry of the queries and jobs exposed by the CLI, keyed by command name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelstream.plans.catalogue import (
    audit,
    database_copy,
    imports,
    movies,
    network,
    rating_model,
    ratings,
    report,
    revenue_model,
    script,
)
from reelstream.plans.catalogue import charts as movie_charts
from reelstream.plans.monitoring import (
    alerts,
    dashboards,
    fleet,
    late_samples,
    market,
    overview,
    store,
    timeseries,
)
from reelstream.plans.monitoring import charts as metric_charts
from reelstream.streaming import catalogue as live_catalogue
from reelstream.streaming import collection
from reelstream.streaming import market as live_market
from reelstream.streaming import series as live_series
from reelstream.streaming import tiles as live_tiles

Command = Callable[..., DataFrame]

_CATALOGUE_COMMANDS: tuple[Command, ...] = (
    imports.import_folder,
    imports.import_movies,
    imports.import_credits,
    imports.import_links,
    imports.import_keywords,
    imports.import_ratings,
    imports.import_rejects,
    imports.merge_new_movies,
    imports.literal_cells_to_json,
    database_copy.catalogue_database_copy,
    audit.catalogue_integrity_audit,
    script.catalogue_sql_script,
    script.delivery_to_sql_results,
    movies.movie_preview,
    movies.recent_popular_movies,
    movies.yearly_movie_stats,
    movies.top_grossing_movies,
    movies.top_roi_movies,
    movies.genre_ratings,
    movies.monthly_releases,
    movies.company_revenue,
    movies.decade_runtimes,
    movies.language_success,
    movies.collection_stats,
    movies.top_keywords,
    ratings.user_rated_movies,
    ratings.most_active_users,
    ratings.rating_distribution,
    ratings.rating_discrepancy,
    ratings.ratings_via_links,
    ratings.approx_genre_audience,
    movie_charts.high_budget_genres,
    movie_charts.company_ratings,
    movie_charts.top_actors,
    movie_charts.budget_revenue_trend,
    movie_charts.genre_runtimes,
    movie_charts.runtime_histogram,
    movie_charts.budget_vs_revenue,
    movie_charts.time_slider_frames,
    report.analytics_report,
    report.report_cell_highlights,
    report.delivery_to_report,
    network.costar_groups,
    network.actor_influence,
    rating_model.rating_prediction,
    revenue_model.revenue_prediction,
)

_MONITORING_COMMANDS: tuple[Command, ...] = (
    market.watched_coin_snapshots,
    market.coin_gauges,
    market.feed_health,
    market.stale_gauges,
    market.replay_polls,
    market.polls_to_price_panel,
    market.polls_to_market_dashboard,
    store.sample_store_load,
    store.retained_history,
    late_samples.merge_late_samples,
    late_samples.merge_into_store,
    timeseries.instant_values,
    timeseries.window_stats,
    timeseries.counter_rate,
    timeseries.aggregate_across_series,
    timeseries.series_last_value,
    metric_charts.selected_coin_prices,
    metric_charts.avg_price_by_symbol,
    metric_charts.market_cap_ranking,
    metric_charts.selected_market_cap,
    metric_charts.gainer_count,
    metric_charts.hourly_price_range,
    metric_charts.host_cpu_core_usage,
    metric_charts.host_memory_usage,
    metric_charts.host_disk_usage,
    metric_charts.database_transaction_rate,
    metric_charts.database_cache_hit_ratio,
    dashboards.market_dashboard,
    dashboards.host_dashboard,
    dashboards.database_dashboard,
    dashboards.market_tiles,
    dashboards.host_tiles,
    dashboards.database_tiles,
    dashboards.dashboard_variables,
    overview.store_to_dashboards,
    overview.draw_dashboards,
    overview.dashboard_validation,
    alerts.alert_high_cpu,
    alerts.alert_low_memory,
    alerts.alert_connection_pressure,
    alerts.alert_price_move,
    alerts.alert_episodes,
    fleet.label_index,
    fleet.target_availability,
    fleet.collection_periods,
    fleet.approx_series_cardinality,
    fleet.approx_metric_percentiles,
    fleet.disk_fill_forecast,
)

_STREAMING_COMMANDS: tuple[Command, ...] = (
    live_catalogue.load_credits,
    live_catalogue.movie_rating_totals,
    live_market.coin_gauges,
    live_market.market_exporter,
    live_series.latest_values,
    live_series.resample,
    live_series.price_window_stats,
    live_series.io_rates,
    live_series.market_cap_ranking,
    live_series.alerts,
    live_tiles.host_tiles,
    live_tiles.database_tiles,
    collection.collection_to_alerts,
)

COMMANDS: dict[str, Command] = {
    **{
        command.__name__: command
        for command in _CATALOGUE_COMMANDS + _MONITORING_COMMANDS
    },
    **{f"stream_{command.__name__}": command for command in _STREAMING_COMMANDS},
}
