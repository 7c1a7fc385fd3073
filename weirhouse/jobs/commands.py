"""Registry of the jobs and queries exposed by the CLI, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from weirhouse import jobs
from weirhouse.jobs.analysis.cluster_check import cluster_check
from weirhouse.jobs.customers import master, release
from weirhouse.jobs.food.warehouse import load_warehouse, read_report
from weirhouse.jobs.loads import (
    conversion,
    daily_events,
    database,
    listings,
    order_summary,
    pageviews,
    readiness,
    route_catalog,
    shop_sample,
    staff,
    staged_orders,
)
from weirhouse.jobs.loans import fraud
from weirhouse.jobs.loans.staging import start_staging
from weirhouse.jobs.loans.star import load_loans
from weirhouse.jobs.loans.views import read_view
from weirhouse.jobs.marketplace import layers
from weirhouse.jobs.messaging import archive, bike_feeds, clicks, consumers, purchases
from weirhouse.jobs.playlists.inbox import start_ingest
from weirhouse.jobs.prices import bars, coins, tick_metrics, ticks
from weirhouse.jobs.rides import (
    codes,
    fare_model,
    lakehouse,
    models,
    refine,
    star,
    upkeep,
)
from weirhouse.jobs.sensors import air_quality, logs, publishing
from weirhouse.operators import profiling, quality
from weirhouse.sources import crawler, layout
from weirhouse.warehouse import edits

COMMANDS = {
    "rides-land": refine.land_trips,
    "rides-refine": refine.start_refining,
    "rides-load-star": star.load_star_from_files,
    "rides-build-models": models.build_models,
    "rides-test-models": models.check_models,
    "rides-publish-codes": codes.publish_codes,
    "rides-by-vendor-and-rate": codes.totals_by_vendor_and_rate,
    "rides-run": lakehouse.run_lakehouse,
    "rides-reconcile": lakehouse.reconcile_layers,
    "rides-daily-revenue": upkeep.start_daily_revenue,
    "rides-score-fares": fare_model.score_later_trips,
    "food-load": load_warehouse,
    "food-report": read_report,
    "loans-stage": start_staging,
    "loans-load": load_loans,
    "loans-report": read_view,
    "loans-alerts": fraud.start_alerts,
    "loans-rings": fraud.fraud_rings,
    "marketplace-bronze": layers.load_bronze,
    "marketplace-load": layers.load_marketplace,
    "playlists-ingest": start_ingest,
    "bars-land": bars.start_landing,
    "bars-daily-metrics": bars.store_daily_metrics,
    "bars-load": bars.run_price_job,
    "ticks-publish": ticks.publish_ticks,
    "ticks-land": ticks.start_landing,
    "ticks-clean": ticks.start_cleaning,
    "ticks-paired-metrics": tick_metrics.start_paired_metrics,
    "ticks-closed-averages": tick_metrics.start_closed_averages,
    "ticks-running-metrics": tick_metrics.start_running_metrics,
    "ticks-hourly-bars": tick_metrics.hourly_bars,
    "ticks-fill-gaps": ticks.fill_price_gaps,
    "coins-load": coins.load_snapshots,
    "air-quality-publish": publishing.publish_measurements,
    "air-quality-enrich": air_quality.start_enriching,
    "air-quality-counts": air_quality.start_minute_counts,
    "logs-decode": logs.run_log_decoder,
    "logs-recent": logs.recent_counts,
    "logs-binned": logs.binned_counts,
    "purchases-quarantine": purchases.start_quarantine,
    "purchases-recover": purchases.recovered_purchases,
    "purchases-high-value": purchases.start_high_value,
    "clicks-archive": clicks.archive_clicks,
    "bikes-route": bike_feeds.route_feeds,
    "bikes-availability": bike_feeds.station_availability,
    "topic-peek": consumers.peek,
    "topic-archive": archive.start_archiving,
    "topic-fields": archive.field_history,
    "topic-replay": consumers.start_replay,
    "topic-progress": consumers.run_progress_tracker,
    "customers-load": master.start_customer_loads,
    "customers-apply": master.apply_delivery,
    "customers-load-summary": master.load_summary,
    "customers-as-of": master.customers_as_of,
    "customers-restore": master.restore_customers,
    "customers-release": release.release_customers,
    "orders-copy": staged_orders.copy_orders,
    "orders-store": order_summary.store_orders,
    "orders-refresh-summary": order_summary.refresh_yearly_extremes,
    "staff-load": staff.load_staff,
    "listings-reload": listings.reload_listings,
    "listings-export": listings.export_listings,
    "pageviews-load": pageviews.load_pageviews,
    "shop-sample": shop_sample.load_shop_sample,
    "events-daily": daily_events.count_daily_events,
    "deliveries-status": readiness.delivery_status,
    "deliveries-require": readiness.require_deliveries,
    "routes-import": route_catalog.import_routes,
    "database-load": database.load_table,
    "database-export": database.export,
    "database-publish": database.publish_table,
    "lake-crawl": crawler.crawl,
    "table-update": edits.audited_update,
    "table-delete": edits.audited_delete,
    "table-compact": edits.compact_table,
    "table-convert": conversion.convert,
    "table-cluster": layout.write_clustered,
    "table-chunk": layout.write_chunks,
    "table-profile": profiling.profile_columns,
    "table-describe": profiling.describe,
    "table-frequencies": profiling.value_frequencies,
    "table-histogram": profiling.histogram,
    "table-check-rules": quality.count_violations,
    "table-repeated-keys": quality.repeated_key_versions,
    "table-orphans": quality.orphan_keys,
    "cluster-check": cluster_check,
}


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in each ``queries`` module. Each takes a SparkSession and a data directory."""
    packages = [
        package.name
        for package in pkgutil.iter_modules(jobs.__path__, "weirhouse.jobs.")
        if package.ispkg
    ]
    return {
        name: func
        for module in (
            importlib.import_module(f"{package}.queries") for package in packages
        )
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
