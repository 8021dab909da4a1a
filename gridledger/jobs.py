"""Registry of jobs by name. A job takes a session and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridledger.ingest import fx, ipi, lookups, market, sensor
from gridledger.learning import (
    anomalies,
    day_ahead,
    imputation,
    price_regimes,
    price_shapes,
)
from gridledger.plans import (
    end_to_end,
    incremental,
    publish,
    refresh,
    single_models,
    warehouse,
)
from gridledger.quality import (
    completeness,
    gates,
    history,
    idempotency,
    incidents,
    index_audits,
    repairs,
    volumes,
)
from gridledger.reports import (
    coupling,
    currency,
    energy,
    industry,
    overview,
    peak_shifting,
    price_patterns,
)
from gridledger.sources import fx_feed, ipi_feed, market_feed
from gridledger.streaming import alerts, generation, index_sensor, prices, valuation

Job = Callable[..., DataFrame]

# These return one row per check with a `status`. The CLI exits non-zero if any check fails.
QUALITY_GATES: tuple[Job, ...] = (
    gates.model_tests,
    gates.source_freshness,
    warehouse.warehouse_test,
)

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        fx_feed.fx_decode,
        ipi_feed.decode_index_files,
        market_feed.generation_wide_to_long,
        market_feed.price_series_to_long,
        fx.fx_daily_ingest,
        fx.fx_backfill,
        ipi.ipi_ingest,
        lookups.import_lookup_files,
        market.ingest_generation,
        market.ingest_prices,
        market.reload_answered_zones,
        market.market_daily_ingest,
        sensor.ipi_new_period_sensor,
        end_to_end.feeds_to_marts,
        incremental.fct_generation_incremental,
        incremental.fct_prices_incremental,
        incremental.cost_mart_incremental,
        single_models.stg_generation,
        single_models.stg_prices,
        single_models.stg_fx_rates,
        single_models.stg_ipi,
        single_models.stg_nace_codes,
        single_models.dim_nace_codes,
        single_models.fct_generation,
        single_models.fct_prices,
        single_models.fct_energy_market_hourly,
        single_models.fct_ipi,
        single_models.mart_energy_cost_simulation,
        single_models.mart_industrial_energy_correlation,
        warehouse.warehouse_run,
        warehouse.warehouse_build,
        refresh.warehouse_refresh,
        publish.warehouse_publish,
        *QUALITY_GATES,
        incidents.failure_alerts,
        completeness.generation_gaps,
        completeness.price_day_completeness,
        completeness.ingest_delay,
        completeness.lookup_misses,
        history.generation_history,
        history.feed_header_drift,
        idempotency.reload_idempotency_check,
        repairs.backfill_plan,
        repairs.reload_losses,
        index_audits.ipi_unloaded_periods,
        index_audits.ipi_revisions,
        index_audits.ipi_growth_check,
        volumes.raw_table_report,
        volumes.approx_distinct_readings,
        volumes.market_join_audit,
        coupling.zone_price_coupling,
        coupling.price_areas,
        currency.prices_last_known_rate,
        currency.fx_fallback_impact,
        energy.market_hourly_energy,
        energy.capture_price,
        energy.renewable_share_daily,
        energy.price_by_renewable_share,
        energy.peak_price_moments,
        industry.ipi_latest_months,
        industry.price_vs_ipi_trend,
        industry.sector_price_scatter,
        industry.ipi_price_correlation,
        industry.ipi_price_sensitivity,
        overview.price_kpis,
        overview.avg_price_by_zone,
        overview.price_trend_by_zone,
        overview.zone_price_spread,
        overview.generation_mix,
        overview.market_star_rollup,
        overview.weekly_market_summary,
        peak_shifting.saving_by_zone,
        peak_shifting.cost_waterfall,
        peak_shifting.cost_series_long,
        peak_shifting.corrected_cost_simulation,
        peak_shifting.approx_cost_simulation,
        peak_shifting.load_shift_scenarios,
        peak_shifting.cheapest_run_window,
        peak_shifting.storage_shift_value,
        price_patterns.intraday_price_profile,
        price_patterns.negative_price_episodes,
        price_patterns.rolling_price_volatility,
        price_patterns.approx_price_duration_curve,
        alerts.stream_stale_zone_alerts,
        generation.stream_generation_ingest,
        generation.stream_generation_dedupe,
        generation.stream_reload_filter,
        index_sensor.ipi_sensor_ingest,
        valuation.stream_market_join,
        prices.stream_price_upsert,
        prices.stream_daily_price_stats,
        anomalies.generation_anomalies,
        day_ahead.price_forecast,
        day_ahead.cheap_hour_classifier,
        day_ahead.load_shift_backtest,
        imputation.generation_imputation,
        price_regimes.price_regimes,
        price_shapes.price_shape_clusters,
    )
}
