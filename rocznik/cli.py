"""Run one job from the command line and write its result.

    python -m rocznik <job> <tables folder> [<output folder>] [--<option> <value> ...]

The tables folder holds one ``<name>.parquet`` dataset per table.  Without
an output folder the first rows are printed.  Options are the job's own
parameters, such as ``--warehouse-dir`` of refresh_history, which names the
warehouse that loads add to, or ``--run-dir`` of warehouse_refresh, which
carries on a load that stopped.
"""

from __future__ import annotations

import inspect
import sys

from rocznik.jobs import analytics, history, landing, pages, streams, warehouse

JOBS = {
    # the warehouse load and its steps
    "warehouse_refresh": warehouse.warehouse_refresh,
    "refresh_restart": warehouse.refresh_restart,
    "run_replay_refresh": warehouse.run_replay_refresh,
    "warehouse_export": warehouse.warehouse_export,
    "warehouse_tables": warehouse.warehouse_tables,
    "staging_load": warehouse.staging_load,
    "measure_union": warehouse.measure_union,
    "key_present_filter": warehouse.key_present_filter,
    "unit_key_map": warehouse.unit_key_map,
    "unit_map_refresh": warehouse.unit_map_refresh,
    "key_backfill": warehouse.key_backfill,
    "observed_keys": warehouse.observed_keys,
    "registry_row_filter": warehouse.registry_row_filter,
    "code_from_parts": warehouse.code_from_parts,
    "code_from_unit_id": warehouse.code_from_unit_id,
    "registry_semi_join": warehouse.registry_semi_join,
    "area_dimension_refresh": warehouse.area_dimension_refresh,
    "year_dimension": warehouse.year_dimension,
    "year_dimension_refresh": warehouse.year_dimension_refresh,
    "clean_decimal": warehouse.clean_decimal_job,
    "clean_count": warehouse.clean_count_job,
    "fact_key_gate": warehouse.fact_key_gate,
    "fact_pivot": warehouse.fact_pivot,
    "fact_upsert": warehouse.fact_upsert,
    "value_quarantine": warehouse.value_quarantine,
    "refresh_dropped_rows": warehouse.refresh_dropped_rows,
    "dropped_unit_matches": warehouse.dropped_unit_matches,
    # the lasting warehouse and its history
    "refresh_history": history.refresh_history,
    "landed_files_refresh": history.landed_files_refresh,
    "fact_history": history.fact_history,
    "erased_measures_repair": history.erased_measures_repair,
    "forecast_revisions": history.forecast_revisions,
    # checks
    "key_check": warehouse.key_check,
    "foreign_key_check": warehouse.foreign_key_check,
    "null_check": warehouse.null_check,
    "spot_check": warehouse.spot_check,
    "unit_map_conflicts": warehouse.unit_map_conflicts,
    "code_collisions": warehouse.code_collisions,
    "upsert_change_report": warehouse.upsert_change_report,
    # landed pages
    "page_scan": pages.page_scan,
    "page_flatten": pages.page_flatten,
    "extract_scope": pages.extract_scope,
    "page_chain_audit": pages.page_chain_audit,
    "page_chain_order": pages.page_chain_order,
    "landing_extract": pages.landing_extract,
    "trial_extract": pages.trial_extract,
    "pages_to_warehouse": pages.pages_to_warehouse,
    # landing history
    "landing_file_audit": landing.landing_file_audit,
    "observation_latest": landing.observation_latest,
    "value_revisions": landing.value_revisions,
    "run_diff": landing.run_diff,
    "revision_summary": landing.revision_summary,
    "landing_dedup": landing.landing_dedup,
    "landing_hot_keys": landing.landing_hot_keys,
    "approx_unit_counts": landing.approx_unit_counts,
    "refresh_source_report": landing.refresh_source_report,
    "measure_sink": landing.measure_sink,
    # analytics
    "area_classification": analytics.area_classification,
    "absolute_indicators": analytics.absolute_indicators,
    "relative_indicators": analytics.relative_indicators,
    "regional_benchmark": analytics.regional_benchmark,
    "readership_by_province": analytics.readership_by_province,
    "indicator_top_k": analytics.indicator_top_k,
    "rate_percentiles_approx": analytics.rate_percentiles_approx,
    "year_over_year_change": analytics.year_over_year_change,
    "rate_series_by_type": analytics.rate_series_by_type,
    "trend_fit": analytics.trend_fit,
    "trend_forecast": analytics.trend_forecast,
    "trend_rmse": analytics.trend_rmse,
    "readership_forecast_model": analytics.readership_forecast_model,
    "province_trend_fit": analytics.province_trend_fit,
    "forecast_backtest": analytics.forecast_backtest,
    "measure_coverage": analytics.measure_coverage,
    "fact_gap_fill": analytics.fact_gap_fill,
    "comparable_series": analytics.comparable_series,
    "unit_code_history": analytics.unit_code_history,
    "registry_latest": analytics.registry_latest,
    "area_labels": analytics.area_labels,
    "report_fact_view": analytics.report_fact_view,
    # streams
    "stream_landing_dedup": streams.stream_landing_dedup,
    "stream_observation_latest": streams.stream_observation_latest,
    "landing_stream_file_audit": streams.landing_stream_file_audit,
    "stream_value_revisions": streams.stream_value_revisions,
    "page_stream_flatten": streams.page_stream_flatten,
    "stream_crawl_completion": streams.stream_crawl_completion,
    "landing_stream_refresh": streams.landing_stream_refresh,
}


def options(job, words: list[str]) -> dict:
    """``--name value`` pairs as keyword arguments of the job; numbers where its default is one."""
    known = inspect.signature(job).parameters
    found = {}
    for flag, value in zip(words[::2], words[1::2], strict=True):
        name = flag.removeprefix("--").replace("-", "_")
        if not flag.startswith("--") or name not in list(known)[2:]:
            raise ValueError(f"{flag} is no option of this job; it has {['--' + k.replace('_', '-') for k in list(known)[2:]]}")
        found[name] = int(value) if isinstance(known[name].default, int) else value
    return found


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    from pyspark.sql import SparkSession

    from rocznik.session import configure
    job, tables, rest = JOBS[argv[0]], argv[1], argv[2:]
    out = rest.pop(0) if rest and not rest[0].startswith("--") else None
    chosen = options(job, rest)
    result = job(configure(SparkSession.builder.getOrCreate()), tables, **chosen)
    if out:
        result.write.mode("overwrite").parquet(out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
