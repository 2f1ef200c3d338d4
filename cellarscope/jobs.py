"""Registry of jobs by name, used by the CLI and schedulers."""

from cellarscope.plans.analysis import (
    advice,
    alert_state,
    backtest,
    follow_up,
    judge,
    messages,
    model_quality,
    prompts,
    replies,
    scheduled_run,
)
from cellarscope.plans.chat import (
    desk,
    orders,
    slash_commands,
    status,
    stop_summary,
    text_commands,
)
from cellarscope.plans.features import alignment, control, gaps, series, state, trends
from cellarscope.plans.health import (
    alerts,
    audits,
    constraints,
    freshness,
    pairing,
    sensors,
    tracking,
)
from cellarscope.plans.ingest import export, fetches, sync, telemetry
from cellarscope.plans.learning import (
    beer_temperature,
    clusters,
    curve_fit,
    final_gravity,
    phase_classifier,
)
from cellarscope.plans.phases import log, rules
from cellarscope.plans.recipes import context, outcomes, search
from cellarscope.streaming import alerts as alert_streams
from cellarscope.streaming import curves as curve_streams
from cellarscope.streaming import telemetry as telemetry_streams

JOBS_BY_AREA = {
    "ingest": (
        sync.sync_devices,
        sync.sync_recipes,
        sync.sync_yeasts,
        telemetry.ingest_pill_telemetry,
        telemetry.ingest_controller_telemetry,
        telemetry.merge_revised_readings,
        fetches.incremental_fetch_plan,
        fetches.refetch_audit,
        fetches.payload_schema_drift,
        export.export_listed_readings,
    ),
    "features": (
        state.latest_readings_as_of,
        state.attenuation_abv,
        trends.gravity_velocity,
        trends.ramp_rate,
        alignment.nearest_controller_reading,
        alignment.band_join_pairs,
        alignment.gap_by_target,
        alignment.gap_quantiles_by_target,
        gaps.stable_gap,
        gaps.fallback_gap,
        gaps.estimated_beer_temp,
        gaps.estimate_error_backtest,
        control.control_history,
        control.target_changes,
        control.control_log_reconciliation,
        control.target_step_response,
        series.daily_pill_series,
        series.decimate_pill_series,
        series.decimate_controller_series,
        series.render_controller_series,
        series.prompt_size_audit,
    ),
    "recipes": (
        context.batch_recipe_context,
        context.dry_hop_plan,
        context.dry_hop_reminders,
        search.recipe_autocomplete,
        search.recipe_listing,
        outcomes.batch_outcomes,
        outcomes.yeast_range_excursions,
    ),
    "chat": (
        text_commands.parse_text_commands,
        text_commands.text_command_intake,
        slash_commands.validate_slash_commands,
        slash_commands.resolve_start_requests,
        slash_commands.slash_batch_lifecycle,
        stop_summary.stop_batch_summary,
        orders.set_target_commands,
        orders.confirm_button_actions,
        status.status_requests,
        status.status_answers,
        desk.chat_interaction_desk,
    ),
    "phases": (
        log.phase_intervals,
        log.phase_changes,
        log.phase_gate_audit,
        log.phase_durations_by_style,
        log.ready_to_package,
        rules.phase_rules,
    ),
    "analysis": (
        prompts.build_analysis_prompts,
        judge.model_phase_verdicts,
        replies.parse_model_replies,
        advice.target_recommendations,
        advice.temperature_eta,
        advice.target_offers,
        alert_state.batch_state_catchup,
        messages.routine_update_messages,
        scheduled_run.scheduled_analysis_run,
        scheduled_run.scheduled_run_updates,
        backtest.backtest_snapshot,
        backtest.backtest_series,
        prompts.backtest_prompts,
        backtest.backtest_report,
        backtest.backtest_advice,
        model_quality.backtest_agreement,
        model_quality.model_reply_audit,
        follow_up.transition_warning_audit,
        follow_up.advice_follow_up,
    ),
    "health": (
        alerts.sensor_watchdog,
        alerts.error_alerts,
        constraints.constraint_audit,
        audits.stored_schema_conformance,
        audits.table_row_counts,
        pairing.device_pairing,
        freshness.run_slot_coverage,
        freshness.visibility_gap,
        freshness.late_data_replay,
        sensors.sensor_spikes,
        sensors.fleet_daily_health,
        sensors.battery_life_forecast,
        tracking.controller_tracking_error,
    ),
    "learning": (
        curve_fit.fermentation_curve_fit,
        clusters.gravity_curve_clusters,
        phase_classifier.learned_phase_classifier,
        phase_classifier.learned_phase_verdicts,
        beer_temperature.learned_beer_temperature,
        final_gravity.learned_final_gravity,
    ),
    "streaming": (
        telemetry_streams.stream_telemetry_ingest,
        telemetry_streams.stream_latest_device_state,
        telemetry_streams.stream_slot_features,
        curve_streams.stream_decimation,
        curve_streams.stream_hourly_gap,
        alert_streams.stream_silence_watchdog,
        alert_streams.stream_phase_alerts,
        alert_streams.stream_failure_counts,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
