"""Every named query of the library, for the command line and the tests.

Each entry takes ``(spark, folder)``, reads the pipeline tables from
``folder`` and returns a DataFrame.
"""

from __future__ import annotations

from feedmill.plans import approx, history, operations, quality, repair, transform, validation

QUERIES = {
    "run_history": operations.run_history,
    "run_summary_daily": operations.run_summary_daily,
    "failure_streaks": operations.failure_streaks,
    "run_gaps": operations.run_gaps,
    "failure_alerts": operations.failure_alerts,
    "stuck_documents": operations.stuck_documents,
    "post_delivery_audit": operations.post_delivery_audit,
    "run_messages": operations.run_messages,
    "data_freshness": operations.data_freshness,
    "has_pending_work": operations.has_pending_work,
    "flatten_records": quality.flatten,
    "record_issue_profile": quality.record_issue_profile,
    "rebuild_posts_from_raw": quality.rebuild_posts_from_raw,
    "rebuild_users_from_raw": quality.rebuild_users_from_raw,
    "title_edit_history": quality.title_edit_history,
    "new_users_per_day": quality.new_users_per_day,
    "posts_missing_from_table": quality.posts_missing_from_table,
    "stale_titles": quality.stale_titles,
    "user_attribute_drift": quality.user_attribute_drift,
    "user_profile_history": quality.user_profile_history,
    "city_spelling_variants": quality.city_spelling_variants,
    "duplicate_user_rows": quality.duplicate_user_rows,
    "duplicate_post_keys": quality.duplicate_post_keys,
    "orphan_posts": quality.orphan_posts,
    "process_pending_users": transform.process_pending_users,
    "process_pending_rejects": transform.process_pending_rejects,
    "process_pending_run_log": transform.process_pending_run_log,
    "classify_merge_rows": transform.classify_merge_rows,
    "assign_post_serials": transform.assign_post_serials,
    "run_step_counts": transform.run_step_counts,
    "status_transition_counts": transform.status_transition_counts,
    "process_pending_batch": transform.process_pending_batch,
    "retry_after_failure": transform.retry_after_failure,
    "end_to_end_refresh_kpis": transform.end_to_end_refresh_kpis,
    "read_change_feed": transform.read_change_feed,
    "overlapping_runs": transform.overlapping_runs,
    "run_step_history": transform.run_step_history,
    "maintain_post_history": history.maintain_post_history,
    "repair_post_table": repair.repair_post_table,
    "erase_user": repair.erase_user,
    "raw_change_feed": transform.raw_change_feed,
    "process_batch_reference_outcome": transform.process_batch_reference_outcome,
    "insert_new_users_reference": transform.insert_new_users_reference,
    "upsert_posts_reference": transform.upsert_posts_reference,
    "replay_runs_by_schedule": transform.replay_runs_by_schedule,
    "approx_dashboard_kpis": approx.approx_dashboard_kpis,
    "approx_users_per_city": approx.approx_users_per_city,
    "approx_load_delay_quantiles": approx.approx_load_delay_quantiles,
    "approx_heavy_posters": approx.approx_heavy_posters,
    "approx_daily_active_users": approx.approx_daily_active_users,
    "post_history_as_of": history.post_history_as_of,
    "history_retention_expiry": history.history_retention_expiry,
    "publish_posts_snapshot": history.publish_posts_snapshot,
    "publish_posts_delta": history.publish_posts_delta,
    "validation_report": validation.validation_report,
}
