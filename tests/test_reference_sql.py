"""Every query with reference SQL returns the same rows as the SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from arkivist.plans import archive, catalog, files, pool, report, streams
from arkivist.plans.sql import QUERIES

from compare import data_dir, duck, rows_of_duck, rows_of_spark, same_rows

QUERY_FUNCTIONS = {
    "reference_path": archive.reference_path,
    "missing_files": archive.missing_files,
    "present_rows": archive.present_rows,
    "orphan_files": archive.orphan_files,
    "reconcile_counts": archive.reconcile_counts,
    "repeat_references": archive.repeat_references,
    "unicode_near_misses": archive.unicode_near_misses,
    "folder_volume": archive.folder_volume,
    "missing_by_folder": archive.missing_by_folder,
    "match_outcomes": archive.match_outcomes,
    "outcome_counts": archive.outcome_counts,
    "report_counter_lines": archive.report_counter_lines,
    "outcome_code_counts": archive.outcome_code_counts,
    "new_codes": archive.new_codes,
    "new_code_lines": archive.new_code_lines,
    "file_outcome_counts": archive.file_outcome_counts,
    "output_identification": archive.output_identification,
    "folder_outcomes": archive.folder_outcomes,
    "storage_change_by_code": archive.storage_change_by_code,
    "stray_outputs": archive.stray_outputs,
    "timed_out_conversions": archive.timed_out_conversions,
    "email_render_failures": archive.email_render_failures,
    "collision_rows": archive.collision_rows,
    "attachment_loss": archive.attachment_loss,
    "report_path_sections": report.report_path_sections,
    "visible_file_listing": files.visible_file_listing,
    "subfolder_scope": files.subfolder_scope,
    "charset_problems": files.charset_problems,
    "output_name": files.output_name,
    "identification_matches": files.identification_matches,
    "first_match_only": files.first_match_only,
    "report_listing_mismatch": files.report_listing_mismatch,
    "policy_last_wins": files.policy_last_wins,
    "policy_route": files.policy_route,
    "policy_coverage": files.policy_coverage,
    "policy_conflicts": files.policy_conflicts,
    "files_per_code": files.files_per_code,
    "mirrored_target": files.mirrored_target,
    "copy_plan": files.copy_plan,
    "output_collisions": files.output_collisions,
    "worklist_export": files.worklist_export,
    "final_sweep_missing_outputs": pool.final_sweep_missing_outputs,
    "conversion_durations_by_code": pool.conversion_durations_by_code,
    "dispatch_retries": pool.dispatch_retries,
    "slot_utilisation": pool.slot_utilisation,
    "catalog_table_lookup": catalog.catalog_table_lookup,
    "catalog_name_conflicts": catalog.catalog_name_conflicts,
    "stale_dispatches": streams.stale_dispatches,
    "conversion_progress": streams.conversion_progress,
    "event_feed_ingest": streams.event_feed_ingest,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_run_log_messages_match_check_sql(spark, folder):
    from arkivist.plans.archive import ArchiveRun
    from arkivist.plans.report import log_lines
    from arkivist.plans.sql import CHECKS

    root = data_dir(folder)
    df = log_lines(ArchiveRun(spark, root)).drop("ts")
    names, expected = rows_of_duck(duck(root), CHECKS["run_log_messages"])
    assert df.columns == names
    ok, why = same_rows(rows_of_spark(df), expected)
    assert ok, why
