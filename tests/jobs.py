"""The jobs under test, by query name."""

from markbook.plans import changing, checking, grading, lifecycle, reporting
from markbook.streaming import submissions

JOBS = {
    "reachable_grades": grading.reachable_grades,
    "close_term": lifecycle.close_term,
    "class_ranks": grading.class_ranks,
    "grade_cutoff_report": grading.grade_cutoff_report,
    "bonus_for_target_mean": reporting.bonus_for_target_mean,
    "double_students": reporting.double_students,
    "withdraw_enrollments": changing.withdraw_enrollments,
    "registration_run": changing.registration_run,
    "merge_students": changing.merge_students,
    "late_penalties": submissions.late_penalties,
    "repair_weights": changing.repair_weights,
    "update_scores": changing.update_scores,
    "score_history": submissions.score_history,
    "final_grades": grading.final_grades,
    "final_grades_drop_lowest": grading.final_grades_drop_lowest,
    "category_averages": grading.category_averages,
    "category_averages_drop_lowest": grading.category_averages_drop_lowest,
    "ranked_scores": grading.ranked_scores,
    "grade_comparison": grading.grade_comparison,
    "graded_weight_share": grading.graded_weight_share,
    "course_grade_summary": grading.course_grade_summary,
    "approx_grade_quantiles": grading.approx_grade_quantiles,
    "assignment_stats": reporting.assignment_stats,
    "course_roster": reporting.course_roster,
    "score_sheet": reporting.score_sheet,
    "course_assignments": reporting.course_assignments,
    "course_weights": reporting.course_weights,
    "assignment_scores": reporting.assignment_scores,
    "assignment_scores_named": reporting.assignment_scores_named,
    "scan_scores": reporting.scan_scores,
    "dedupe_scores": reporting.dedupe_scores,
    "weight_change_preview": reporting.weight_change_preview,
    "course_sizes": reporting.course_sizes,
    "late_submission_report": reporting.late_submission_report,
    "bonus_preview": reporting.bonus_preview,
    "student_transcripts": reporting.student_transcripts,
    "missing_scores": reporting.missing_scores,
    "ungraded_enrollments": reporting.ungraded_enrollments,
    "score_histogram": reporting.score_histogram,
    "approx_score_quantiles": reporting.approx_score_quantiles,
    "approx_distinct_scorers": reporting.approx_distinct_scorers,
    "check_not_null": checking.check_not_null,
    "check_types": checking.check_types,
    "check_primary_keys": checking.check_primary_keys,
    "check_unique_keys": checking.check_unique_keys,
    "check_foreign_keys": checking.check_foreign_keys,
    "check_composite_keys": checking.check_composite_keys,
    "check_ranges": checking.check_ranges,
    "check_score_course": checking.check_score_course,
    "check_score_cap": checking.check_score_cap,
    "check_fixed_scale": checking.check_fixed_scale,
    "audit": checking.audit,
    "weight_totals": checking.weight_totals,
    "check_weight_insert": checking.check_weight_insert,
    "check_weight_update": checking.check_weight_update,
    "check_category_moves": checking.check_category_moves,
    "stage_weight_changes": checking.stage_weight_changes,
    "validate_submissions": checking.validate_submissions,
    "conform_new_assignments": changing.conform_new_assignments,
    "assign_ids": changing.assign_ids,
    "append_new_assignments": changing.append_new_assignments,
    "append_enrollment_requests": changing.append_enrollment_requests,
    "append_category_requests": changing.append_category_requests,
    "add_scores": changing.add_scores,
    "add_points": changing.add_points,
    "add_points_by_name": changing.add_points_by_name,
    "add_points_fixed_cap": changing.add_points_fixed_cap,
    "apply_point_adjustments": changing.apply_point_adjustments,
    "adjustment_rows_affected": changing.adjustment_rows_affected,
    "apply_weight_changes": changing.apply_weight_changes,
    "remap_weights_by_name": changing.remap_weights_by_name,
    "update_weights": changing.update_weights,
    "load_book": lifecycle.load_book,
    "save_book": lifecycle.save_book,
    "term_grade_run": lifecycle.term_grade_run,
    "merge_score_submissions": submissions.merge_score_submissions,
    "live_final_grades": submissions.live_final_grades,
    "rolling_assignment_stats": submissions.rolling_assignment_stats,
    "daily_submission_counts": submissions.daily_submission_counts,
}
