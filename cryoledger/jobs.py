"""Registry of CLI jobs, keyed by name."""

from cryoledger.plans.consent.compliance import (
    aliquots_without_consent,
    draws_without_consent,
)
from cryoledger.plans.consent.history import consent_history
from cryoledger.plans.consent.rates import consent_rates
from cryoledger.plans.curation.accounting import source_row_accounting
from cryoledger.plans.curation.corrections import draws_snapshot_diff
from cryoledger.plans.curation.refresh import refresh_all
from cryoledger.plans.curation.snapshots import (
    build_aliquots,
    build_draws,
    build_id_key,
    build_tracking,
)
from cryoledger.plans.deliveries.cells import (
    build_mets,
    scan_csv_cells,
    scan_workbook_cells,
)
from cryoledger.plans.deliveries.checklist import check_deliveries
from cryoledger.plans.deliveries.ingest import (
    identity_extra_columns,
    ingest_aliquot_workbooks,
    ingest_draw_files,
    ingest_id_key_files,
    ingest_tracking_workbooks,
)
from cryoledger.plans.deliveries.protocol_fit import check_site_protocol
from cryoledger.plans.donors.reach import approx_cumulative_donors
from cryoledger.plans.donors.retention import donor_retention
from cryoledger.plans.donors.time_points import draw_intervals, spaced_time_points
from cryoledger.plans.donors.volumes import (
    patient_draw_summary,
    rolling_eight_week_volume,
)
from cryoledger.plans.exports.analysis import (
    export_column_profile,
    export_patient_rollup,
)
from cryoledger.plans.exports.annotation import annotate_specimens
from cryoledger.plans.exports.conversion import build_typed_exports, export_rejects
from cryoledger.plans.exports.dictionary import export_schemas
from cryoledger.plans.freezer.boxes import (
    box_consolidation_plan,
    box_occupancy,
    slot_collisions,
)
from cryoledger.plans.freezer.handling import approx_freeze_quantiles, time_to_freeze
from cryoledger.plans.freezer.inventory import (
    approx_donor_counts,
    approx_heavy_donors,
    available_aliquot_counts,
    inventory_cube,
)
from cryoledger.plans.freezer.lineage import specimen_lineage
from cryoledger.plans.freezer.stocktaking import (
    aliquot_ledger_sorted,
    freezer_audit_sample,
)
from cryoledger.plans.identity.clusters import patient_identity_clusters
from cryoledger.plans.identity.conflicts import (
    identity_conflicts,
    mrn_as_number,
    name_disagreements,
)
from cryoledger.plans.identity.linkage import probabilistic_patient_linkage
from cryoledger.plans.identity.merging import merge_duplicate_patients
from cryoledger.plans.lookups.aliquots import (
    aliquot_detail,
    aliquot_summary,
    request_pick_list,
)
from cryoledger.plans.lookups.resolve import (
    resolve_by_mrn,
    resolve_by_name_pairs,
    resolve_by_names,
    unresolved_request_ids,
)
from cryoledger.plans.models.forecast import accrual_forecast
from cryoledger.plans.models.propensity import consent_propensity
from cryoledger.plans.models.segments import donor_segments
from cryoledger.plans.models.usage import aliquot_use_model
from cryoledger.plans.quality.coverage import pid_coverage_audit
from cryoledger.plans.quality.reconciliation import (
    reconcile_draws_aliquots,
    stale_recent_blood,
    suggest_proc_type,
)
from cryoledger.plans.reports.accruals import (
    accruals_by_clinic,
    accruals_by_disease,
    accruals_recent,
)
from cryoledger.plans.reports.samples import (
    first_samples,
    sample_curves,
    sample_curves_wide,
    sample_event_counts,
    unique_sample_curves,
)
from cryoledger.plans.reports.weekly import weekly_report
from cryoledger.plans.research.cohorts import (
    cohort_feasibility,
    matched_controls,
    samples_around_metastasis,
)
from cryoledger.plans.research.release import coded_specimen_release
from cryoledger.plans.research.survival import time_to_metastasis
from cryoledger.plans.schedules.hindsight import schedule_volume_on_day
from cryoledger.plans.schedules.prep import parse_schedule_names, schedule_prep
from cryoledger.plans.schedules.suggestions import schedule_name_suggestions
from cryoledger.plans.schedules.worklist import clinic_worklist
from cryoledger.streaming.clinics import stream_accruals, stream_schedule_prep
from cryoledger.streaming.donors import (
    stream_collection_episodes,
    stream_eight_week_volume,
    stream_patient_draw_status,
)
from cryoledger.streaming.intake import (
    stream_draws_ingest,
    stream_unique_samples,
    upsert_draws,
)
from cryoledger.streaming.storage import stream_draw_storage_match

JOBS = {
    job.__name__: job
    for job in (
        source_row_accounting,
        draws_snapshot_diff,
        refresh_all,
        build_id_key,
        build_tracking,
        build_aliquots,
        build_draws,
        scan_csv_cells,
        build_mets,
        scan_workbook_cells,
        check_deliveries,
        check_site_protocol,
        ingest_id_key_files,
        identity_extra_columns,
        ingest_draw_files,
        ingest_tracking_workbooks,
        ingest_aliquot_workbooks,
        export_column_profile,
        export_patient_rollup,
        annotate_specimens,
        build_typed_exports,
        export_rejects,
        export_schemas,
        aliquot_detail,
        aliquot_summary,
        request_pick_list,
        resolve_by_mrn,
        resolve_by_names,
        resolve_by_name_pairs,
        unresolved_request_ids,
        schedule_volume_on_day,
        parse_schedule_names,
        schedule_prep,
        schedule_name_suggestions,
        clinic_worklist,
        accruals_by_disease,
        accruals_by_clinic,
        accruals_recent,
        sample_curves,
        sample_curves_wide,
        first_samples,
        unique_sample_curves,
        sample_event_counts,
        weekly_report,
        draws_without_consent,
        aliquots_without_consent,
        consent_history,
        consent_rates,
        patient_identity_clusters,
        merge_duplicate_patients,
        mrn_as_number,
        identity_conflicts,
        name_disagreements,
        probabilistic_patient_linkage,
        approx_cumulative_donors,
        donor_retention,
        draw_intervals,
        spaced_time_points,
        patient_draw_summary,
        rolling_eight_week_volume,
        box_occupancy,
        slot_collisions,
        box_consolidation_plan,
        time_to_freeze,
        approx_freeze_quantiles,
        available_aliquot_counts,
        inventory_cube,
        approx_donor_counts,
        approx_heavy_donors,
        specimen_lineage,
        aliquot_ledger_sorted,
        freezer_audit_sample,
        cohort_feasibility,
        matched_controls,
        samples_around_metastasis,
        time_to_metastasis,
        coded_specimen_release,
        pid_coverage_audit,
        reconcile_draws_aliquots,
        stale_recent_blood,
        suggest_proc_type,
        accrual_forecast,
        consent_propensity,
        donor_segments,
        aliquot_use_model,
        stream_accruals,
        stream_schedule_prep,
        stream_patient_draw_status,
        stream_eight_week_volume,
        stream_collection_episodes,
        stream_draws_ingest,
        upsert_draws,
        stream_unique_samples,
        stream_draw_storage_match,
    )
}
