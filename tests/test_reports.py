"""Report jobs against their plain-SQL statements, on the sample tables and on
the odd copy (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_over
from quayside.plans import landing_reports as LR
from quayside.plans import ledger_reports as R
from quayside.plans import requests as RQ
from quayside.plans import routing_reports as RR

CASES = [
    (R.active_tables, R.ACTIVE_TABLES_SQL),
    (R.snapshot_labels, R.SNAPSHOT_LABELS_SQL),
    (R.join_ledger_registry, R.JOIN_LEDGER_REGISTRY_SQL),
    (R.orphan_loads, R.ORPHAN_LOADS_SQL),
    (R.error_loads_by_table, R.ERROR_LOADS_BY_TABLE_SQL),
    (R.ready_settled_loads, R.READY_SETTLED_LOADS_SQL),
    (R.classify_cdc_keys, R.CLASSIFY_CDC_KEYS_SQL),
    (R.ledger_backlog_by_table, R.LEDGER_BACKLOG_BY_TABLE_SQL),
    (R.ingestion_lag_by_table, R.INGESTION_LAG_BY_TABLE_SQL),
    (R.loads_per_snapshot, R.LOADS_PER_SNAPSHOT_SQL),
    (R.duplicate_ledger_versions, R.DUPLICATE_LEDGER_VERSIONS_SQL),
    (R.mark_superseded_loads, R.MARK_SUPERSEDED_LOADS_SQL),
    (R.identifier_skew, R.IDENTIFIER_SKEW_SQL),
    (R.rebuild_registry_from_ledger, R.REBUILD_REGISTRY_FROM_LEDGER_SQL),
    (R.snapshot_history, R.SNAPSHOT_HISTORY_SQL),
    (R.tables_without_schema, R.TABLES_WITHOUT_SCHEMA_SQL),
    (R.registry_prefix_conflicts, R.REGISTRY_PREFIX_CONFLICTS_SQL),
    (R.keys_per_prefix, R.KEYS_PER_PREFIX_SQL),
    (R.manifest_rows, R.MANIFEST_ROWS_SQL),
    (R.order_ready_loads, R.ORDER_READY_LOADS_SQL),
    (R.resolve_datasets, R.RESOLVE_DATASETS_SQL),
    (R.partition_collisions, R.PARTITION_COLLISIONS_SQL),
    (R.missing_files_for_ready_loads, R.MISSING_FILES_FOR_READY_LOADS_SQL),
    (R.backfill_with_load_snapshots, R.BACKFILL_WITH_LOAD_SNAPSHOTS_SQL),
    (LR.object_base_names, LR.OBJECT_BASE_NAMES_SQL),
    (LR.list_object_metadata, LR.LIST_OBJECT_METADATA_SQL),
    (LR.unlistable_files, LR.UNLISTABLE_FILES_SQL),
    (LR.key_version_counts, LR.KEY_VERSION_COUNTS_SQL),
    (LR.dedupe_load_versions, LR.DEDUPE_LOAD_VERSIONS_SQL),
    (LR.filter_arrival_events, LR.FILTER_ARRIVAL_EVENTS_SQL),
    (LR.event_delivery_duplicates, LR.EVENT_DELIVERY_DUPLICATES_SQL),
    (LR.enrich_arrivals_with_metadata, LR.ENRICH_ARRIVALS_WITH_METADATA_SQL),
    (LR.late_arrivals, LR.LATE_ARRIVALS_SQL),
    (LR.decode_arrival_keys, LR.DECODE_ARRIVAL_KEYS_SQL),
    (LR.event_decode_errors, LR.EVENT_DECODE_ERRORS_SQL),
    (RQ.decode_job_requests, RQ.DECODE_JOB_REQUESTS_SQL),
    (RQ.transition_load_status, RQ.TRANSITION_LOAD_STATUS_SQL),
    (RQ.request_ledger_reconciliation, RQ.REQUEST_LEDGER_RECONCILIATION_SQL),
    (RQ.resubmitted_requests, RQ.RESUBMITTED_REQUESTS_SQL),
    (R.stuck_ingesting_loads, R.STUCK_INGESTING_LOADS_SQL),
    (RR.route_keys_to_tables, RR.ROUTE_KEYS_TO_TABLES_SQL),
    (RR.route_keys_raw, RR.ROUTE_KEYS_RAW_SQL),
    (RR.unrouted_keys, RR.UNROUTED_KEYS_SQL),
    (RR.routing_mode_differences, RR.ROUTING_MODE_DIFFERENCES_SQL),
    (RR.assign_load_snapshots, RR.ASSIGN_LOAD_SNAPSHOTS_SQL),
    (RR.advance_table_snapshots, RR.ADVANCE_TABLE_SNAPSHOTS_SQL),
    (RR.deleted_table_arrivals, RR.DELETED_TABLE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same(job(spark, source_dir), duckdb_over(source_dir), sql)
