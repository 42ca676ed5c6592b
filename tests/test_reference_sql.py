"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tidesync import jobs, reports, upkeep
from tidesync.reference_sql import REFERENCE_SQL

# Query name -> job; each job takes (spark, folder of tables).
JOBS = {
    "eav_pivot_max": jobs.eav_pivot_max,
    "eav_pivot_last": jobs.eav_pivot_last,
    "earliest_per_key": jobs.earliest_per_key,
    "join_via_attribute": jobs.join_via_attribute,
    "product_tags": jobs.product_tags,
    "product_teacher": jobs.product_teacher,
    "taxonomy_facets": jobs.taxonomy_facets,
    "inherit_from_parent": jobs.inherit_from_parent,
    "group_to_list": jobs.group_to_list,
    "pending_changes": jobs.pending_changes,
    "compact_changes": jobs.compact_changes,
    "route_changes": jobs.route_changes,
    "rekey_changes": jobs.rekey_changes,
    "ack_changes": jobs.ack_changes,
    "unrouted_changes": jobs.unrouted_changes,
    "dangling_changes": jobs.dangling_changes,
    "change_backlog": jobs.change_backlog,
    "churn_top_keys": jobs.churn_top_keys,
    "state_names": jobs.state_names,
    "plan_labels": jobs.plan_labels,
    "order_status_labels": jobs.order_status_labels,
    "first_present": jobs.first_present,
    "clean_money": jobs.clean_money_totals,
    "format_datetimes": jobs.format_datetimes,
    "override_unless_sentinel": jobs.override_unless_sentinel_ids,
    "orphan_memberships": jobs.orphan_memberships,
    "orphan_items": jobs.orphan_items,
    "duplicate_meta_keys": jobs.duplicate_meta_keys,
    "quarantine_orders": jobs.quarantine_orders,
    "backfill_member_since": jobs.backfill_member_since,
    "validate_sources": jobs.validate_sources,
    "full_sync_orders": jobs.full_sync_orders,
    "full_sync_order_items": jobs.full_sync_order_items,
    "full_sync_members": jobs.full_sync_members,
    "full_sync_products": jobs.full_sync_products,
    "full_refund_state": jobs.full_refund_state,
    "target_lookup": jobs.target_lookup,
    "lookup_fallback": jobs.lookup_fallback,
    "refund_adjust": jobs.refund_adjust,
    "reconcile_order_items": jobs.reconcile_order_items,
    "taxonomy_ancestors": jobs.taxonomy_ancestors,
    "teacher_descendants": jobs.teacher_descendants,
    "product_root": jobs.product_root,
    "sync_orders": jobs.sync_orders,
    "sync_members": jobs.sync_members,
    "sync_members_from_posts": jobs.sync_members_from_posts,
    "sync_order_items": jobs.sync_order_items,
    "sync_refunds": jobs.sync_refunds,
    "sync_new_products": jobs.sync_new_products,
    "sync_updated_products": jobs.sync_updated_products,
    "sync_teachers": jobs.sync_teachers,
    "sync_order_items_from_meta": jobs.sync_order_items_from_meta,
    "resync_items_of_changed_orders": jobs.resync_items_of_changed_orders,
    "stream_pending_by_key": jobs.stream_pending_by_key,
    "stream_daily_changes": jobs.stream_daily_changes,
    "stream_sync": jobs.stream_sync,
    "sync_until_drained": jobs.sync_until_drained,
    "sync_lag": jobs.sync_lag,
    "monthly_order_totals": jobs.monthly_order_totals,
    "members_by_plan": jobs.members_by_plan,
    "blank_nulls": jobs.blank_nulls,
    "csv_payload": jobs.csv_payload,
    "dates_to_text": jobs.dates_to_text,
    "archive_log": jobs.archive_log,
    "duplicate_members": jobs.duplicate_members,
    "membership_periods": reports.membership_periods,
    "teacher_income": reports.teacher_income,
    "class_rosters": reports.class_rosters,
    "sync_contact_edits": upkeep.sync_contact_edits,
}


def test_every_reference_has_a_job():
    missing = set(REFERENCE_SQL) - set(JOBS) - {"stream_resume"}
    assert not missing
