"""Named jobs: every query of the library by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reposcope.plans import (
    attribution, authors, catalog, change_log, claims, excerpts, graph, growth, influence, languages, lines, messages,
    passages, periods, reposts, search, similarity, snapshots, texts, upsert,
)
from reposcope.streaming import alerts, commits, snapshot

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    fn.__name__: fn for fn in [
        change_log.ingest_file_versions, change_log.file_version_quarantine, change_log.commit_log,
        change_log.author_activity, change_log.repo_daily_activity, change_log.late_change_records,
        change_log.top_active_repositories, change_log.mirror_delivery_stats,
        change_log.commit_sessions, change_log.shared_contents, change_log.content_origin,
        change_log.approx_distinct_paths,
        change_log.approx_report_lag_quantiles,
        snapshots.file_snapshot_current, snapshots.file_history_intervals,
        snapshots.inconsistent_change_histories, snapshots.rename_lineage, snapshots.rename_aware_history,
        snapshots.repo_size_summary,
        upsert.upsert_file_snapshot, snapshot.stream_file_snapshot, commits.stream_commit_log,
        alerts.stream_uncredited_repost_alerts,
        texts.ingest_file_texts, texts.refetch_queue, texts.text_canonical_hashes,
        texts.text_line_statistics, similarity.near_duplicate_texts,
        similarity.match_excerpts_to_texts, attribution.fuzzy_excerpt_attribution,
        catalog.clean_repositories, catalog.license_notice_overview,
        languages.notice_language_detection, languages.credit_requests_by_language,
        reposts.repost_credit_audit, reposts.origin_credit_audit,
        reposts.uncredited_repost_report, reposts.repost_host_summary,
        reposts.canonical_repost_urls, reposts.parse_repost_credit, reposts.orphan_references,
        reposts.owner_portfolio, reposts.repost_delay, claims.credit_claims,
        lines.text_line_changes, lines.line_authorship, search.live_text_search_index,
        growth.live_bytes_over_time, influence.copy_influence, passages.discover_reposts,
        excerpts.excerpt_edits, periods.activity_change_points,
        messages.commit_message_terms, graph.content_copy_graph, authors.bot_commit_detection,
    ]
}
