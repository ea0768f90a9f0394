"""Claims: pages that copy original content without the credit its notice asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.functions.urls import canonical_url
from reposcope.plans.catalog import CLEAN_REPOSITORIES_CTE, build_clean_repositories
from reposcope.plans.change_log import setting_changes
from reposcope.plans.inputs import changes
from reposcope.plans.reposts import CANONICAL_REPOST_URLS_SQL, changes_of_sighted, credit_status
from reposcope.plans.sql_fragments import CHANGES_CTE
from reposcope.sources import read_table


def earliest_commits(ch: DataFrame) -> DataFrame:
    """(content_sha256, repo_id, committed_at) of the earliest dated commit of each content; ties go to the lowest repo_id."""
    dated = setting_changes(ch).filter(F.col("committed_at").isNotNull())
    return (dated.groupBy("content_sha256").agg(F.min(F.struct("committed_at", "repo_id")).alias("first"))
            .select("content_sha256", "first.repo_id", "first.committed_at"))


def build_credit_claims(sightings: DataFrame, clean_repos: DataFrame, ch: DataFrame) -> DataFrame:
    """One row per repository and page with copies that its owner can claim.

    A copy counts if its content was committed before it was seen, the
    repository of that first commit asks for credit, and the credit line does not
    name its owner.  Which repository the sighting was matched to plays no part.
    """
    asking = clean_repos.filter("has_notice").select("repo_id", "owner_key", "notice_text")
    found = (sightings.select("content_sha256", "seen_at", "credit", "url")
             .join(earliest_commits(ch), "content_sha256").filter("committed_at < seen_at")
             .join(asking, "repo_id")
             .filter(credit_status(F.col("credit"), F.col("owner_key")) == "uncredited"))
    return (found.groupBy("repo_id", canonical_url(F.col("url")).alias("canonical_url"), "owner_key", "notice_text")
            .agg(F.countDistinct("content_sha256").alias("n_contents"), F.min("committed_at").alias("committed_at"),
                 F.min("seen_at").alias("first_seen_at"), F.max("seen_at").alias("last_seen_at"))
            .select("repo_id", "canonical_url", "owner_key", "notice_text", "n_contents", "committed_at",
                    "first_seen_at", "last_seen_at"))


def credit_claims(spark: SparkSession, root: str) -> DataFrame:
    """Pages with uncredited copies per original repository, with proof of the earlier commit."""
    sightings = read_table(spark, root, "repost_sightings")
    ch = changes_of_sighted(changes(spark, root, ["content_sha256", "committed_at"]), sightings)
    return build_credit_claims(sightings, build_clean_repositories(read_table(spark, root, "repositories")), ch)


CREDIT_CLAIMS_SQL = "WITH " + CHANGES_CTE + ", " + CLEAN_REPOSITORIES_CTE + r""",
origin AS (
  SELECT content_sha256, repo_id, committed_at FROM changes
  WHERE content_sha256 IS NOT NULL AND change IN ('A', 'M', 'R') AND committed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY content_sha256 ORDER BY committed_at, repo_id) = 1)
SELECT o.repo_id, u.canonical_url, c.owner_key, c.notice_text, count(DISTINCT s.content_sha256) AS n_contents,
       min(o.committed_at) AS committed_at, min(s.seen_at) AS first_seen_at, max(s.seen_at) AS last_seen_at
FROM repost_sightings s
JOIN origin o ON s.content_sha256 = o.content_sha256 AND o.committed_at < s.seen_at
JOIN clean_repositories c ON c.repo_id = o.repo_id AND c.notice_text IS NOT NULL AND c.owner_key IS NOT NULL
JOIN (""" + CANONICAL_REPOST_URLS_SQL + r""") u ON u.sighting_id = s.sighting_id
WHERE NOT regexp_matches(coalesce(trim(lower(nfc_normalize(s.credit))), ''),
                         '(^|[^\p{L}\p{Nd}_-])' || regexp_escape(c.owner_key) || '($|[^\p{L}\p{Nd}_-])')
GROUP BY ALL"""
