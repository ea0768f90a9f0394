"""Repository catalog: cleaned owners, licenses and notices, and their overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.functions.keys import license_id, notice_text, owner_key
from reposcope.operators.aggregates import with_scalar
from reposcope.session import fresh_dir
from reposcope.sources import read_table, write_table

CLEAN_REPOSITORY_COLUMNS = ["repo_id", "owner_key", "name", "created_at", "license_id",
                            "notice_text", "has_notice"]


def build_clean_repositories(repos: DataFrame) -> DataFrame:
    """One cleaned row per catalog row: owner key, license id and notice text.

    A narrow projection only: no shuffle, so it scales with the scan.
    """
    return (repos.select("repo_id", owner_key(F.col("owner")).alias("owner_key"), "name",
                         "created_at", license_id(F.col("license")).alias("license_id"),
                         notice_text(F.col("notice")).alias("notice_text"))
            .withColumn("has_notice", F.col("notice_text").isNotNull())
            .select(*CLEAN_REPOSITORY_COLUMNS))


def clean_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned repository catalog, written as a table."""
    cleaned = build_clean_repositories(read_table(spark, root, "repositories"))
    return write_table(cleaned, fresh_dir(spark, "clean_repositories"))


def build_license_notice_overview(clean: DataFrame) -> DataFrame:
    """Repositories and owners per (license id, notice present), with their share."""
    groups = clean.groupBy("license_id", "has_notice").agg(
        F.count(F.lit(1)).alias("n_repos"), F.countDistinct("owner_key").alias("n_owners"))
    total = clean.agg(F.count(F.lit(1)).alias("_all_repos"))
    return with_scalar(groups, total).select(
        "license_id", "has_notice", "n_repos", "n_owners",
        (F.col("n_repos") / F.col("_all_repos")).alias("share"))


def license_notice_overview(spark: SparkSession, root: str) -> DataFrame:
    """How repositories declare their terms."""
    return build_license_notice_overview(
        build_clean_repositories(read_table(spark, root, "repositories")))


# DuckDB has no NFKC or full case folding; NFC, lower() and the mapping of
# the full-width comma and ideographic space stand in, which agree on the
# catalog's values (ASCII handles and notices in four languages).
CLEAN_REPOSITORIES_CTE = r"""
clean_repos AS (
  SELECT repo_id,
         lower(nfc_normalize(regexp_replace(owner, '^\s+|\s+$', '', 'g'))) AS owner_key,
         name, created_at,
         CASE WHEN upper(trim(license)) IN ('', 'NONE') THEN NULL ELSE upper(trim(license)) END
           AS license_id,
         nullif(regexp_replace(regexp_replace(replace(replace(nfc_normalize(notice), '，', ','),
                                                       '　', ' '), '\s+', ' ', 'g'),
                               '^ | $', '', 'g'), '') AS n0
  FROM repositories
),
clean_repositories AS (
  SELECT repo_id, owner_key, name, created_at, license_id,
         CASE WHEN n0 IS NOT NULL AND length(n0) % 2 = 1
                   AND left(n0, length(n0) // 2) = right(n0, length(n0) // 2)
                   AND substr(n0, length(n0) // 2 + 1, 1) = ' '
              THEN left(n0, length(n0) // 2) ELSE n0 END AS notice_text
  FROM clean_repos
)"""

CLEAN_REPOSITORIES_SQL = f"""WITH {CLEAN_REPOSITORIES_CTE}
SELECT repo_id, owner_key, name, created_at, license_id, notice_text,
       notice_text IS NOT NULL AS has_notice
FROM clean_repositories"""

LICENSE_NOTICE_OVERVIEW_SQL = f"""WITH {CLEAN_REPOSITORIES_CTE}
SELECT license_id, notice_text IS NOT NULL AS has_notice, count(*) AS n_repos,
       count(DISTINCT owner_key) AS n_owners,
       count(*) / (SELECT count(*) FROM repositories) AS share
FROM clean_repositories GROUP BY ALL"""
