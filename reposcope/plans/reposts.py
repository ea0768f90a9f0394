"""Copies of repository content found on other sites: credit audit and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.functions.keys import credit_text, names_owner, owner_key, url_host
from reposcope.functions.times import seconds_between
from reposcope.functions.unicode import nfkc_casefold
from reposcope.functions.urls import canonical_url
from reposcope.operators.aggregates import count_when
from reposcope.operators.changes import EVENT_PAYLOAD
from reposcope.plans.catalog import CLEAN_REPOSITORIES_CTE, build_clean_repositories
from reposcope.plans.change_log import build_commit_log, content_origin_repos
from reposcope.plans.inputs import changes
from reposcope.plans.snapshots import build_file_snapshot
from reposcope.plans.sql_fragments import CHANGES_CTE, COMMITS_CTE, EVENTS_CTE, SNAPSHOT_CTE
from reposcope.session import fresh_dir, storage_root
from reposcope.sources import read_table, write_table

STATUSES = ["credited", "uncredited", "unknown"]


# ---------------------------------------------------------------- credit audit

def credit_status(credit: Column, owner: Column) -> Column:
    """Whether a credit line names an owner key: 'credited' or 'uncredited', or 'unknown' without a key."""
    named = F.coalesce(names_owner(credit_text(credit), owner), F.lit(False))
    return F.when(owner.isNull(), "unknown").when(named, "credited").otherwise("uncredited")


def build_repost_credit_audit(sightings: DataFrame, clean_repos: DataFrame) -> DataFrame:
    """Credit status of every sighting matched to a catalogued repository.

    The sightings meet the catalog in one equi-join on repo_id; a repository
    holding a large share of the sightings is split by adaptive skew-join
    handling rather than landing in one task.
    """
    owners = clean_repos.select("repo_id", "owner_key")
    joined = sightings.filter(F.col("repo_id").isNotNull()).join(owners, "repo_id")
    status = credit_status(F.col("credit"), F.col("owner_key"))
    return joined.select("sighting_id", "repo_id", "seen_at",
                         url_host(F.col("url"), decoded=False).alias("host"), status.alias("status"))


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return build_repost_credit_audit(read_table(spark, root, "repost_sightings"),
                                     build_clean_repositories(read_table(spark, root, "repositories")))


def repost_credit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit table: whether each matched copy credits its source."""
    return write_table(_audit(spark, root), fresh_dir(spark, "repost_credit_audit"))


# DuckDB stands in NFC and lower() for NFKC and case folding, and RE2 has no
# look-arounds, so the token bounds are matched as characters.
AUDIT_CTE = CLEAN_REPOSITORIES_CTE + r""",
audit AS (
  SELECT s.sighting_id, s.repo_id, s.seen_at,
         regexp_replace(regexp_replace(lower(regexp_extract(s.url, '^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1)),
                                       '\.+$', ''), '^www\.', '') AS host,
         CASE WHEN c.owner_key IS NULL THEN 'unknown'
              WHEN regexp_matches(coalesce(trim(lower(nfc_normalize(s.credit))), ''),
                                  '(^|[^\p{L}\p{Nd}_-])' || regexp_escape(c.owner_key) || '($|[^\p{L}\p{Nd}_-])')
                THEN 'credited'
              ELSE 'uncredited' END AS status
  FROM repost_sightings s JOIN clean_repositories c ON s.repo_id = c.repo_id
)"""

REPOST_CREDIT_AUDIT_SQL = f"WITH {AUDIT_CTE} SELECT * FROM audit"


# ---------------------------------------------------------------- per repository

def build_uncredited_repost_report(audit: DataFrame) -> DataFrame:
    """Per repository: sightings by status, and where the uncredited copies are."""
    unc = F.col("status") == "uncredited"
    return audit.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        count_when(F.col("status") == "credited").alias("n_credited"),
        count_when(unc).alias("n_uncredited"),
        count_when(F.col("status") == "unknown").alias("n_unknown"),
        F.countDistinct(F.when(unc, F.col("host"))).alias("n_hosts"),
        F.min(F.when(unc, F.col("seen_at"))).alias("first_uncredited_at"),
        F.max(F.when(unc, F.col("seen_at"))).alias("last_uncredited_at"),
    )


def uncredited_repost_report(spark: SparkSession, root: str) -> DataFrame:
    """Reposts found, credited and uncredited, per repository."""
    return build_uncredited_repost_report(_audit(spark, root))


UNCREDITED_REPOST_REPORT_SQL = f"""WITH {AUDIT_CTE}
SELECT repo_id, count(*) AS n_sightings,
       count(*) FILTER (WHERE status = 'credited') AS n_credited,
       count(*) FILTER (WHERE status = 'uncredited') AS n_uncredited,
       count(*) FILTER (WHERE status = 'unknown') AS n_unknown,
       count(DISTINCT host) FILTER (WHERE status = 'uncredited') AS n_hosts,
       min(seen_at) FILTER (WHERE status = 'uncredited') AS first_uncredited_at,
       max(seen_at) FILTER (WHERE status = 'uncredited') AS last_uncredited_at
FROM audit GROUP BY repo_id"""


# ---------------------------------------------------------------- per site

def build_repost_host_summary(sightings: DataFrame, audit: DataFrame) -> DataFrame:
    """Per host over all sightings: copies found, matched and uncredited."""
    status = audit.select("sighting_id", "status")
    return (sightings.select("sighting_id", "repo_id", "seen_at", url_host(F.col("url")).alias("host"))
            .join(status, "sighting_id", "left")
            .groupBy("host").agg(
                F.count(F.lit(1)).alias("n_sightings"),
                F.count("repo_id").alias("n_matched"),
                count_when(F.col("status") == "uncredited").alias("n_uncredited"),
                F.countDistinct("repo_id").alias("n_repos"),
                F.min("seen_at").alias("first_seen_at"),
                F.max("seen_at").alias("last_seen_at")))


def repost_host_summary(spark: SparkSession, root: str) -> DataFrame:
    """Copies found and uncredited copies per site."""
    return build_repost_host_summary(read_table(spark, root, "repost_sightings"), _audit(spark, root))


REPOST_HOST_SUMMARY_SQL = f"""WITH {AUDIT_CTE}
SELECT regexp_replace(regexp_replace(regexp_replace(lower(url_decode(
         regexp_replace(regexp_extract(s.url, '^\\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1), '^[^@]*@', ''))),
         ':\\d*$', ''), '\\.+$', ''), '^www\\.', '') AS host,
       count(*) AS n_sightings, count(s.repo_id) AS n_matched,
       count(*) FILTER (WHERE a.status = 'uncredited') AS n_uncredited,
       count(DISTINCT s.repo_id) AS n_repos, min(s.seen_at) AS first_seen_at,
       max(s.seen_at) AS last_seen_at
FROM repost_sightings s LEFT JOIN audit a ON s.sighting_id = a.sighting_id
GROUP BY 1"""


# ---------------------------------------------------------------- canonical URLs

def build_canonical_repost_urls(sightings: DataFrame) -> DataFrame:
    """Canonical URL of every sighting and how many sightings share it."""
    canon = sightings.select("sighting_id", canonical_url(F.col("url")).alias("canonical_url"))
    pages = canon.groupBy("canonical_url").agg(F.count(F.lit(1)).alias("n_same_page"))
    return canon.join(pages, "canonical_url").select("sighting_id", "canonical_url", "n_same_page")


def canonical_repost_urls(spark: SparkSession, root: str) -> DataFrame:
    """One canonical URL per sighting, so copies on one page count once."""
    return build_canonical_repost_urls(read_table(spark, root, "repost_sightings"))


# ---------------------------------------------------------------- orphans

def build_orphan_references(versions: DataFrame, texts: DataFrame, sightings: DataFrame,
                            repos: DataFrame) -> DataFrame:
    """Ids and hashes named by one table but missing from the table that holds them.

    Each reference is counted per value first (combined map-side), so only
    distinct values take part in the anti-joins.
    """
    repo_ids = repos.select("repo_id").distinct()
    version_hashes = (versions.filter(F.col("content_sha256").isNotNull())
                      .select("content_sha256").distinct())

    def orphans(df: DataFrame, col: str, keys: DataFrame, source: str) -> DataFrame:
        counted = (df.filter(F.col(col).isNotNull()).groupBy(col)
                   .agg(F.count(F.lit(1)).alias("n_rows")))
        return (counted.join(keys, col, "left_anti")
                .select(F.lit(source).alias("source"), F.col(col).cast("string").alias("value"),
                        "n_rows"))

    return (orphans(versions, "repo_id", repo_ids, "version_repo")
            .unionByName(orphans(texts, "content_sha256", version_hashes, "text_hash"))
            .unionByName(orphans(sightings, "repo_id", repo_ids, "sighting_repo"))
            .unionByName(orphans(sightings, "content_sha256", version_hashes, "sighting_hash")))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References to repositories and contents that no table holds."""
    return build_orphan_references(read_table(spark, root, "file_versions"),
                                   read_table(spark, root, "file_texts"),
                                   read_table(spark, root, "repost_sightings"),
                                   read_table(spark, root, "repositories"))


ORPHAN_REFERENCES_SQL = """
SELECT 'version_repo' AS source, CAST(repo_id AS VARCHAR) AS value, count(*) AS n_rows
FROM file_versions WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repositories)
GROUP BY repo_id
UNION ALL
SELECT 'text_hash', content_sha256, count(*) FROM file_texts
WHERE content_sha256 NOT IN (SELECT content_sha256 FROM file_versions WHERE content_sha256 IS NOT NULL)
GROUP BY content_sha256
UNION ALL
SELECT 'sighting_repo', CAST(repo_id AS VARCHAR), count(*) FROM repost_sightings
WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repositories)
GROUP BY repo_id
UNION ALL
SELECT 'sighting_hash', content_sha256, count(*) FROM repost_sightings
WHERE content_sha256 IS NOT NULL
  AND content_sha256 NOT IN (SELECT content_sha256 FROM file_versions WHERE content_sha256 IS NOT NULL)
GROUP BY content_sha256"""


# ---------------------------------------------------------------- credit lines

# Forms a credit line takes: the repository's URL, "via owner/name",
# "@owner", "转自 owner" ("reposted from"), "credit: owner".
CREDIT_FORMS = [
    ("url", r"^(?:source:\s*)?https?://[^/\s]+/([^/\s?#]+)(?:/([^/\s?#]+))?"),
    ("via_repo", r"^via\s+([^/\s@]+)/([^/\s]+)"),
    ("mention", r"^(?:via\s+)?@([^/\s]+)()$"),
    ("reposted_from", r"^转自\s*@?([^/\s]+)(?:/([^/\s]+))?"),
    ("credit", r"^(?:credit|by|author|from)\s*[:：]\s*@?([^/\s]+)(?:/([^/\s]+))?"),
]


def build_parse_repost_credit(sightings: DataFrame, clean_repos: DataFrame) -> DataFrame:
    """Owner and repository named by each credit line, if any.

    The credit is normalised (NFKC, case-folded, trimmed) and matched against
    the known forms in order; the first form that matches names the owner
    and, for URL and "via owner/name" forms, the repository.  The named pair
    is looked up in the cleaned catalog: ``named_repo_id`` is set when exactly
    one repository of that owner carries that name (names are not unique),
    and ``agrees`` tells whether the credit names the repository the copy was
    matched to.
    """
    text = credit_text(F.col("credit"))
    parsed = sightings.select("sighting_id", "repo_id", "credit", text.alias("text"))
    form = F.lit(None).cast("string")
    owner = F.lit(None).cast("string")
    name = F.lit(None).cast("string")
    for label, pattern in reversed(CREDIT_FORMS):
        hit = F.col("text").rlike(pattern)
        form = F.when(hit, F.lit(label)).otherwise(form)
        owner = F.when(hit, F.regexp_extract("text", pattern, 1)).otherwise(owner)
        name = F.when(hit, F.nullif(F.regexp_extract("text", pattern, 2), F.lit(""))).otherwise(name)
    parsed = parsed.select("sighting_id", "repo_id", "credit",
                           F.when(F.col("text") == "", None).otherwise(form).alias("credit_form"),
                           owner.alias("named_owner"), name.alias("named_repo"))
    named = (clean_repos.filter(F.col("owner_key").isNotNull())
             .select(F.col("owner_key").alias("named_owner"), nfkc_casefold(F.col("name")).alias("named_repo"),
                     F.col("repo_id").alias("candidate_id")))
    catalog = named.groupBy("named_owner", "named_repo").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.min("candidate_id").alias("only_id"))
    # Whether the named (owner, repository) pair includes the matched repository.
    matched_pair = named.select("named_owner", "named_repo", F.col("candidate_id").alias("repo_id"),
                                F.lit(True).alias("pair_matches"))
    owned = clean_repos.filter(F.col("owner_key").isNotNull()).select(
        "repo_id", F.col("owner_key").alias("owned_by"))
    # Most sightings name nobody; they are added after the joins, where their
    # null keys would all meet in one task.
    has_owner = F.col("named_owner").isNotNull()
    looked_up = (parsed.filter(has_owner).join(catalog, ["named_owner", "named_repo"], "left")
                 .join(matched_pair, ["named_owner", "named_repo", "repo_id"], "left")
                 .join(owned, "repo_id", "left")
                 .unionByName(parsed.filter(~has_owner), allowMissingColumns=True))
    agrees = (F.when(F.col("named_owner").isNull() | F.col("repo_id").isNull(), F.lit(None))
              .when(F.col("named_repo").isNotNull(), F.coalesce(F.col("pair_matches"), F.lit(False)))
              .otherwise(F.col("owned_by") == F.col("named_owner")))
    return looked_up.select(
        "sighting_id", "repo_id", "credit", "credit_form", "named_owner", "named_repo",
        F.when(F.col("n_candidates") == 1, F.col("only_id")).alias("named_repo_id"),
        F.coalesce(F.col("n_candidates"), F.lit(0)).alias("n_candidates"),
        agrees.alias("agrees"))


def parse_repost_credit(spark: SparkSession, root: str) -> DataFrame:
    """Owner and repository named by each sighting's credit line."""
    return build_parse_repost_credit(read_table(spark, root, "repost_sightings"),
                                     build_clean_repositories(read_table(spark, root, "repositories")))


# ---------------------------------------------------------------- owners

def build_owner_portfolio(clean_repos: DataFrame, snapshot: DataFrame, commits: DataFrame,
                          audit: DataFrame) -> DataFrame:
    """Per owner key: repositories, live files and bytes, commits and reposts.

    Every fact table is reduced to one row per repository before it meets
    the catalog, so the joins are one-to-one on repo_id and the final
    grouping by owner sees one row per repository.
    """
    files = snapshot.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_live_files"),
                                            F.sum("size_bytes").alias("live_bytes"))
    n_commits = commits.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_commits"))
    reposts = audit.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        count_when(F.col("status") == "uncredited").alias("n_uncredited"))
    per_repo = (clean_repos.select("repo_id", "owner_key")
                .join(files, "repo_id", "left").join(n_commits, "repo_id", "left")
                .join(reposts, "repo_id", "left"))
    zero = F.lit(0).cast("bigint")
    return per_repo.groupBy("owner_key").agg(
        F.count(F.lit(1)).alias("n_repos"),
        F.coalesce(F.sum("n_live_files"), zero).cast("bigint").alias("n_live_files"),
        F.coalesce(F.sum("live_bytes"), zero).cast("bigint").alias("live_bytes"),
        F.coalesce(F.sum("n_commits"), zero).cast("bigint").alias("n_commits"),
        F.coalesce(F.sum("n_sightings"), zero).cast("bigint").alias("n_sightings"),
        F.coalesce(F.sum("n_uncredited"), zero).cast("bigint").alias("n_uncredited"))


def owner_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Repositories, files, bytes, commits and reposts per owner."""
    clean = build_clean_repositories(read_table(spark, root, "repositories"))
    storage_root(spark)
    ch = changes(spark, root, EVENT_PAYLOAD).checkpoint()  # read by the snapshot and the commits
    audit = build_repost_credit_audit(read_table(spark, root, "repost_sightings"), clean)
    return build_owner_portfolio(clean, build_file_snapshot(ch), build_commit_log(ch), audit)


OWNER_PORTFOLIO_SQL = f"""WITH {CHANGES_CTE}, {EVENTS_CTE}, {SNAPSHOT_CTE}, {COMMITS_CTE}, {AUDIT_CTE},
per_repo AS (
  SELECT c.repo_id, c.owner_key,
         (SELECT count(*) FROM snapshot s WHERE s.repo_id = c.repo_id) AS n_live_files,
         (SELECT coalesce(sum(size_bytes), 0) FROM snapshot s WHERE s.repo_id = c.repo_id) AS live_bytes,
         (SELECT count(*) FROM commits m WHERE m.repo_id = c.repo_id) AS n_commits,
         (SELECT count(*) FROM audit a WHERE a.repo_id = c.repo_id) AS n_sightings,
         (SELECT count(*) FROM audit a WHERE a.repo_id = c.repo_id AND a.status = 'uncredited')
           AS n_uncredited
  FROM clean_repositories c
)
SELECT owner_key, count(*) AS n_repos, CAST(sum(n_live_files) AS BIGINT) AS n_live_files,
       CAST(sum(live_bytes) AS BIGINT) AS live_bytes, CAST(sum(n_commits) AS BIGINT) AS n_commits,
       CAST(sum(n_sightings) AS BIGINT) AS n_sightings, CAST(sum(n_uncredited) AS BIGINT) AS n_uncredited
FROM per_repo GROUP BY owner_key"""


UNCREDITED_ALERTS_SQL = f"""WITH {AUDIT_CTE}
SELECT repo_id, date_trunc('hour', seen_at) AS window_start, count(*) AS n_uncredited,
       count(DISTINCT host) AS n_hosts
FROM audit WHERE status = 'uncredited' GROUP BY ALL"""


# ---------------------------------------------------------------- repost delay

def changes_of_sighted(ch: DataFrame, sightings: DataFrame) -> DataFrame:
    """The changes whose content was sighted somewhere.

    A semi-join on the sighted hashes, so per-content work downstream is
    spent only on contents a sighting needs; Spark broadcasts the hashes
    when their measured size allows and joins by shuffle otherwise.
    """
    sighted = sightings.filter(F.col("content_sha256").isNotNull()).select("content_sha256").distinct()
    return ch.join(sighted, "content_sha256", "left_semi")


def build_repost_delay(sightings: DataFrame, ch: DataFrame) -> DataFrame:
    """Days from a content's first commit to each sighting of a copy of it.

    The changes are cut to sighted contents, then reduced to one row per
    content (earliest commit time, combined map-side) before they meet the
    sightings.  Sightings whose content was never committed with a valid
    clock are absent; a negative delay means the copy was seen before the
    recorded commit.
    """
    first = (changes_of_sighted(ch, sightings).filter(F.col("content_sha256").isNotNull() & F.col("change").isin("A", "M", "R")
                       & F.col("committed_at").isNotNull())
             .groupBy("content_sha256").agg(F.min("committed_at").alias("first_committed_at")))
    seconds = seconds_between("first_committed_at", "seen_at")
    return (sightings.filter(F.col("content_sha256").isNotNull())
            .select("sighting_id", "repo_id", "content_sha256", "seen_at")
            .join(first, "content_sha256")
            .select("sighting_id", "repo_id", "content_sha256", "first_committed_at", "seen_at",
                    F.floor(seconds / F.lit(86400)).cast("bigint").alias("delay_days")))


def repost_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long after its first commit each copied content was found elsewhere."""
    return build_repost_delay(read_table(spark, root, "repost_sightings"),
                              changes(spark, root, ["content_sha256", "committed_at"]))


REPOST_DELAY_SQL = f"""WITH {CHANGES_CTE},
first AS (SELECT content_sha256, min(committed_at) AS first_committed_at FROM changes
          WHERE content_sha256 IS NOT NULL AND change IN ('A', 'M', 'R') AND committed_at IS NOT NULL
          GROUP BY content_sha256)
SELECT s.sighting_id, s.repo_id, s.content_sha256, f.first_committed_at, s.seen_at,
       CAST(floor(date_diff('second', f.first_committed_at, s.seen_at) / 86400) AS BIGINT) AS delay_days
FROM repost_sightings s JOIN first f ON s.content_sha256 = f.content_sha256"""


# DuckDB: url_encode keeps only unreserved characters, so each path segment
# is encoded on its own; the two agree wherever segments hold no
# sub-delimiters, as in the sample tables.
CANONICAL_REPOST_URLS_SQL = r"""WITH p AS (
  SELECT sighting_id,
         regexp_replace(regexp_replace(regexp_replace(lower(url_decode(
           regexp_replace(regexp_extract(url, '^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1), '^[^@]*@', ''))),
           ':\d*$', ''), '\.+$', ''), '^www\.', '') AS host,
         nfc_normalize(url_decode(regexp_extract(url, '^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)', 1))) AS path,
         regexp_extract(url, '^[^?#]*\?([^#]*)', 1) AS query
  FROM repost_sightings
),
c AS (
  SELECT sighting_id, host,
         CASE WHEN path = '' OR path = '/' THEN '/' ELSE regexp_replace(path, '/+$', '') END AS path,
         list_sort(list_filter(string_split(query, '&'),
                               lambda q: q <> '' AND NOT starts_with(split_part(q, '=', 1), 'utm_')
                                         AND split_part(q, '=', 1) NOT IN ('ref', 'fbclid'))) AS params
  FROM p
),
u AS (
  SELECT sighting_id,
         'https://' || host
           || CASE WHEN path = '' THEN '/' ELSE
                array_to_string(list_transform(string_split(path, '/'), lambda s: url_encode(s)), '/') END
           || CASE WHEN len(params) = 0 THEN '' ELSE '?' || array_to_string(params, '&') END AS canonical_url
  FROM c
)
SELECT sighting_id, canonical_url, count(*) OVER (PARTITION BY canonical_url) AS n_same_page FROM u"""


def build_origin_credit_audit(sightings: DataFrame, clean_repos: DataFrame, origins: DataFrame) -> DataFrame:
    """Whether each copy credits the repository its content first appeared in.

    A sighting's content may have been copied between repositories before it
    was reposted, so the repository it was matched to need not be where the
    content started.  Every sighting with a content that some change set
    with a valid clock gets the origin repository (``content_origin_repos``)
    and a status under the same token rule as the credit audit, applied to
    the origin's owner: 'unknown' when the origin has no owner key in the
    catalog.  The sightings meet the one-row-per-content origins in an
    equi-join, so a much-copied content is split by adaptive skew-join
    handling.
    """
    owners = clean_repos.select(F.col("repo_id").alias("origin_repo_id"),
                                F.col("owner_key").alias("origin_owner_key"))
    joined = (sightings.filter(F.col("content_sha256").isNotNull())
              .select("sighting_id", "repo_id", "content_sha256", "credit")
              .join(origins, "content_sha256")
              .join(owners, "origin_repo_id", "left"))
    status = credit_status(F.col("credit"), F.col("origin_owner_key"))
    return joined.select(
        "sighting_id", F.col("repo_id").alias("matched_repo_id"), "origin_repo_id",
        F.coalesce(F.col("repo_id") == F.col("origin_repo_id"), F.lit(False)).alias("origin_is_match"),
        status.alias("origin_status"))


def origin_credit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit table: whether each copy credits the repository where its content started.

    Only contents that were sighted need an origin, so the change log is
    cut to them (``changes_of_sighted``) before the per-content minimum.
    """
    sightings = read_table(spark, root, "repost_sightings")
    ch = changes_of_sighted(changes(spark, root, ["content_sha256", "committed_at"]), sightings)
    audit = build_origin_credit_audit(
        sightings, build_clean_repositories(read_table(spark, root, "repositories")), content_origin_repos(ch))
    return write_table(audit, fresh_dir(spark, "origin_credit_audit"))


ORIGIN_CREDIT_AUDIT_SQL = "WITH " + CHANGES_CTE + ", " + CLEAN_REPOSITORIES_CTE + r""",
origin AS (
  SELECT content_sha256, repo_id AS origin_repo_id FROM changes
  WHERE content_sha256 IS NOT NULL AND change IN ('A', 'M', 'R') AND committed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY content_sha256
                             ORDER BY committed_at, first_observed_at, version_id) = 1)
SELECT s.sighting_id, s.repo_id AS matched_repo_id, o.origin_repo_id,
       coalesce(s.repo_id = o.origin_repo_id, false) AS origin_is_match,
       CASE WHEN c.owner_key IS NULL THEN 'unknown'
            WHEN regexp_matches(coalesce(trim(lower(nfc_normalize(s.credit))), ''),
                                '(^|[^\p{L}\p{Nd}_-])' || regexp_escape(c.owner_key) || '($|[^\p{L}\p{Nd}_-])')
              THEN 'credited'
            ELSE 'uncredited' END AS origin_status
FROM repost_sightings s JOIN origin o ON s.content_sha256 = o.content_sha256
LEFT JOIN clean_repositories c ON c.repo_id = o.origin_repo_id"""
