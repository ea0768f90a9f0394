"""Open-ended queries on built rows: bots, languages and excerpt attribution."""

import math
import random
from reposcope.plans.authors import build_bot_commit_detection
from reposcope.plans.change_log import build_commit_log
from reposcope.plans.catalog import build_clean_repositories
from reposcope.plans.languages import build_credit_requests_by_language, build_notice_language_detection
from reposcope.plans.reposts import build_repost_credit_audit
from reposcope.operators.changes import change_log
from reposcope.sources.tables import REPOSITORIES, REPOST_SIGHTINGS
from tests.rows import T0, at, version, versions_df


def test_bots_behave_like_the_named_bot(spark):
    # Made-up history: a named bot and an unnamed scheduler commit the same
    # templated message round the clock across many repositories; people
    # commit varied messages in working hours to one or two repositories.
    rng = random.Random(3)
    rows, vid = [], 0
    for who in ["deploy-bot", "nightly"]:
        for i in range(120):
            vid += 1
            rows.append(version(vid, 100 + i % 60, f"{who}{i}", "deps.lock", "M", i * 7.3, i * 7.3 + 1,
                                content=f"{who}{i}", size=10, author=who,
                                message=f"chore: bump deps to {i}.{i % 7}"))
    for p in range(30):
        for i in range(rng.randint(5, 40)):
            vid += 1
            day = rng.randint(0, 300)
            rows.append(version(vid, p % 3, f"p{p}-{i}", f"notes/{i}.md", "A", day * 24 + rng.uniform(9, 17),
                                day * 24 + 18, content=f"p{p}{i}", size=5, author=f"person{p}",
                                message=" ".join(rng.choice(["fix", "notes", "draft", "add", "more",
                                                             "edit", "typo", "ideas"]) for _ in range(4))))
    commits = build_commit_log(change_log(versions_df(spark, rows)))
    got = {r.author_key: r for r in build_bot_commit_detection(commits).collect()}
    assert got["deploy-bot"].name_hint and got["deploy-bot"].is_bot
    assert got["nightly"].bot_probability > max(got[f"person{p}"].bot_probability for p in range(30))
    assert sum(got[f"person{p}"].is_bot for p in range(30)) == 0


def test_notice_and_page_languages(spark):
    # Made-up notices in four languages, one of them full-width and doubled.
    repos = spark.createDataFrame([
        (1, "a", "r", T0, None, "Please credit the source when you quote this work."),
        (2, "b", "r", T0, None, "Bitte Quelle angeben, alle Inhalte sind eigene Arbeit."),
        (3, "c", "r", T0, None, "Merci de citer la source du contenu original."),
        (4, "d", "r", T0, None, "原创内容，转载请注明出处。原创内容，转载请注明出处。"),
        (5, "e", "r", T0, None, None),
    ], REPOSITORIES)
    pages = spark.createDataFrame([
        (10, T0, "https://x.example/a", None, None, "これは日本語の文章です。転載", None, "ja"),
        (11, T0, "https://x.example/b", None, None, "qwrt zxcv", None, "en"),
    ], REPOST_SIGHTINGS)
    got = {(r.source, r.item_id): r.detected_lang
           for r in build_notice_language_detection(repos, pages).collect()}
    assert got == {("notice", 1): "en", ("notice", 2): "de", ("notice", 3): "fr",
                   ("notice", 4): "zh", ("page", 10): "ja", ("page", 11): None}


def test_credit_requests_grouped_by_notice_language(spark):
    # Made-up catalog and sightings.
    repos = spark.createDataFrame([
        (1, "ann", "r", T0, None, "Please credit the source when you quote this work."),
        (2, "bob", "r", T0, None, "Bitte Quelle angeben, alle Inhalte sind eigene Arbeit."),
        (3, "cy", "r", T0, None, "Please credit me, this is my own work."),
    ], REPOSITORIES)
    sightings = spark.createDataFrame([
        (10, T0, "https://x.example/a", 1, None, "e", "via ann/r", None),
        (11, T0, "https://x.example/b", 1, None, "e", None, None),
        (12, T0, "https://x.example/c", 2, None, "e", None, None),
    ], REPOST_SIGHTINGS)
    detected = build_notice_language_detection(repos, sightings)
    audit = build_repost_credit_audit(sightings, build_clean_repositories(repos))
    got = {r.notice_lang: tuple(r)[1:] for r in build_credit_requests_by_language(detected, audit).collect()}
    assert got == {"en": (2, 2, 1, 1, 0.5), "de": (1, 1, 0, 1, 1.0)}


def test_only_the_automated_author_is_flagged_on_the_tables(spark, sf001):
    from reposcope.plans.authors import bot_commit_detection

    flagged = [r.author_key for r in bot_commit_detection(spark, sf001).filter("is_bot").collect()]
    assert flagged == ["sync-bot"]
