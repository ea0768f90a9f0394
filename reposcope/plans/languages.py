"""Language of repository notices and of the pages holding copies.

Detection combines two kinds of evidence, both computed with built-in
column functions:

* writing system, when one holds at least half of the letters: Han
  ideographs mean Chinese, kana with Han Japanese, Hangul Korean,
  Cyrillic Russian;
* for Latin-script text, counts of common function words per language,
  taken from small fixed word lists joined as a broadcast table (its size
  is fixed by the lists, not by the data).

The language with the most evidence wins; ties and texts without evidence
stay undetected (null).  Pages also carry the language the crawler
reported, so the output shows where the two agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reposcope.functions.keys import notice_text
from reposcope.plans.catalog import build_clean_repositories
from reposcope.plans.reposts import build_repost_credit_audit
from reposcope.functions.unicode import nfkc_casefold
from reposcope.sources import read_table

# Common function words of the Latin-script languages detected, by language.
FUNCTION_WORDS = {
    "en": "the and of to in is are be with for on this that it not no without my your all "
          "please when or from by as at content original work own permission source credit",
    "de": "der die das und ist sind nicht mit ohne bitte von zu den dem ein eine alle inhalte "
          "eigene arbeit quelle angeben",
    "fr": "le la les et est sont pas avec sans merci de du des un une pour par contenu original "
          "citer source",
    "es": "el la los las y es son no con sin por favor de del un una para contenido fuente",
}

SCRIPTS = [
    ("ja", r"[\p{IsHiragana}\p{IsKatakana}]"),
    ("ko", r"\p{IsHangul}"),
    ("ru", r"\p{IsCyrillic}"),
    ("zh", r"\p{IsHan}"),
]


def function_words(spark: SparkSession) -> DataFrame:
    rows = [(word, lang) for lang, words in FUNCTION_WORDS.items() for word in words.split()]
    return spark.createDataFrame(rows, "word string, lang string").dropDuplicates(["word", "lang"])


# Share of a text's letters a writing system must hold to decide its language.
SCRIPT_SHARE = 0.5


def script_language(text: Column) -> Column:
    """Language implied by the writing system holding most letters, or null.

    Japanese is tested before Chinese on the letters of either script
    (kana mixed with Han), so Japanese text with many ideographs still
    counts as Japanese.
    """
    letters = F.greatest(F.regexp_count(text, F.lit(r"\p{L}")), F.lit(1))
    out = F.lit(None).cast("string")
    for lang, pattern in reversed(SCRIPTS):
        hits = F.regexp_count(text, F.lit(pattern))
        if lang == "ja":
            share = F.when(hits > 0, (hits + F.regexp_count(text, F.lit(r"\p{IsHan}"))) / letters)
        else:
            share = hits / letters
        out = F.when(F.coalesce(share, F.lit(0)) >= SCRIPT_SHARE, F.lit(lang)).otherwise(out)
    return out


def detect(items: DataFrame, words: DataFrame) -> DataFrame:
    """(source, item_id, text) -> adds detected_lang, evidence and n_words."""
    folded = items.withColumn("folded", nfkc_casefold(F.col("text")))
    tokens = folded.select("source", "item_id",
                           F.explode(F.regexp_extract_all("folded", F.lit(r"\p{L}+"), 0)).alias("word"))
    votes = (tokens.join(F.broadcast(words), "word")
             .groupBy("source", "item_id", "lang").agg(F.count(F.lit(1)).alias("votes")))
    w = Window.partitionBy("source", "item_id").orderBy(F.desc("votes"), F.asc("lang"))
    ranked = votes.withColumn("r", F.row_number().over(w)).withColumn(
        "runner_up", F.lead("votes").over(w))
    best = (ranked.filter(F.col("r") == 1)
            .select("source", "item_id", F.col("lang").alias("word_lang"), "votes",
                    F.coalesce("runner_up", F.lit(0)).alias("runner_up")))
    counted = folded.select("source", "item_id", "text", "given_lang",
                            script_language(F.col("folded")).alias("script_lang"),
                            F.size(F.regexp_extract_all("folded", F.lit(r"\p{L}+"), 0)).alias("n_words"))
    joined = counted.join(best, ["source", "item_id"], "left")
    word_lang = F.when(F.col("votes") > F.col("runner_up"), F.col("word_lang"))
    return joined.select(
        "source", "item_id", "given_lang",
        F.coalesce("script_lang", word_lang).alias("detected_lang"),
        F.when(F.col("script_lang").isNotNull(), F.lit("script"))
        .when(word_lang.isNotNull(), F.lit("function_words")).alias("evidence"),
        F.coalesce("votes", F.lit(0)).cast("bigint").alias("n_function_words"),
        F.col("n_words").cast("bigint").alias("n_words"))


def build_notice_language_detection(repos: DataFrame, sightings: DataFrame) -> DataFrame:
    """One row per repository notice and per sighting page, with its detected language.

    ``language`` is the detected one or, where none is found, the one given with the page.
    """
    spark = repos.sparkSession
    notices = (repos.select(F.lit("notice").alias("source"), F.col("repo_id").alias("item_id"),
                            notice_text(F.col("notice")).alias("text"),
                            F.lit(None).cast("string").alias("given_lang"))
               .filter(F.col("text").isNotNull()))
    pages = sightings.select(F.lit("page").alias("source"), F.col("sighting_id").alias("item_id"),
                             F.col("excerpt").alias("text"),
                             F.lower(F.trim("lang")).alias("given_lang"))
    found = detect(notices.unionByName(pages), function_words(spark)).withColumn(
        "language", F.coalesce("detected_lang", "given_lang"))
    return found.withColumn(
        "agrees", F.when(F.col("given_lang").isNotNull() & F.col("detected_lang").isNotNull(),
                         F.col("given_lang") == F.col("detected_lang")))


def notice_language_detection(spark: SparkSession, root: str) -> DataFrame:
    """Detected language of every notice and repost page."""
    return build_notice_language_detection(read_table(spark, root, "repositories"),
                                           read_table(spark, root, "repost_sightings"))


def build_credit_requests_by_language(detected: DataFrame, audit: DataFrame) -> DataFrame:
    """Per notice language: repositories asking for credit and how their copies are credited.

    Both inputs are reduced to one row per repository before they meet, so
    the final grouping sees one row per repository.
    """
    notices = (detected.filter(F.col("source") == "notice")
               .select(F.col("item_id").alias("repo_id"),
                       F.coalesce("detected_lang", F.lit("und")).alias("notice_lang")))
    per_repo = audit.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.count(F.when(F.col("status") == "uncredited", F.lit(1))).alias("n_uncredited"),
        F.count(F.when(F.col("status") == "credited", F.lit(1))).alias("n_credited"))
    zero = F.lit(0).cast("bigint")
    return (notices.join(per_repo, "repo_id", "left")
            .groupBy("notice_lang")
            .agg(F.count(F.lit(1)).alias("n_repos"),
                 F.coalesce(F.sum("n_sightings"), zero).cast("bigint").alias("n_sightings"),
                 F.coalesce(F.sum("n_credited"), zero).cast("bigint").alias("n_credited"),
                 F.coalesce(F.sum("n_uncredited"), zero).cast("bigint").alias("n_uncredited"))
            .withColumn("uncredited_share",
                        F.when(F.col("n_sightings") > 0, F.col("n_uncredited") / F.col("n_sightings"))))


def credit_requests_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Credit requests grouped by the language of the notice, with how copies honour them."""
    repos = read_table(spark, root, "repositories")
    sightings = read_table(spark, root, "repost_sightings")
    detected = build_notice_language_detection(repos, sightings)
    audit = build_repost_credit_audit(sightings, build_clean_repositories(repos))
    return build_credit_requests_by_language(detected, audit)
