"""Near-copies among verified texts, and the texts that contain repost excerpts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.functions.shingles import text_shingles
from reposcope.functions.unicode import collapse_space, nfkc
from reposcope.plans.texts import VERIFIED_CTE, build_verified_texts, canonical_text
from reposcope.session import storage_root
from reposcope.sources import read_table

# ---------------------------------------------------------------- near duplicates

SIMILARITY_THRESHOLD = 0.8


def shingle_sets(verified: DataFrame) -> DataFrame:
    """(canonical_sha256, shingles) per distinct canonical text with five words or more."""
    canon = canonical_text(F.col("text_body"))
    per_text = verified.select(F.sha2(canon, 256).alias("canonical_sha256"), canon.alias("canon"))
    one = per_text.groupBy("canonical_sha256").agg(F.min("canon").alias("canon"))
    return (one.select("canonical_sha256", text_shingles(F.col("canon")).alias("shingles"))
            .filter(F.size("shingles") > 0))


def rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """(text_id, n, rest, shingle): the shingles by which a text's near copies are found.

    Two texts at the threshold share at least that part of the larger one's
    shingles.  With shingles ordered rarest first, each must then share one of
    its first n - ceil(threshold * n) + 1 with the other.  Shingles travel as
    hashes; those of one text only come first and find nothing, so they are only
    counted.  ``rest`` counts the text's shingles from this one on.
    """
    hashed = sets.select("text_id", F.size("shingles").alias("n"), F.explode(
        F.transform("shingles", lambda s: F.xxhash64(s))).alias("shingle"))
    held = hashed.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") > 1)
    # Spark takes exploded rows to be as small as the texts' compressed files and would send them all to the driver.
    ordered = (hashed.hint("merge").join(held, "shingle").groupBy("text_id", "n")
               .agg(F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("ordered")))
    length = F.size("ordered") - F.ceil(threshold * F.col("n") - 1e-9).cast("int") + 1
    return (ordered.select("text_id", "n", F.size("ordered").alias("shared"),
                           F.posexplode(F.slice("ordered", 1, F.greatest(length, F.lit(0)))).alias("at", "s"))
            .select("text_id", "n", (F.col("shared") - F.col("at")).alias("rest"), F.col("s.shingle").alias("shingle")))


def build_near_duplicate_texts(verified: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Pairs of distinct canonical texts whose exact shingle Jaccard is at least ``threshold``.

    Candidates share a rare shingle (see ``rare_shingles``) from which on both
    have enough shingles left to reach the threshold; the first shingle that a
    similar pair shares always passes, so no pair is lost.  Each candidate is
    then scored exactly on its two shingle sets.
    """
    storage_root(verified.sparkSession)
    sets = shingle_sets(verified).withColumn("text_id", F.monotonically_increasing_id()).checkpoint()
    rare = rare_shingles(sets, threshold).checkpoint()
    left = rare.select(F.col("text_id").alias("a"), F.col("n").alias("na"), F.col("rest").alias("ra"), "shingle")
    right = rare.select(F.col("text_id").alias("b"), F.col("n").alias("nb"), F.col("rest").alias("rb"),
                        F.col("shingle").alias("other"))
    reach = (1 + threshold) * F.least("ra", "rb") >= threshold * (F.col("na") + F.col("nb")) - 1e-6
    candidates = (left.hint("merge").join(right, (F.col("shingle") == F.col("other")) & (F.col("a") < F.col("b")) & reach)
                  .select("a", "b").distinct())
    a = sets.select(F.col("text_id").alias("a"), F.col("canonical_sha256").alias("ha"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("text_id").alias("b"), F.col("canonical_sha256").alias("hb"), F.col("shingles").alias("sb"))
    scored = candidates.join(a.hint("merge"), "a").join(b.hint("merge"), "b").select(
        F.least("ha", "hb").alias("content_a"), F.greatest("ha", "hb").alias("content_b"),
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"))
    return scored.filter(F.col("similarity") >= threshold)


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy pairs among the verified texts."""
    return build_near_duplicate_texts(build_verified_texts(read_table(spark, root, "file_texts")))


# ---------------------------------------------------------------- excerpt search

MIN_CORE_CHARS = 20
EDGE, PART, LONG = 3, 7, 14  # characters by which a word that may be cut is known
RUN_WORDS = 4


def normalized(col: Column) -> Column:
    """NFKC (no-break spaces and full-width commas become plain), white space collapsed, case kept."""
    return collapse_space(nfkc(col))


def excerpt_core(col: Column) -> Column:
    """Normalised excerpt without its partial first and last word."""
    return F.regexp_extract(normalized(col), r"^[^ ]* (.*) [^ ]*$", 1)


def lowest(hashes: str, width: int) -> Column:
    """The lowest of every ``width`` neighbouring values of an array column, each value once (none for fewer values).

    Wherever a stretch of at least that many values stands in a longer array, all its lowest values are found there too.
    """
    return F.expr(f"if(size({hashes}) < {width}, cast(array() as array<bigint>), array_distinct(transform("
                  f"sequence(1, size({hashes}) - {width - 1}), i -> array_min(slice({hashes}, i, {width})))))")


def exploded(arrays: DataFrame, key: str, name: str) -> DataFrame:
    """The values of ``found``, one a row; a plain explode would make Spark compute each array once more to skip empty ones."""
    return arrays.select(key, F.explode_outer("found").alias(name)).filter(F.col(name).isNotNull())


def anchors(texts: DataFrame, key: str, text: str, best: bool = False) -> DataFrame:
    """(key, anchor): hashes that every text shares with an excerpt core it contains.

    A core may begin and end within a word of the text, so its first and last
    word count only by the characters next to their neighbours.  In order of
    how few texts share them, anchors are: runs of four whole words; a whole word
    between the edges of its neighbours; the edges of two neighbours; an end
    of one long word; a part of a very long one.  A core of ``MIN_CORE_CHARS`` has at
    least one of them, and ``best`` keeps the first kind that a text has.
    """
    words = texts.select(key, F.split(text, " ").alias("w")).withColumn("at", F.expr("sequence(0, size(w) - 1)"))
    open_start, open_end = f"(i > 1 or char_length(w[0]) >= {EDGE})", f"char_length(w[size(w) - 1]) >= {EDGE}"
    between = (f"transform(filter(at, i -> i > 0 and i < size(w) - 1 and {open_start} and (i < size(w) - 2 or {open_end})), "
               f"i -> xxhash64('word', right(w[i - 1], {EDGE}), w[i], left(w[i + 1], {EDGE})))")
    edges = (f"concat(transform(filter(at, i -> i > 0 and {open_start} and char_length(w[i]) >= {PART}), "
             f"i -> xxhash64('next', right(w[i - 1], {EDGE}), left(w[i], {PART}))), "
             f"transform(filter(at, i -> i > 0 and char_length(w[i - 1]) >= {PART} and (i < size(w) - 1 or {open_end})), "
             f"i -> xxhash64('last', right(w[i - 1], {PART}), left(w[i], {EDGE}))))")
    ends = (f"concat(transform(filter(at, i -> i > 0 and char_length(w[i]) >= {LONG}), i -> xxhash64('start', left(w[i], {LONG}))), "
            f"transform(filter(at, i -> i < size(w) - 1 and char_length(w[i]) >= {LONG}), i -> xxhash64('end', right(w[i], {LONG}))))")
    runs = (f"transform(filter(at, i -> i > 0 and i < size(w) - {RUN_WORDS}), i -> xxhash64(slice(w, i + 1, {RUN_WORDS})))")
    kinds = (words.select(key, F.expr(runs).alias("runs"), F.expr(between).alias("between"), F.expr(edges).alias("edges"),
                          F.expr(ends).alias("ends"))
             .select(key, F.array(lowest("runs", RUN_WORDS), "between", "edges", "ends").alias("kinds")))
    found = F.expr("coalesce(get(filter(kinds, k -> size(k) > 0), 0), kinds[0])") if best else F.flatten("kinds")
    long = words.filter("size(w) = 1") if best else words
    parts = (exploded(long.select(key, F.expr(f"filter(w, t -> char_length(t) >= {MIN_CORE_CHARS})").alias("found")), key, "t")
             .select(key, F.expr(f"transform(sequence(1, char_length(t) - {LONG - 1}), "
                                 f"i -> xxhash64('part', substring(t, i, {LONG})))").alias("parts"))
             .select(key, lowest("parts", MIN_CORE_CHARS - LONG + 1).alias("found")))
    return exploded(kinds.select(key, F.array_distinct(found).alias("found")), key, "anchor").unionByName(
        exploded(parts, key, "anchor"))


def build_match_excerpts_to_texts(sightings: DataFrame, verified: DataFrame) -> DataFrame:
    """(sighting_id, content_sha256, given_match) for every verified text containing the excerpt core.

    Candidate texts hold the anchor of the excerpt that the fewest texts have;
    every candidate is then checked with an exact substring test, so the
    anchors only prune.  Only anchors that some excerpt has are indexed.
    """
    storage_root(verified.sparkSession)
    texts = verified.select(F.monotonically_increasing_id().alias("text_id"), "content_sha256",
                            normalized(F.col("text_body")).alias("norm")).checkpoint()
    cores = (sightings.select("sighting_id", F.col("content_sha256").alias("given"),
                              excerpt_core(F.col("excerpt")).alias("core"))
             .filter(F.char_length("core") >= MIN_CORE_CHARS).checkpoint())
    needed = anchors(cores, "sighting_id", "core", best=True).checkpoint()
    # Spark takes exploded rows to be as small as the tables' compressed files and would send them all to the driver.
    postings = (anchors(texts, "text_id", "norm")
                .join(needed.select("anchor").distinct().hint("shuffle_hash"), "anchor", "left_semi").distinct().checkpoint())
    held = postings.groupBy("anchor").agg(F.count(F.lit(1)).alias("df"))
    rarest = (needed.hint("merge").join(held, "anchor", "left").groupBy("sighting_id")
              .agg(F.min(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "anchor")).alias("rarest"))
              .select("sighting_id", F.col("rarest.anchor").alias("anchor")))
    candidates = rarest.join(cores.hint("merge"), "sighting_id").join(postings.hint("merge"), "anchor")
    return (candidates.join(texts.hint("merge"), "text_id")
            .filter(F.instr("norm", F.col("core")) > 0)
            .select("sighting_id", "content_sha256",
                    F.coalesce(F.col("given") == F.col("content_sha256"), F.lit(False)).alias("given_match")))


def match_excerpts_to_texts(spark: SparkSession, root: str) -> DataFrame:
    """Verified texts that contain each repost excerpt."""
    return build_match_excerpts_to_texts(read_table(spark, root, "repost_sightings"),
                                         build_verified_texts(read_table(spark, root, "file_texts")))


# DuckDB: a brute-force containment test of every core in every verified
# text; NFC plus explicit mappings of the no-break space, full-width comma
# and ideographic space stand in for NFKC.
_NORM_SQL = ("trim(regexp_replace(replace(replace(replace(nfc_normalize({c}), chr(160), ' '), '，', ','), "
             "'　', ' '), '\\s+', ' ', 'g'))")

MATCH_EXCERPTS_TO_TEXTS_SQL = f"""WITH {VERIFIED_CTE},
t AS (SELECT content_sha256, {_NORM_SQL.format(c='text_body')} AS norm FROM verified),
c AS (SELECT sighting_id, content_sha256 AS given,
             regexp_extract({_NORM_SQL.format(c='excerpt')}, '^[^ ]* (.*) [^ ]*$', 1) AS core
      FROM repost_sightings)
SELECT c.sighting_id, t.content_sha256, coalesce(c.given = t.content_sha256, false) AS given_match
FROM c JOIN t ON length(c.core) >= {MIN_CORE_CHARS} AND contains(t.norm, c.core)"""
