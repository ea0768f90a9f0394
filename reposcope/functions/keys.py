"""Keys that make dirty identifiers comparable.

Mirrors report the same file under different spellings ("./a", "a\\b",
trailing spaces, case, NFC/NFD accents) and the same host in different
cases; these functions map each spelling to one key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reposcope.functions.unicode import (
    casefold, collapse_space, nfc_casefold, nfkc, nfkc_casefold, strip_space,
)

# Commits whose clock was unset carry this exact commit time.
BAD_CLOCK = "1970-01-01 00:00:00"


def path_key(col: Column) -> Column:
    """'\\' as '/', leading './' removed, trailing white space trimmed, NFC, case-folded."""
    p = F.regexp_replace(col, r"\\", "/")
    p = F.regexp_replace(p, r"^(\./)+", "")
    p = F.regexp_replace(p, r"(?U)\s+$", "")
    return nfc_casefold(p)


def mirror_key(col: Column) -> Column:
    """Mirror host lower-cased with trailing dots removed."""
    return F.regexp_replace(F.lower(col), r"\.+$", "")


def clean_commit_time(col: Column) -> Column:
    """Commit time, or null when the commit carries the bad-clock value."""
    return F.when(col == F.lit(BAD_CLOCK).cast("timestamp_ntz"), F.lit(None)).otherwise(col)


def owner_key(col: Column) -> Column:
    """Owner handle trimmed, NFKC, case-folded; null stays null."""
    return nfkc_casefold(strip_space(col))


def author_key(col: Column) -> Column:
    """Commit author trimmed and case-folded."""
    return casefold(strip_space(col))


def license_id(col: Column) -> Column:
    """License id trimmed and upper-cased; null, empty or 'NONE' become null."""
    v = F.upper(strip_space(col))
    return F.when((v == "") | (v == "NONE"), F.lit(None)).otherwise(v)


def notice_text(col: Column) -> Column:
    """Notice NFKC, white space collapsed, a notice repeated twice kept once."""
    v = collapse_space(nfkc(col))
    # "X X" where both halves are the same notice: keep one copy.
    v = F.regexp_replace(v, r"^(.+) \1$", "$1")
    return F.when(v == "", F.lit(None)).otherwise(v)


def url_host(col: Column, decoded: bool = True) -> Column:
    """URL host lower-cased, percent-decoded unless told otherwise, without 'www.', port and trailing dot.

    A host with a malformed escape is kept as it is written.
    """
    host = F.regexp_extract(col, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    host = F.regexp_replace(host, r"^[^@]*@", "")
    host = F.regexp_replace(host, r":\d*$", "")
    host = F.lower(F.coalesce(F.try_url_decode(host), host) if decoded else host)
    host = F.regexp_replace(host, r"\.+$", "")
    return F.regexp_replace(host, r"^www\.", "")


# Characters that continue a handle: a credit names an owner only where the
# owner key is not directly preceded or followed by one of them.
_HANDLE_CHAR = r"[\p{L}\p{Nd}_-]"


def credit_text(col: Column) -> Column:
    """Credit line NFKC, case-folded and trimmed."""
    return strip_space(nfkc_casefold(col))


def names_owner(text: Column, owner: Column) -> Column:
    """Whether ``text`` contains ``owner`` as a whole token.

    When the owner key consists of handle characters only (the usual case),
    a whole-token occurrence is exactly one of the text's maximal runs of
    handle characters, found with one constant split pattern.  Other keys
    are quoted literally (\\Q...\\E) inside a pattern whose look-arounds
    require a non-handle character or the text's edge on both sides; that
    pattern differs per row, so it is kept for the rare keys that need it.
    Null when either side is null.
    """
    runs = F.split(text, rf"[^{_HANDLE_CHAR[1:-1]}]+")
    quoted = F.regexp_replace(owner, r"\\E", r"\\E\\\\E\\Q")
    pattern = F.concat(F.lit(f"(?<!{_HANDLE_CHAR})\\Q"), quoted, F.lit(f"\\E(?!{_HANDLE_CHAR})"))
    simple = owner.rlike(rf"^{_HANDLE_CHAR}+$")
    return (F.when(text.isNull() | owner.isNull(), F.lit(None).cast("boolean"))
            .when(simple, F.array_contains(runs, owner))
            .otherwise(F.regexp(text, pattern)))
