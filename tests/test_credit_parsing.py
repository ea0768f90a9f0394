"""Credit lines parsed into the owner and repository they name (made-up handles)."""

from reposcope.plans.catalog import build_clean_repositories
from reposcope.plans.reposts import build_parse_repost_credit
from reposcope.sources.tables import REPOSITORIES, REPOST_SIGHTINGS
from tests.rows import T0


def test_forms_and_lookup(spark):
    repos = spark.createDataFrame([
        (1, "Ann", "notes", T0, None, None), (2, "ann", "Notes", T0, None, None),
        (3, "bob", "wiki", T0, None, None), (4, None, "x", T0, None, None)], REPOSITORIES)
    credits = [
        (10, 3, "source: https://git.example/bob/wiki"),
        (11, 3, "via bob/wiki"),
        (12, 1, "  Via @ANN  "),
        (13, 1, "转自 ann"),
        (14, 3, "credit: ann"),
        (15, None, "source unknown"),
        (16, 1, "via ann/notes"),
        (17, 3, None),
    ]
    sightings = spark.createDataFrame(
        [(i, T0, "https://x.example/", r, None, "e", c, None) for i, r, c in credits], REPOST_SIGHTINGS)
    got = {r.sighting_id: r for r in build_parse_repost_credit(sightings, build_clean_repositories(repos)).collect()}
    assert len(got) == len(credits)
    assert (got[10].credit_form, got[10].named_owner, got[10].named_repo, got[10].named_repo_id,
            got[10].agrees) == ("url", "bob", "wiki", 3, True)
    assert (got[11].credit_form, got[11].agrees) == ("via_repo", True)
    assert (got[12].credit_form, got[12].named_owner, got[12].agrees) == ("mention", "ann", True)
    assert (got[13].credit_form, got[13].named_owner) == ("reposted_from", "ann")
    assert (got[14].credit_form, got[14].agrees) == ("credit", False)
    assert got[15].credit_form is None and got[15].agrees is None
    assert (got[16].n_candidates, got[16].named_repo_id, got[16].agrees) == (2, None, True)
    assert got[17].credit_form is None
