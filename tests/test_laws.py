"""Properties the jobs promise, checked on the sample tables and on generated values."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reposcope.functions.keys import license_id, owner_key
from reposcope.plans.change_log import build_commit_log
from reposcope.operators.changes import change_log
from reposcope.sources import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_input_rows_change_nothing(spark, odd):
    raw = read_table(spark, odd, "file_versions")
    once = change_log(raw)
    thrice = change_log(raw.unionByName(raw).unionByName(raw.sample(0.3, seed=1)))
    assert _rows(once) == _rows(thrice)
    assert _rows(build_commit_log(once)) == _rows(build_commit_log(thrice))


# Handles use ASCII and Latin-1 letters, digits, '-' and '_'; license ids are
# ASCII.  (A few letters elsewhere, such as the dotless i, have case pairs
# that no folding can equate, so they are out of scope for this law.)
handles = st.text(alphabet="abcdefghijklmnopqrstuvwxyz0123456789-_éüñçøåß", min_size=1, max_size=12)
licenses = st.text(alphabet="abcdefghijklmnopqrstuvwxyz0123456789-.", min_size=1, max_size=12)
pads = st.text(alphabet=" \t", max_size=3)


def _mixed(text, flips):
    return "".join(c.upper() if f else c for c, f in zip(text, flips + [False] * len(text)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(handles, licenses, pads, pads, st.lists(st.booleans(), max_size=12)),
                min_size=1, max_size=8))
def test_case_and_padding_never_change_keys(spark, values):
    rows = [(p1 + _mixed(h, f) + p2, h, p1 + _mixed(lic, f) + p2, lic) for h, lic, p1, p2, f in values]
    df = spark.createDataFrame(rows, "owner string, plain_owner string, license string, plain_license string")
    got = df.select(owner_key(F.col("owner")).alias("a"), owner_key(F.col("plain_owner")).alias("b"),
                    license_id(F.col("license")).alias("c"), license_id(F.col("plain_license")).alias("d")).collect()
    assert all(r.a == r.b and r.c == r.d for r in got)
