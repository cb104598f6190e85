"""Properties on random small inputs: the one-plan profile equals a brute-force count."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from lakegraph.model import Column, Model, Relationship, TableSpec
from lakegraph.operators import integrity as I

L = T.LongType()
keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
MODEL = Model((TableSpec("p", "P", (Column("pk", L),)), TableSpec("c", "C", (Column("ck", L), Column("fk", L)))),
              (Relationship("R", "p", "c", "fk", "1:1"),))


def brute(parents, children):
    pk = {p for p in parents if p is not None}
    keyed = [(c, f) for c, f in children if c is not None and f is not None]
    invalid = len(children) - len(keyed)
    unmatched = sum(1 for _, f in keyed if f not in pk)
    missing = len(pk - {f for _, f in keyed})
    counts = {}
    for _, f in keyed:
        counts[f] = counts.get(f, 0) + 1
    dup = sum(1 for v in counts.values() if v > 1)
    edges = len({(f, c) for c, f in keyed if f in pk})
    passed = invalid == unmatched == missing == dup == 0
    return (len(children), invalid, unmatched, missing, dup, edges, invalid + unmatched, passed)


@settings(max_examples=25, deadline=None)
@given(st.lists(keys, max_size=8), st.lists(st.tuples(keys, keys), max_size=12), st.integers(1, 4))
def test_profile_matches_brute_force_for_any_partitioning(spark, parents, children, parts):
    p = spark.createDataFrame([(x,) for x in parents], "pk bigint").repartition(parts)
    c = spark.createDataFrame(children, "ck bigint, fk bigint").repartition(parts)
    r = I.relationship_profile({"p": p, "c": c}, MODEL).first()
    got = (r.child_rows, r.invalid_keys, r.unmatched_children, r.missing_children, r.duplicate_parent_refs,
           r.edges, r.skipped, r.passed)
    assert got == brute(parents, children)
