"""Property test: the nested negative-value walk equals a direct recursive walk on random documents."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from receiptwise.operators import raw_audit

from . import audit_model

# Made-up scalars: numbers, booleans, null, and strings that do or do not read as numbers.
scalars = st.one_of(
    st.integers(min_value=-1000, max_value=1000),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.booleans(),
    st.none(),
    st.sampled_from(["-2.5", " -3 ", "-inf", "-Infinity", "-5d", "0x10", "-1_0", "abc", "-", "+4", "-.5e1", "12"]),
)
keys = st.sampled_from(["a", "price", "b.c", "x y", "quantity", "k"])
documents = st.recursive(
    scalars,
    lambda children: st.one_of(st.lists(children, max_size=4), st.dictionaries(keys, children, max_size=4)),
    max_leaves=25,
)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.dictionaries(keys, documents, min_size=1, max_size=5), min_size=1, max_size=60))
def test_walk_matches_recursive_model(spark, docs):
    lines = [("p/receipts.json", i, json.dumps(d)) for i, d in enumerate(docs)]
    landing = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    got = sorted((r["line_no"], r["path"], r["value"]) for r in raw_audit.negative_values(landing, max_depth=2).collect())
    expected = sorted((i, p, v) for i, d in enumerate(docs) for p, v in audit_model.negatives(json.loads(json.dumps(d))))
    assert got == expected
