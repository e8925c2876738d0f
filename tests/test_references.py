"""Grouping records that denote one work, near-equal titles, the reference store and repeated imports."""

import datetime as dt
import itertools
import json
import random
import re
from bibflow.plans.imports import retried_imports
from bibflow.schemas import EXPORT_LINES, IMPORT_BATCHES, IMPORT_PROFILES, IMPORT_RESULTS, STORED_FILES


def line(identifier, **more):
    return json.dumps({"identifiers": [{"identifier_type": "doi", "identifier": "x"}, {"identifier_type": "catalog", "identifier": identifier}], **more})


def at(day):
    return dt.datetime(2024, 7, day)


def test_broken_imports_are_registered_again(spark):
    batches = [("old", "i", "c", "a", "s", at(1)), ("a", "i", "c", "a", "s", at(2)), ("b", "i", "c", "b", "s", at(1)),
               ("g", "i", "c", "g", "s", at(1)), ("cut", "i", "c", "cut", "s", at(1)), ("fixed", "i", "c", "fixed", "s", at(1)),
               ("done", "i", "c", "fixed", "s", at(2)), ("u", "i", "c", "u", "unknown", at(1))]
    results = [(b, "failed", "failed", None) for b in ("old", "a", "g", "cut", "fixed", "u")] + [
        ("b", "completed", "created", None), ("b", "cancelled", "skipped", None), ("done", "completed", "created", None)]
    files = [("c", p, size, at(1)) for p, size in (("a", 4), ("b", 0), ("cut", 3), ("fixed", 0), ("u", 0))]
    args = [(batches, IMPORT_BATCHES), (results, IMPORT_RESULTS), (files, STORED_FILES),
            ([("c", "a", 1, "xyz"), ("c", "cut", 1, "xyz")], EXPORT_LINES), ([("catalog", "p", "1", "s", -1)], IMPORT_PROFILES)]
    first, again = [{r.old_batch_id: r for r in retried_imports(*[spark.createDataFrame(*a) for a in args]).collect()} for _ in range(2)]
    assert first == again
    assert {k: (r.action, r.n_rows, r.processor_name) for k, r in first.items()} == {
        "a": ("registered", 1, "p"), "b": ("registered", 0, "p"), "g": ("missing", 0, None), "cut": ("cut_short", 1, None),
        "u": ("registered", 0, None)}
    assert first["a"].import_id == first["b"].import_id != first["u"].import_id
    assert first["a"].batch_id != first["b"].batch_id and first["g"].batch_id is None and first["g"].import_id is None
