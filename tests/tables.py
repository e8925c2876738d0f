"""Builds small tables for tests: every table, empty unless rows are given."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from bibflow.schemas import TABLE_SCHEMAS

# Profiles in the shape the import registry uses (values made up for the tests).
PROFILES = [
    {"import_source": "catalog", "processor_name": "Catalog Importer", "processor_version": "catalog_v1",
     "source_name": "catalog", "expected_reference_count": -1},
    {"import_source": "solr", "processor_name": "Solr Importer", "processor_version": "solr_v1",
     "source_name": "solr-mirror", "expected_reference_count": -1},
    {"import_source": "bulk_importer", "processor_name": "Bulk Importer", "processor_version": "bulk_v1",
     "source_name": "bulk_importer", "expected_reference_count": -1},
]


def work(seq, **fields):
    """A works row with an identifier and sane defaults; fields override."""
    row = {"seq": seq, "id": None, "doi": None, "title": f"Title {seq}",
           "ids": {"catalog": f"https://catalog.example.org/W{1000 + seq}", "doi": None, "mag": None,
                   "pmid": None, "pmcid": None},
           "publication_year": 2020, "publication_date": "2020-01-01", "created_date": "2024-03-15",
           "updated_date": "2024-03-16T10:00:00", "cited_by_count": 1, "is_retracted": False, "is_xpac": False,
           "biblio": None, "primary_location": None, "authorships": None, "locations": None, "topics": None,
           "referenced_works": None, "related_works": None, "abstract_inverted_index": None, "abstract": None}
    row.update(fields)
    return row


def page_body(results, count=None, next_cursor=None):
    return json.dumps({"meta": {"count": len(results) if count is None else count, "next_cursor": next_cursor},
                       "results": results})


def write_tables(spark, **tables):
    """Write each given table (list of dicts) as <dir>/<name>.parquet and return the dir."""
    folder = tempfile.mkdtemp(prefix="bibflow-tables-")
    tables.setdefault("import_profiles", PROFILES)
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        if name == "works":
            # Map columns built from Python dicts lose their key order, so the
            # abstract index is given as JSON text and parsed in Spark.
            text_schema = schema.replace("abstract_inverted_index map<string, array<int>>",
                                         "abstract_inverted_index string")
            rows = [{**r, "abstract_inverted_index": _index_text(r.get("abstract_inverted_index"))} for r in rows]
            df = spark.createDataFrame([tuple(r.get(c.split(" ")[0]) for c in _columns(text_schema)) for r in rows],
                                       text_schema)
            df = df.withColumn("abstract_inverted_index",
                               F.from_json("abstract_inverted_index", "map<string, array<int>>"))
        else:
            df = spark.createDataFrame([tuple(r.get(c.split(" ")[0]) for c in _columns(schema)) for r in rows],
                                       schema)
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _index_text(index):
    if index is None or isinstance(index, str):
        return index
    return json.dumps(index)


def _columns(schema):
    # Top-level column names of a DDL string (nested types contain no top-level commas at depth 0).
    depth, cur, out = 0, "", []
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    out.append(cur.strip())
    return out
