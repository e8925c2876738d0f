"""Record builders, statuses and conversion on hand-built works rows."""

import json

import pytest

from bibflow.jobs import works as jobs
from tests.tables import work, write_tables


def rows(df, *order):
    return [r.asDict(recursive=True) for r in df.orderBy(*order).collect()] if order else \
        [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module")
def tables(spark):
    venue = json.dumps({"display_name": " Journal of Tests ", "type": "ebook platform", "issn": ["1", "2"],
                        "issn_l": "None", "host_organization_name": "Press"})
    loc_ok = json.dumps({"is_oa": True, "version": "null", "landing_page_url": "https://x.org/a",
                         "pdf_url": None, "license": "cc-by", "source": {"id": "V1"}})
    loc_missing_oa = json.dumps({"landing_page_url": "HTTP://x.org", "source": {}})
    loc_null_oa = json.dumps({"is_oa": None, "landing_page_url": None, "pdf_url": "https://y.org/f.pdf"})
    loc_bad = json.dumps({"is_oa": True, "landing_page_url": "library.test/no-scheme"})
    loc_bad2 = json.dumps({"landing_page_url": "https://ok.org", "pdf_url": "https://[half-open/scan.pdf"})
    topic = json.dumps({"id": "T1", "display_name": "Topic One", "score": 0.1})
    topic_blank = json.dumps({"id": "T2", "display_name": " "})
    ws = [
        # 0: full record
        work(0, ids={"catalog": "https://catalog.example.org/W1", "doi": "https://doi.org/10.1234/abc",
                     "mag": "42", "pmid": "https://pubmed.example.gov/77", "pmcid": "https://pmc.example/PMC9"},
             primary_location={"source": venue}, is_xpac=True, topics=[topic, topic_blank, topic],
             authorships=[{"author_position": "first", "author": {"display_name": "A", "orcid": "o1"}},
                          {"author_position": "First", "author": {"display_name": "B", "orcid": None}},
                          {"author_position": "last", "author": {"display_name": "", "orcid": None}},
                          {"author_position": "middle", "author": None},
                          {"author_position": "last", "author": {"display_name": "null", "orcid": None}}],
             locations=[loc_ok, loc_missing_oa, loc_null_oa, loc_bad, loc_bad2],
             related_works=["https://catalog.example.org/W5", "invalid_id", "", None, "W12x", "W5", "None"],
             referenced_works=["https://catalog.example.org/W1", "https://catalog.example.org/W1"],
             abstract_inverted_index={"z": [0, 5], "a": [0, 2], "e": []},
             biblio={"volume": "XII", "issue": "", "first_page": " None", "last_page": "null"}),
        # 1: no ids -> fatal
        work(1, ids=None, id="https://catalog.example.org/W9", doi="10.1/x"),
        # 2: malformed work id -> fatal
        work(2, ids={"catalog": "invalid_id", "doi": None, "mag": None, "pmid": None, "pmcid": None}),
        # 3: bad DOI with a work id -> repaired
        work(3, ids={"catalog": "W3", "doi": "bad-doi/3", "mag": None, "pmid": None, "pmcid": None}),
        # 4: bad DOI and nothing else -> dropped
        work(4, ids={"catalog": None, "doi": "Error: bad-doi/4", "mag": None, "pmid": "0", "pmcid": None}),
        # 5: bad created date -> fatal
        work(5, created_date="2024-02-30"),
        # 6: bad DOI and bad date -> dropped
        work(6, ids={"catalog": "W6", "doi": "x", "mag": None, "pmid": None, "pmcid": None},
             publication_date="2019"),
        # 7: DOI "None" passes the identifier check, placeholder work id
        work(7, ids={"catalog": "None", "doi": "None", "mag": None, "pmid": None, "pmcid": None}),
        # 8: retracted, plain abstract, empty lists
        work(8, is_retracted=True, abstract="  plain text ", related_works=[], referenced_works=None),
    ]
    return write_tables(spark, works=ws)


def test_statuses(spark, tables):
    got = {r["seq"]: (r["status"], r["reason"], r["invalid_doi"]) for r in rows(jobs.repair_invalid_dois(spark, tables))}
    assert got == {
        0: ("ok", None, None), 1: ("fatal", "no_identifier", None), 2: ("fatal", "bad_work_id", None),
        3: ("repaired", "invalid_doi", "bad-doi/3"), 4: ("dropped", "doi_and_no_identifier", "Error: bad-doi/4"),
        5: ("fatal", "bad_date", None), 6: ("dropped", "doi_and_bad_date", "x"), 7: ("ok", None, None),
        8: ("ok", None, None)}


def test_status_counts_add_up(spark, tables):
    n = sum(r["n"] for r in rows(jobs.status_by_day(spark, tables)))
    assert n == 9


def test_summarize_errors(spark, tables):
    [r] = rows(jobs.summarize_errors(spark, tables))
    assert r == {"doi_errors": 3, "dropped": 2, "examples": ["bad-doi/3", "bad-doi/4", "x"]}


def test_require_identifier(spark, tables):
    got = {r["seq"]: r["kept"] for r in rows(jobs.require_identifier(spark, tables))}
    assert got[1] is False and got[7] is True and got[4] is True


def test_identifiers(spark, tables):
    got = [(r["seq"], r["ordinal"], r["identifier"], r["identifier_type"], r["other_identifier_name"])
           for r in rows(jobs.build_identifiers(spark, tables), "seq", "ordinal") if r["seq"] == 0]
    assert got == [(0, 1, "W1", "catalog", None), (0, 2, "10.1234/abc", "doi", None), (0, 3, "77", "pm_id", None),
                   (0, 4, "42", "other", "Microsoft Academic Graph ID"),
                   (0, 5, "https://pmc.example/PMC9", "other", "Pubmed Central ID")]
    assert 2 not in {r["seq"] for r in rows(jobs.build_identifiers(spark, tables))}


def test_authorships(spark, tables):
    got = [(r["ordinal"], r["display_name"], r["position"]) for r in
           rows(jobs.build_authorships(spark, tables), "seq", "ordinal") if r["seq"] == 0]
    assert got == [(1, "A", "first"), (2, "null", "last")]


def test_locations(spark, tables):
    got = [r for r in rows(jobs.build_locations(spark, tables), "seq", "ordinal") if r["seq"] == 0]
    assert [(r["ordinal"], r["is_oa"], r["version"], r["landing_page_url"], r["pdf_url"]) for r in got] == [
        (1, True, None, "https://x.org/a", None), (2, False, None, "HTTP://x.org", None),
        (3, None, None, None, "https://y.org/f.pdf")]
    assert json.loads(got[0]["extra"]) == {"id": "V1"}
    assert got[1]["extra"] is None


def test_annotations(spark, tables):
    got = [r for r in rows(jobs.build_annotations(spark, tables), "seq", "ordinal") if r["seq"] == 0]
    assert [(r["scheme"], r["label"], r["value"]) for r in got] == [
        ("catalog", "is_xpac", True), ("catalog:topic", "Topic One", True), ("catalog:topic", "Topic One", True)]
    assert got[0]["data"] is None and json.loads(got[1]["data"])["id"] == "T1"


def test_pagination_and_venue(spark, tables):
    p = {r["seq"]: r for r in rows(jobs.build_pagination(spark, tables))}
    assert (p[0]["volume"], p[0]["issue"], p[0]["first_page"], p[0]["last_page"]) == ("XII", None, " None", None)
    assert (p[1]["volume"], p[1]["issue"]) == (None, None)
    [v] = rows(jobs.build_venues(spark, tables))
    assert v == {"seq": 0, "display_name": " Journal of Tests ", "venue_type": "ebook_platform",
                 "issn": ["1", "2"], "issn_l": None, "host_organization_name": "Press"}


def test_links(spark, tables):
    rel = [(r["ordinal"], r["identifier"]) for r in rows(jobs.build_related_links(spark, tables), "seq", "ordinal")]
    assert rel == [(1, "W5"), (2, "W5")]
    cites = [(r["citing_id"], r["cited_id"]) for r in rows(jobs.citation_edges(spark, tables), "seq", "ordinal")]
    assert cites == [("W1", "W1"), ("W1", "W1")]


def test_abstracts(spark, tables):
    got = {r["seq"]: r["abstract"] for r in rows(jobs.rebuild_abstracts(spark, tables))}
    assert got[0] == "a a z" and got[1] == ""
    solr = {r["seq"]: r["abstract"] for r in rows(jobs.select_abstracts(spark, tables, "solr-mirror"))}
    assert solr == {8: "  plain text "}


def test_abstract_round_trip(spark):
    # Invented token lists: an index built from positions 0..n-1 rebuilds to the tokens.
    tokens = ["the", "cat", "sat", "on", "the", "mat", "Ωmega", "the"]
    index = {}
    for i, t in enumerate(tokens):
        index.setdefault(t, []).append(i)
    d = write_tables(spark, works=[work(0, abstract_inverted_index=index)])
    [r] = rows(jobs.rebuild_abstracts(spark, d))
    assert r["abstract"] == " ".join(tokens)


def test_visibility(spark, tables):
    got = {r["seq"]: (r["visibility"], r["enhancement_visibility"])
           for r in rows(jobs.assign_visibility(spark, tables, honor_retractions=True))}
    assert got[8] == ("hidden", "restricted") and got[0] == ("public", "public")
    assert {v for v in rows(jobs.assign_visibility(spark, tables))[0].values() if isinstance(v, str)} == {"public"}


def test_convert_and_serialize(spark, tables):
    conv = {r["seq"]: r for r in rows(jobs.convert_works(spark, tables))}
    assert sorted(conv) == [0, 3, 7, 8]
    assert conv[0]["enhancement_types"] == ["bibliographic", "abstract", "location", "annotation",
                                            "reference_association", "reference_association"]
    assert [i["identifier_type"] for i in conv[3]["identifiers"]] == ["catalog"]
    assert conv[7]["identifiers"] == []
    lines = {r["seq"]: json.loads(r["line"]) for r in rows(jobs.serialize_jsonl(spark, tables))}
    doc = lines[0]
    assert doc["identifiers"][2] == {"identifier": 77, "identifier_type": "pm_id"}
    bib = doc["enhancements"][0]
    assert bib["robot_version"] == "catalog_v1" and bib["source"] == "catalog"
    assert bib["content"]["pagination"] == {"volume": "XII", "first_page": " None"}
    assert bib["content"]["authorship"][0] == {"display_name": "A", "orcid": "o1", "position": "first"}
    assert doc["enhancements"][2]["content"]["locations"][0]["extra"] == {"id": "V1"}
    assert doc["enhancements"][5]["content"]["association_type"] == "cites"
    assert "authorship" not in lines[8]["enhancements"][0]["content"]
    assert lines[8]["enhancements"][0]["content"]["pagination"] == {}


def test_enhancement_counts_match_assembled_rows(spark, tables):
    counts = {(r["enhancement_type"], r["association_type"]): r["n_references"]
              for r in rows(jobs.enhancement_counts(spark, tables))}
    assembled = {}
    for r in rows(jobs.assemble_references(spark, tables)):
        key = (r["enhancement_type"], r["association_type"])
        assembled.setdefault(key, set()).add(r["seq"])
    assert counts == {k: len(v) for k, v in assembled.items()}
    order = [(r["seq"], r["ordinal"], r["enhancement_type"]) for r in
             rows(jobs.assemble_references(spark, tables), "seq", "ordinal") if r["seq"] == 0]
    assert [t for _, _, t in order] == ["bibliographic", "abstract", "location", "annotation",
                                        "reference_association", "reference_association"]
