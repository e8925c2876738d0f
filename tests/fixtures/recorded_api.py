"""A made-up catalogue API for tests: deterministic pages, with scripted failures. Every call is noted in CALLS_FILE."""

import json
import os

SIZES = {"*": 2, "c2": 2, "c3": 1}
NEXT = {"*": "c2", "c2": "c3", "c3": None}


def calls():
    with open(os.environ["CALLS_FILE"], encoding="utf-8") as notes:
        return notes.read().splitlines()


def fetch_page(filter, cursor, page_size):
    """Three pages a day of two, two and one results. 2024-03-16 times out once, then answers 503, then works;
    2024-03-20 is unknown."""
    with open(os.environ["CALLS_FILE"], "a+", encoding="utf-8") as notes:
        notes.seek(0)
        earlier = notes.read().splitlines().count(f"{filter} {cursor}")
        notes.write(f"{filter} {cursor}\n")
    day = filter.split(",")[0].split(":")[1]
    if day == "2024-03-20":
        return 404, "no such day"
    if day == "2024-03-16" and cursor == "*" and earlier < 2:
        if earlier == 0:
            raise TimeoutError("made-up timeout")
        return 503, "made-up upstream error"
    results = [{"id": f"W{day[-2:]}{cursor}{k}", "created_date": day} for k in range(SIZES[cursor])]
    return 200, json.dumps({"meta": {"count": 5, "next_cursor": NEXT[cursor]}, "results": results})
