"""Sessions of running scans: silence ends them, late answers correct them, restarts repeat nothing. All answers are made up for the test."""

import datetime as dt
import os
import random

from bibflow.jobs.streams import watch_scans
from bibflow.schemas import SCAN_ANSWERS
from bibflow.streaming.scan_watch import reported_sessions, run_watch, watched_sessions, with_state
from bibflow.workspace import new_run_folder
from tests.tables import page_body, write_tables

DAY, GAP = dt.datetime(2024, 3, 15), dt.timedelta(hours=1)
MORE, LAST = page_body([{"id": "W1"}], next_cursor="n"), page_body([{"id": "W1"}], next_cursor="")


def answer(request, seconds, status=200, body=MORE, filter="f"):
    return (request, "created", DAY.date(), filter, "*", 1, DAY + dt.timedelta(seconds=seconds), status, body)


def sessions_of(answers, limited=()):
    """The expected rows, from answers sorted by scan and time."""
    found = []
    for request, _, _, filter, _, _, at, status, body in sorted(answers, key=lambda a: (a[0], a[3], a[6], a[8] != LAST)):
        failed, page = status != 200, status == 200 and body in (MORE, LAST)
        if not found or found[-1][:2] != [request, filter] or at - found[-1][3] > GAP:
            found.append([request, filter, at, at, 0, 0, set()])
        row = found[-1]
        if at > row[3]:
            row[6] = set()
        row[3], row[4], row[5] = at, row[4] + 1, row[5] + failed
        row[6] |= {"finished" if body == LAST else "page"} if page else set()
    state = lambda request, ends: "finished" if "finished" in ends else "limited" if ends and request in limited else "stalled"
    return {(*row[:6], state(row[0], row[6])) for row in found}


def land(spark, folder, name, answers):
    spark.createDataFrame(answers, SCAN_ANSWERS).coalesce(1).write.parquet(f"{folder}/{name}")


def test_states_and_gaps(spark):
    answers = [
        answer(1, 0), answer(1, 3600), answer(1, 7200, body=LAST),  # exactly the gap apart
        answer(2, 0, body=LAST), answer(2, 3600.000001, 503, "busy"),  # a microsecond more
        answer(3, 0, 503, "busy"), answer(3, 60), answer(4, 0), answer(4, 5, None, None), answer(4, 5, 200, '{"meta":'),
        answer(5, 0, body=LAST), answer(5, 0, 404, "gone"), answer(5, 9, body=LAST, filter="g"),
    ]
    fields = SCAN_ANSWERS.replace(",", "").split()[::2]
    requests = [{"request_id": n, "requested_at": DAY, "work_limit": limit, "today": DAY.date()} for n, limit in ((3, 10), (4, 10), (1, 0))]
    tables = write_tables(spark, scan_answers=[dict(zip(fields, a)) for a in answers], refresh_requests=requests)
    expected = sessions_of(answers, limited=(3, 4))
    for _ in range(2):
        assert {tuple(r) for r in watch_scans(spark, tables).collect()} == expected
    assert watch_scans(spark, write_tables(spark)).count() == 0


def test_stalled_scans_are_reported_while_the_stream_runs(spark):
    folder, root = new_run_folder(spark, "answers"), new_run_folder(spark, "watch")
    os.makedirs(folder)
    none = spark.createDataFrame([], "request_id bigint, work_limit bigint")
    first = [answer(1, 0), answer(1, 100, 503, "busy"), answer(2, 3000)]
    land(spark, folder, "1", first)
    run_watch(spark, f"{folder}/*", root)
    assert reported_sessions(spark, root).count() == 0
    # The other scan goes on, so that the first one's silence exceeds the gap.
    second = [answer(2, 5000)]
    land(spark, folder, "2", second)
    run_watch(spark, f"{folder}/*", root)
    reported = with_state(reported_sessions(spark, root), none).collect()
    assert [(r.request_id, r.n_answers, r.state) for r in reported] == [(1, 2, "stalled")]
    # A late answer joins the closed session; the report stays as it was, the result is corrected.
    late = [answer(1, 50), answer(1, 200, body=LAST)]
    land(spark, folder, "3", late)
    run_watch(spark, f"{folder}/*", root)
    found = {tuple(r) for r in with_state(watched_sessions(spark, root), none).collect()}
    assert found == sessions_of(first + second + late) and reported_sessions(spark, root).count() == 1


def test_batches_and_order_change_nothing(spark):
    draw = random.Random(8)
    answers = [answer(draw.randrange(4), draw.randrange(60) * 1000, *draw.choice([(200, MORE), (200, LAST), (500, "x")]), draw.choice("fg")) for _ in range(80)]
    none = spark.createDataFrame([], "request_id bigint, work_limit bigint")
    folder, root = new_run_folder(spark, "answers"), new_run_folder(spark, "watch")
    os.makedirs(folder)
    for n in range(4):
        land(spark, folder, str(n), answers[n::4])
        if n in (1, 3):
            run_watch(spark, f"{folder}/*", root, max_files_per_trigger=1)
    assert {tuple(r) for r in with_state(watched_sessions(spark, root), none).collect()} == sessions_of(answers)
