"""Delivery with a ledger of answers; receivers and addresses are made up and nothing is sent."""

import json

from wardline.sinks import ledger as lg

URL = "http://receiver.invalid/records"


def answering(log, unreachable=()):
    def send(url, body, timeout):
        with open(log, "a") as out:
            out.write(body.decode() + "\n")
        if body.decode() in unreachable:
            raise ConnectionError("made-up failure")
        return 200, "{}"
    return send


def test_only_unanswered_bodies_are_sent_again(spark, tmp_path):
    bodies = spark.createDataFrame([(i, f'"body {i}"') for i in range(1, 7)], "batch_no int, body string")
    folder, log = str(tmp_path / "ledger"), str(tmp_path / "log")
    assert lg.deliver(bodies, URL, folder, transport=answering(log, {'"body 2"', '"body 5"'})) == [2, 5]
    assert lg.deliver(bodies, URL, folder, transport=answering(log)) == []
    assert lg.deliver(bodies, URL, folder, transport=answering(log)) == []
    sent = sorted(open(log).read().split("\n")[:-1])
    assert sent == sorted([*(f'"body {i}"' for i in range(1, 7)), '"body 2"', '"body 5"'])
    rows = lg.attempts(spark, folder).collect()
    assert sorted((r.run, r.batch_no, r.answered) for r in rows) == [
        (1, 1, True), (1, 2, False), (1, 3, True), (1, 4, True), (1, 5, False), (1, 6, True), (2, 2, True), (2, 5, True)]
    assert sorted(tuple(r) for r in lg.runs(spark, folder).collect()) == [(1, "complete", 6, 4), (2, "complete", 2, 2)]


def test_a_repeated_task_skips_answered_bodies_and_an_abort_is_recorded(spark, tmp_path):
    folder, log = str(tmp_path / "ledger"), str(tmp_path / "log")
    bodies = spark.createDataFrame([(1, "a"), (2, "b")], "batch_no int, body string")
    rows = lg.unanswered(bodies, URL, folder).orderBy("batch_no").collect()
    writer = lg.LedgerWriter(URL, folder, 1, 1.0, answering(log))
    assert writer.write(iter(rows[:1])) == lg.Sent(1, 1)  # then the executor is lost
    writer.abort([None])
    assert [r.batch_no for r in lg.unanswered(bodies, URL, folder).collect()] == [2]
    assert writer.write(iter(rows)) == lg.Sent(1, 1)
    assert open(log).read() == "a\nb\n"
    assert json.loads((tmp_path / "ledger" / "runs" / "run-1.json").read_text())["state"] == "aborted"
