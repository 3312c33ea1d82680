"""The feed streams resume across runs without repeating or losing edits."""

import datetime as dt

from linkrank.streaming import changes as C

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def edit(change_id, minutes, action, src="A", dst="B", delay_minutes=0):
    at = T0 + dt.timedelta(minutes=minutes)
    return (change_id, at, at + dt.timedelta(minutes=delay_minutes), action, src, dst)


def write_part(spark, folder, name, rows):
    df = spark.createDataFrame(rows, C.CHANGE_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging-{name}")
    files = [f for f in df.sparkSession.read.parquet(f"{folder}/staging-{name}").inputFiles()]
    import shutil

    shutil.copy(files[0].replace("file:", ""), f"{folder}/feed/{name}.parquet")


def test_every_stage_resumes(spark, tmp_path):
    folder = str(tmp_path)
    (tmp_path / "feed").mkdir()
    edits = f"{folder}/edits"

    def run():
        """Each stage once, over what has arrived."""
        deduped = C.dedup_stream(spark, f"{folder}/feed", edits, f"{folder}/edits_ck")
        valid, refused = C.validate_stream(spark, edits, f"{folder}/valid", f"{folder}/refused", f"{folder}/valid_ck")
        late = C.late_stream(spark, edits, f"{folder}/late", f"{folder}/late_ck")
        hourly = C.hourly_stream(spark, edits, f"{folder}/hourly", f"{folder}/hourly_ck")
        state = C.link_state_stream(spark, edits, f"{folder}/state", f"{folder}/state_ck", merge_after=1)
        ids = [sorted(r.change_id for r in table.collect()) for table in (deduped, valid, refused, late)]
        hours = sorted((r.window_start.hour, r.n_add, r.n_remove) for r in hourly.collect())
        return *ids, hours, [(r.present, r.last_change_id, r.n_edits) for r in state.collect()]

    write_part(spark, folder, "part1", [edit(1, 0, "add"), edit(2, 5, " Remove "), edit(3, 10, "move"), edit(4, 20, None)])
    assert run() == ([1, 2, 3, 4], [1, 2], [3, 4], [], [(12, 1, 1)], [(False, 2, 2)])
    # A redelivery of edit 2, an add that comes three days late, and one in a later hour.
    write_part(
        spark, folder, "part2",
        [edit(2, 5, " Remove "), edit(5, 30, "ADD", delay_minutes=3 * 24 * 60), edit(6, 300, "add")],
    )
    second = ([1, 2, 3, 4, 5, 6], [1, 2, 5, 6], [3, 4], [5], [(12, 1, 1), (17, 1, 0)], [(True, 6, 4)])
    assert run() == second
    # A run with nothing new changes nothing.
    assert run() == second
    write_part(spark, folder, "part3", [edit(7, 310, "remove")])
    assert run()[-1] == [(False, 7, 5)]
