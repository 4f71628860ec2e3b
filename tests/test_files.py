"""Jobs from text files to text files, and runs that stop and go on in the same folder."""

from __future__ import annotations

import glob

import pytest

from tally.__main__ import main
from tally.plans import clustering, files
from tally.sources import outputs
from tally.sources.text import read_report
from tests import kmeans_brute_force as ref


def written(path: str) -> list[str]:
    parts = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, newline="\n") as file:
            parts.append(file.read())
    return "".join(parts).splitlines()


def readings() -> list[str]:
    """Made-up raw reading lines: one station's days among others, junk and short lines."""
    lines = ["day,station,measure,h00", "", "junk", "2021/01/01,"]
    for k in range(40):
        cells = [f"{(k * 37 + h * (k % 5)) % 90}#" for h in range(20 + k % 6)]
        lines.append(f"2021/{1 + k // 28:02}/{1 + k % 28:02}, Aa \t,PM2.5 ,{','.join(cells)}\r")
        lines.append(f"2021/01/{1 + k % 28:02},Bb,PM2.5,1,2,3")
    return lines + lines[4:6]


def days() -> list[tuple[str, list[int]]]:
    fields = [line.strip().split(",") for line in readings() if " Aa " in line]
    return [(f[0], [int(c.strip("#")) for c in f[3:27]] + [0] * (27 - len(f))) for f in fields]


def expected_report(rounds: int) -> list[str]:
    rows = sorted(sorted(days(), key=lambda r: r[1]), key=lambda r: r[0], reverse=True)
    labels = ref.run([f for _, f in rows], [0, 1, 2, 3], rounds=rounds)[0]
    distinct = sorted({(label, day, tuple(f)) for label, (day, f) in zip(labels, rows)})
    return [f"{label},{day},{''.join(f'{v},' for v in f)}\t" for label, day, f in distinct]


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "readings.txt"
    path.write_text("\n".join(readings()) + "\n", newline="\n")
    return str(path)


def test_report_from_raw_files(spark, source, tmp_path):
    out = f"{tmp_path}/report"
    path = files.cluster_report(spark, source, out, "Aa", rounds=5)
    assert path == f"{out}/report" and written(path) == expected_report(5)
    assert {(r.day, tuple(r.features)) for r in read_report(spark, path).collect()} == {(d, tuple(f)) for d, f in days()}
    assert len(written(f"{out}/clustered")) == len(days())
    with pytest.raises(FileExistsError):
        files.cluster_report(spark, source, out, "Aa", rounds=5)


@pytest.mark.parametrize("stopped", ["report", "clustered", "labelled"])
def test_a_stopped_run_goes_on(spark, source, tmp_path, monkeypatch, stopped):
    out = f"{tmp_path}/report"
    once = outputs.RunFolder.once

    def stop(self, name, write):
        def broken(path):
            spark.range(3).selectExpr("'cut short'").write.text(path)
            raise KeyboardInterrupt

        return once(self, name, broken if name == stopped else write)

    monkeypatch.setattr(outputs.RunFolder, "once", stop)
    with pytest.raises(KeyboardInterrupt):
        files.cluster_report(spark, source, out, "Aa", rounds=3)
    monkeypatch.undo()
    with pytest.raises(FileExistsError):
        files.cluster_report(spark, source, out, "Bb", rounds=3)
    path = files.cluster_report(spark, source, out, "Aa", rounds=3)
    assert path == f"{out}/report" + ("-2" if stopped == "report" else "")
    assert written(path) == expected_report(3)


def test_foreign_folders_are_refused(spark, source, tmp_path):
    (tmp_path / "taken").mkdir()
    for path in (f"{tmp_path}/taken", source):
        with pytest.raises(FileExistsError):
            files.word_count(spark, source, path)


def test_saved_clusters_can_be_restarted_after_each_output(spark, sf001, tmp_path, monkeypatch):
    def broken(rows, path):
        raise KeyboardInterrupt

    out = f"{tmp_path}/run"
    monkeypatch.setattr(clustering, "write_clustered", broken)
    with pytest.raises(KeyboardInterrupt):
        clustering.profile_kmeans(spark, sf001, out)
    monkeypatch.undo()
    first = clustering.profile_kmeans(spark, sf001, out)
    again = clustering.profile_kmeans(spark, sf001, out)
    assert first.count() == spark.read.text(f"{out}/clustered-2").count()
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_words_and_integers(spark, tmp_path):
    (tmp_path / "in.txt").write_text("b a\tb 7\n\n-3 7 x1 +2 b\n")
    source = str(tmp_path / "in.txt")

    def result(job, given=source):
        return written(job(spark, given, f"{tmp_path}/{job.__name__}"))

    assert sorted(result(files.word_count)) == ["+2\t1", "-3\t1", "7\t2", "a\t1", "b\t3", "x1\t1"]
    assert result(files.words_by_count, f"{tmp_path}/word_count/counts") == ["1\t+2", "1\t-3", "1\ta", "1\tx1", "2\t7", "3\tb"]
    assert result(files.integer_sum) == result(files.integer_sum_or_zero) == ["test\t13"]
    assert result(files.integer_mean) == ["test\t3"] and result(files.integer_max) == ["test\t7"]
    assert result(files.integer_sort) == ["\t-3", "\t2", "\t7", "\t7"]


def test_command_line(spark, source, tmp_path, capsys):
    main(["files.station_series", source, f"{tmp_path}/series", "--station", "Bb"])
    path = capsys.readouterr().out.strip()
    assert len(written(path)) == 41 and written(path)[0].startswith("\t2021/01/01,Bb,1,2,3,")
    with pytest.raises(SystemExit):
        main(["files.word_count", source, f"{tmp_path}/words", "--station", "Bb"])
