"""Tests for the entry point, CLI and database source. All credentials are dummy values."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tagcrate import cli
from tagcrate.commands import COMMANDS, Request, run
from tagcrate.jobs.catalog import JOBS, summary
from tagcrate.schema import FLAT_COLUMNS
from tagcrate.sources.tables import read_table
from tests.helpers import (
    collect_multiset,
    collect_rows,
    make_song,
    make_df,
    read_output_lines,
)


@pytest.fixture
def scrape(tmp_path) -> str:
    songs = [
        make_song(),
        make_song(track=2, genre=""),
        make_song(artist="Other", year="199x"),
    ]
    lines = [FLAT_COLUMNS, *(map(str, row.values()) for row in songs)]
    (tmp_path / "scrape.tsv").write_text("\n".join(map("\t".join, lines)))
    return f"{tmp_path}/scrape.tsv"


def test_defaults_to_all_commands_except_export(tmp_path):
    dummy_config = (
        "# test\nurl=jdbc:postgresql://db.invalid/music\nuser=a\npassword=%x=\n"
    )
    (tmp_path / "db").write_text(dummy_config)
    request, _ = cli.parse_request(["-s", "postgres", "--database", f"{tmp_path}/db"])
    assert request.location == "public.raw"
    assert request.steps == [
        "stats",
        "show",
        "validations",
        "extended-stats",
        "windowed-aggs",
    ]
    assert request.database.url == "jdbc:postgresql://db.invalid/music"
    assert request.database.properties == {"user": "a", "password": "%x="}
    assert "%x=" not in repr(request)


def test_commands_are_deduplicated_and_run_in_fixed_order():
    line = "generate-json -s csv -o out -i in stats windowed-aggs stats"
    request, _ = cli.parse_request(line.split())
    assert (request.source, request.location, request.output_path) == (
        "csv",
        "in",
        "out",
    )
    assert request.steps == ["stats", "windowed-aggs", "generate-json"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"source": "xml"}, "unknown source"),
        ({"source": "csv", "commands": ["stat"]}, "unknown commands"),
        ({"source": "postgres"}, "needs a database"),
    ],
)
def test_invalid_request_raises_value_error(arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        Request(**arguments)


@pytest.mark.parametrize(
    "line", ["", "-s xml", "-s csv stat", "-s postgres --database missing"]
)
def test_invalid_arguments_exit_with_usage(capsys, line):
    with pytest.raises(SystemExit):
        cli.parse_request(line.split())
    assert "usage: tagcrate" in capsys.readouterr().err


def test_missing_input_exits_with_one_line_error(tmp_path):
    with pytest.raises(SystemExit, match="tagcrate: .*Path does not exist"):
        cli.main(["-s", "csv", "-i", f"{tmp_path}/missing.tsv"])


def test_writes_only_requested_outputs(spark, scrape, tmp_path):
    export_path = f"{tmp_path}/export"
    report_path = f"{tmp_path}/reports"
    results = run(
        spark, Request("csv", scrape, export_path, ["extended-stats"], report_path)
    )
    assert [(r.name, r.row_count) for r in results] == [
        ("album_track_counts", 2),
        ("album_size_histogram", 2),
    ]
    assert {path.name for path in (tmp_path / "reports").iterdir()} == {
        r.name for r in results
    }
    assert not (tmp_path / "export").exists()


def test_export_round_trip_with_custom_songs_key_preserves_reports(
    spark, scrape, tmp_path
):
    export_path = f"{tmp_path}/export"
    *csv_results, _ = run(
        spark, Request("csv", scrape, export_path, COMMANDS, songs_key="items")
    )
    json_results = run(
        spark, Request("json", export_path, commands=COMMANDS[:-1], songs_key="items")
    )
    assert all(
        "items" in json.loads(line)["albums"][0]
        for line in read_output_lines(export_path)
    )
    assert [collect_multiset(r.rows) for r in json_results] == [
        collect_multiset(r.rows) for r in csv_results
    ]


def test_cli_prints_json_schema_and_totals(capsys, tmp_path):
    album = {
        "album": "B",
        "year": "1999",
        "songs": [{"length": "61000"}, {"length": 1_000}],
    }
    (tmp_path / "export.json").write_text(
        json.dumps({"artist": "A", "albums": [album]})
    )
    cli.report_main(["-s", "json", "-i", f"{tmp_path}/export.json", "--rows", "1"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "albums[].year:string(1in1documents)" in stdout
    assert "totalTime:string" in stdout
    assert "|A|B|1999|2|01:02|" in stdout


def test_infers_songs_key_and_quarantines_malformed_lines(spark, caplog, tmp_path):
    albums = [
        {"album": "B", "songs": [{"length": 1_000}], "bonus": [{"length": 9_000}]},
        {"album": "B", "items": [{"length": "2000"}, {}], "labels": [{"name": "x"}]},
        {"album": "B", "moods": ["calm"]},
        None,
    ]
    line = json.dumps({"artist": "A", "albums": albums})
    (tmp_path / "export.json").write_text("\n".join([line, "", line[:-1], "no JSON"]))
    (totals,) = run(
        spark, Request("json", f"{tmp_path}/export.json", report_path=f"{tmp_path}/out")
    )
    assert collect_rows(totals.rows) == [("A", "B", None, 3, "00:03")]
    assert set(collect_multiset(spark.read.parquet(f"{tmp_path}/out/quarantine"))) == {
        (line[:-1],),
        ("no JSON",),
    }
    assert "2 broken lines" in caplog.text


def test_ambiguous_songs_key_raises(spark, tmp_path):
    album = {"side_a": [{"title": "x"}], "side_b": [{"title": "y"}]}
    (tmp_path / "export.json").write_text(json.dumps({"albums": [album]}))
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="songs key, one of: side_a side_b"
    ):
        run(spark, Request("json", str(tmp_path)))


def test_headerless_file_requires_standard_layout_flag(capsys, tmp_path):
    (tmp_path / "scrape.tsv").write_text("Low Tide\tThe Walnuts\n")
    with pytest.raises(SystemExit, match="tagcrate: .*scrape.tsv starts with"):
        cli.main(["-s", "csv", "-i", str(tmp_path), "stats"])
    cli.main(["-s", "csv", "-i", str(tmp_path), "stats", "--standard-layout"])
    assert "|1|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_help_lists_every_job_with_summary(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "--help"])
    stdout = capsys.readouterr().out
    assert all(f"{name:26}{summary(job)}" in stdout for name, job in JOBS.items())


@pytest.mark.parametrize("name", JOBS)
def test_job_help_describes_return_value(capsys, name):
    with pytest.raises(SystemExit):
        cli.main(["job", name, "--help"])
    stdout = capsys.readouterr().out
    assert summary(JOBS[name]) in stdout
    assert "returns" in stdout.lower()


def test_job_writes_output_and_result(spark, capsys, odd_dir, tmp_path):
    output_path = tmp_path / "checked"
    result_path = tmp_path / "the result"
    cli.main(
        [
            "job",
            "quarantine_invalid_rows",
            odd_dir,
            "-o",
            str(output_path),
            f"--result={result_path}",
        ]
    )
    reported_count = sum(
        row.row_count for row in spark.read.parquet(str(result_path)).collect()
    )
    assert reported_count == spark.read.parquet(str(output_path)).count()
    assert "|violations" in capsys.readouterr().out


def test_report_only_job_rejects_output_path(capsys, odd_dir):
    with pytest.raises(SystemExit):
        cli.main(["job", "collection_stats", odd_dir, "-o", "unused"])
    assert "use --result" in capsys.readouterr().err
