"""Tests that the README lists every job and that its examples run."""

import re
import shlex
from pathlib import Path

from tagcrate import cli
from tagcrate.jobs.catalog import JOBS
from tests.test_audio import XING_FRAME, tag, v4_frame

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def code_blocks(language: str) -> list[str]:
    return re.findall(rf"```{language}\n(.*?)```", README, re.DOTALL)


def test_every_job_is_listed():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_python_examples_run(capsys, sample_dir, tmp_path):
    script = "".join(code_blocks("python"))
    script = script.replace('"data"', repr(sample_dir))
    exec(script.replace('"current-tags"', repr(str(tmp_path))), {})
    assert capsys.readouterr().out.count("only showing top 20 rows") == script.count(
        ".show()"
    )


def test_quickstart_commands_produce_album_totals_from_audio_files(capsys, tmp_path):
    # Build a synthetic MP3 with a numeric genre code and a newline in its title.
    tag_values = {
        b"TPE1": b"A",
        b"TALB": b"B",
        b"TCON": b"(17)",
        b"TIT2": b"two\nlines",
    }
    frames = b"".join(
        v4_frame(frame_id, b"\3" + text) for frame_id, text in tag_values.items()
    )
    (tmp_path / "music").mkdir()
    (tmp_path / "music/song.mp3").write_bytes(tag(4, frames) + XING_FRAME)

    (script,) = (
        block for block in code_blocks("sh") if block.startswith("tagcrate scrape")
    )
    script = re.sub(
        r"(-[io] |--reports )", rf"\1{tmp_path}/", script.replace("/mnt", str(tmp_path))
    )
    for command in script.splitlines():
        cli.main(shlex.split(command)[1:])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|Rock|" in stdout
    assert "|A|B|NULL|1|00:32|" in stdout
