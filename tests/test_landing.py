import json

import pytest

from hiretide import schemas
from hiretide.sources.landing import read_plain_files
from tests.building import make_df, job
from tests.comparing import collect_sorted_rows


def landed(workspace):
    return {
        path: json.loads(text) for path, text in workspace.landing.files().collect()
    }


def test_landing_round_trip_preserves_file_paths_and_contents(spark, workspace):
    files = [
        ("2025-01-06/a b%20=+é:.json", "two\r\nlines\n"),
        ("2025-01-06/_hidden", ""),
        ("deep/er/007", "\ufeff🚀"),
        ("loose.json", "\n"),
        ("../..", "stays inside"),
    ]
    workspace.landing.put(make_df(spark, schemas.LANDING_FILES, files))
    assert collect_sorted_rows(workspace.landing.files()) == sorted(files)


def test_reads_externally_written_plain_files(spark, tmp_path):
    (tmp_path / "2025-01-06").mkdir()
    (tmp_path / "2025-01-06" / "ashby__a+b c.json").write_text("{\n}")
    files = read_plain_files(spark, str(tmp_path))
    assert collect_sorted_rows(files) == [("2025-01-06/ashby__a+b c.json", "{\n}")]
