import pytest

from tallyhouse import cli
from tallyhouse.jobs import JOBS
from tests.compare import read_parquet_rows
from tests.tables import trip, write_inputs


@pytest.fixture
def data_dir(tmp_path):
    return write_inputs(tmp_path, cab_trips=map(trip, range(1, 9)))


@pytest.mark.usefixtures("spark")
class TestRunningJobs:
    def test_prints_rows_and_accepts_job_parameters_as_options(self, data_dir, capsys):
        cli.main(["preview_trips", data_dir, "--rows", "2"])
        stdout = capsys.readouterr().out
        assert "id2" in stdout and "id3" not in stdout

    def test_report_is_written_under_job_name(self, data_dir, out):
        cli.main(["vendor_trip_counts", data_dir, "--output-dir", str(out)])
        assert read_parquet_rows(out / "vendor_trip_counts") == [(1, 8, 8, 1)]

    def test_job_writes_its_own_output_tables(self, data_dir, out):
        cli.main(["clean_trips", data_dir, "--output-dir", str(out)])
        assert len(read_parquet_rows(out / "clean_trips")) == 8


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_rejects_conf_option_without_value(data_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["preview_trips", data_dir, "--conf", "spark.ui.enabled"])
    assert "is not KEY=VALUE" in capsys.readouterr().err
