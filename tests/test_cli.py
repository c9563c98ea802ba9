import shutil

import pytest

from curarium import ObjectStore, cli, latest_version


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_options_are_passed_to_the_job(spark, sample_dir, tmp_path):
    options = [
        "--data-dir",
        str(sample_dir),
        "--out-dir",
        str(tmp_path),
        "--groups",
        "lab_alder",
        "lab_birch",
    ]
    assert (
        cli.main(
            [
                "extract_records",
                *options,
                "--harmonized-only",
                "--keep-empty",
                "--show",
                "0",
            ]
        )
        == 0
    )
    extract_df = latest_version(spark, str(tmp_path)).read("extract")
    assert {row.redcap_data_access_group for row in extract_df.collect()} == {
        "lab_alder",
        "lab_birch",
    }
    assert "qc_score" in extract_df.columns
    assert "outcome" not in extract_df.columns


def test_report_is_published_and_printed(spark, sample_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "unused_annotations",
                "--data-dir",
                str(sample_dir),
                "--result-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    version = latest_version(spark, str(tmp_path))
    stdout = capsys.readouterr().out
    assert stdout.startswith(f"published {version.path}\n")
    assert "smoking_history" in stdout
    assert not version.read("unused_annotations").isEmpty()


def test_help_preserves_literal_percent_sign():
    def job(spark):
        """Keep 80% of all rows."""

    assert (
        "Keep 80% of all rows."
        in cli.build_parser({**cli.JOBS, "job": job}).format_help()
    )


def test_invalid_input_exits_with_error_message(sample_dir, tmp_path, capsys):
    dir_args = ["--data-dir", str(sample_dir), "--out-dir", str(tmp_path)]
    assert cli.main(["record_conflicts", *dir_args, "--level", "study"]) == 1
    assert cli.main(["column_profile", "--data-dir", str(tmp_path)]) == 1
    stderr = capsys.readouterr().err
    assert "unknown level 'study'" in stderr
    assert "no table registry_records" in stderr


def test_streaming_job_processes_available_data_and_exits(sample_dir, tmp_path, capsys):
    feed_dir = tmp_path / "feeds" / "object_listing"
    feed_dir.mkdir(parents=True)
    shutil.copyfile(sample_dir / "object_listing.parquet", feed_dir / "first.parquet")
    assert (
        cli.main(
            [
                "stream_object_catalog",
                "--feed-dir",
                str(feed_dir.parent),
                "--out-dir",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "vault-main" in capsys.readouterr().out


def test_copy_job_consumes_release_manifest(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "release_manifest",
                "--data-dir",
                str(sample_dir),
                "--out-dir",
                str(tmp_path / "release"),
            ]
        )
        == 0
    )
    release = latest_version(spark, str(tmp_path / "release"))
    transfer = release.read("transfer_manifest").orderBy("transfer_id").first()
    ObjectStore(str(tmp_path / "vault")).connect().write(
        transfer.s3_bucket, transfer.s3_prefix, [b"reads"]
    )

    store_args = [
        "--source-root",
        str(tmp_path / "vault"),
        "--destination-root",
        str(tmp_path / "public"),
    ]
    assert (
        cli.main(
            [
                "copy_and_tag_objects",
                "--data-dir",
                release.path,
                "--out-dir",
                str(tmp_path / "log"),
                *store_args,
            ]
        )
        == 0
    )
    assert (
        tmp_path / "public" / "release-public" / transfer.s3_destination_prefix
    ).read_bytes() == b"reads"
