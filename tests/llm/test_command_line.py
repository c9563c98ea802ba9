from curarium import cli, latest_version
from curarium.llm.__main__ import main
from curarium.llm.warc import Archive
from tests.support import to_multiset, read_rows, rows


def test_report_publishes_output_files_and_result(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    archive_dir = f"{tmp_path}/archives"
    report_dir = f"{tmp_path}/reports"
    dir_args = [
        "--data-dir",
        str(sample_dir),
        "--out-dir",
        archive_dir,
        "--result-dir",
        report_dir,
    ]
    assert main(["archived_pages", *dir_args, "--show", "0"]) == 0

    pages = [
        (page["page_id"], page["url"], page["html"])
        for page in read_rows(sample_dir, "pages")
    ]
    assert rows(
        Archive(spark, latest_version(spark, archive_dir).path).pages()
    ) == to_multiset(*pages)
    assert latest_version(spark, report_dir).read("archived_pages").count() == len(
        pages
    )
