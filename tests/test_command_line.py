"""End-to-end CLI tests, from downloaded files to a published panel."""

from pathlib import Path

import pytest

from macropanel.cli import main
from macropanel.jobs import discover_jobs
from macropanel.sources.folders import find_latest_file
from macropanel.sources.landed import LandedTable
from macropanel.sources.tables import read_table, table_path
from macropanel.storage.store import Store
from tests.support.builders import make_sheet_xml, workbook, write_files
from tests.support.compare import assert_same_rows, collect_rows

# Synthetic release with one non-numeric value and one record with too many fields.
RELEASE_CSV = """\N{BYTE ORDER MARK}LOCATION,Country,SUBJECT,Subject,TIME,Unit,Value
KOR,Korea,LI,"Leading, ""smoothed"" index",2020-01,Index,100
KOR,Korea,LI,Leading,2020-01,Index,102
KOR,Korea,BC,Confidence,2020-01,,98
KOR,Korea,LI,Leading,2020-01,Percentage,5
KOR,Korea,ZZ,Unlabelled,2020-01,Index,7
KOR,Korea,LI,Leading,2020-02,Index,n/a
KOR,Korea,LI,Leading,2020-01,Index,1,000
G-7,G7,LI,Leading,2020-01,Index,99
"""


def test_builds_panel_from_downloads_and_reference_tables(spark, tmp_path):
    workbook_bytes = workbook(
        {"monthly": make_sheet_xml([[None, "Korea"], ["2020M01", 1.5]])}
    )
    downloads_dir = write_files(
        tmp_path / "down loads",
        {
            "leading/2020-01.csv": "Value,LOCATION\n1,KOR\n",
            "leading/2020-03.csv.tmp": RELEASE_CSV,
            "monitor/CPI, % y-o-y [v2].xlsx": workbook_bytes,
            "commodity_meta/a.csv": "금,b\n",
        },
    )
    input_dir = write_files(
        tmp_path / "tables",
        {
            "subject_labels.csv": "subject_code,indicator\nLI,선행지수\nLI,선행지수\nBC,기업신뢰\n",
            "country_master.csv": "country_code,country_name,income_group,region,country_class\n"
            "KOR,한국,High,Asia,\nG-7,G7,,,group\n",
        },
    )
    main(["land", "--downloads", downloads_dir, "--input", input_dir])
    write_files(Path(downloads_dir), {"leading/2020-02.csv": RELEASE_CSV})
    main(["land", "--downloads", downloads_dir, "--input", input_dir])

    assert (
        find_latest_file(spark, downloads_dir, "leading/*.csv") == "leading/2020-02.csv"
    )
    facts = read_table(spark, input_dir, "indicator_facts")
    assert facts.count() == 8
    assert (
        facts.filter("value = 100").first().subject_name == 'Leading, "smoothed" index'
    )
    rejects = (
        LandedTable(spark, table_path(input_dir, "indicator_facts"))
        .rejects()
        .drop("path")
    )
    assert_same_rows(
        rejects, [("not_a_number", "n/a"), ("field_count", RELEASE_CSV.splitlines()[7])]
    )
    for table, expected_row in [
        ("workbooks", ("monitor/CPI, % y-o-y [v2].xlsx", workbook_bytes)),
        ("csv_files", ("commodity_meta/a.csv", "금,b\n")),
    ]:
        assert collect_rows(
            read_table(spark, input_dir, table).drop("modified_at")
        ) == [expected_row]

    main(
        [
            "run",
            "leading_indicator_panel",
            "--input",
            input_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    panel = Store(spark, tmp_path / "out").table("leading_panel").read()
    assert panel.columns[-2:] == ["기업신뢰", "선행지수"]
    assert collect_rows(panel) == [
        ("2020-01", "한국", "Korea", "High", "Asia", "월간", "OECD", 98, 101)
    ]


@pytest.mark.parametrize("flags, files", [([], 3), (["--newest-release-only"], 2)])
def test_lands_large_files_with_different_headers(
    spark, tmp_path, configure, flags, files
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    contents = {
        "short_term/a+b, 5% [v2].csv": "\nLOCATION,Value\n" + "KOR,1\n" * 900,
        "leading/2.csv": "Value,Flags,LOCATION\r\n" + "1,,KOR\r\n" * 900,
        "leading/1.csv": "LOCATION,Value\n" + "KOR,1\n" * 900,
        "short_term/empty.csv": "",
    }
    downloads_dir = write_files(tmp_path / "downloads", contents)
    input_dir = str(tmp_path / "tables")
    for _ in range(2):
        main(["land", "--downloads", downloads_dir, "--input", input_dir, *flags])
    facts = read_table(spark, input_dir, "indicator_facts")
    totals = facts.groupBy("source_file", "location").sum("value")
    assert_same_rows(totals, [(name, "KOR", 900.0) for name in list(contents)[:files]])


def test_report_accepts_parameters_and_is_published_under_job_name(
    spark, awkward_dir, tmp_path
):
    command = [
        "run",
        "indicator_wide_panel",
        "--input",
        awkward_dir,
        "--output",
        str(tmp_path),
    ]
    main([*command, "--set", "subjects=PRDIND,NONE"])
    report = Store(spark, tmp_path).table("indicator_wide_panel").read()
    assert report.columns == ["location", "measure", "period", "prdind", "none"]
    with pytest.raises(SystemExit):
        main([*command, "--set", "colour=red"])


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
