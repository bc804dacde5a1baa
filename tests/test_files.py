"""Test that CSV and JSON handling is lossless and that invalid files leave tables unchanged.

All texts and malformed records are synthetic test data.
"""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import to_json

from tests.odd_tables import PAYLOADS
from tests.support import collect_sorted_rows
from tillsight.operators.csv_export import export_csv
from tillsight.operators.reconcile import ReconciliationError
from tillsight.plans.exchange.corpus_files import (
    exchange_schema,
    exported_files,
    load_corpora,
    loaded_records,
    text_csv_export,
)
from tillsight.plans.telemetry.events import (
    firmware_error_rate,
    telemetry_flatten_events,
)
from tillsight.plans.telemetry.files import DocumentTable, extract_report_fields
from tillsight.sources.corpora import CASES, CORPORA, FEEDBACK
from tillsight.sources.csv_files import read_csv
from tillsight.sources.folders import Folder
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.raw import open_tables
from tillsight.sources.stage import copy_files, list_files


def write_csv_file(folder: Path, corpus, *records) -> list[str]:
    path = folder / f"{corpus.table}-{len(list(folder.iterdir()))}.csv"
    path.write_text("\n".join([",".join(exchange_schema(corpus).names), *records]))
    return [str(path)]


def test_both_corpora_round_trip_through_csv(spark, odd_dir, warehouse, warehouse_dir):
    text_csv_export(spark, odd_dir, warehouse_dir)
    folders = {
        corpus: exported_files(warehouse, corpus).current() for corpus in CORPORA
    }
    assert [folder.entries() for folder in folders.values()] == [
        ["part-00000001.csv"]
    ] * 2
    for _ in range(2):
        load_corpora(
            warehouse, {corpus: [folder.path] for corpus, folder in folders.items()}
        )
    for corpus in CORPORA:
        expected = collect_sorted_rows(
            open_tables(spark, odd_dir)[corpus.table], *exchange_schema(corpus).names
        )
        assert (
            collect_sorted_rows(warehouse.table(f"loaded_{corpus.table}").read())
            == expected
        )


def test_large_export_is_split_into_ordered_files(spark, warehouse):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('""\\,\n\r #é\0a', k=rng.randrange(9))) for _ in range(1500)
    ]
    df = create_local_dataframe(
        spark, enumerate([None, *texts]), "id long, text string"
    ).repartition(5)
    export = warehouse.files("export")
    export_csv(df.limit(1), "id", export)
    records = (
        export_csv(df, "id", export, file_bytes=2000).orderBy("position").collect()
    )

    contents = [
        path.read_bytes() for path in sorted(Path(export.current().path).glob("*.csv"))
    ]
    assert len(contents) > 8 and max(map(len, contents)) < 2040
    assert all(content.startswith(b"id,text\n") for content in contents)
    csv_body = b"".join(
        content.removeprefix(b"id,text\n") for content in contents
    ).decode()
    assert csv_body == "".join(f"{record.csv_record}\n" for record in records)
    assert [record.id for record in records] == list(range(1501))
    assert collect_sorted_rows(
        read_csv(spark, [export.current().path], df.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "bad_record",
    [
        '"F3",1,,,',
        '"F3",1,,,,,',
        '"F3",one,,,,',
        '"F3",1.5,,,,',
        '"F3",1,2025-02-30,,,',
    ],
)
def test_malformed_record_aborts_entire_load(warehouse, tmp_path, bad_record):
    valid_batch = {
        FEEDBACK: write_csv_file(tmp_path, FEEDBACK, '"F1",1,,,,'),
        CASES: write_csv_file(tmp_path, CASES),
    }
    load_corpora(warehouse, valid_batch)
    invalid_batch = {
        FEEDBACK: write_csv_file(tmp_path, FEEDBACK, '"F2",1,,,,', bad_record),
        CASES: write_csv_file(tmp_path, CASES, '"C1",,,,,,'),
    }
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        load_corpora(warehouse, invalid_batch)
    assert collect_sorted_rows(loaded_records(warehouse), "record_id") == [("F1",)]


def test_load_with_missing_rows_fails_reconciliation(warehouse, tmp_path):
    files = write_csv_file(tmp_path, FEEDBACK, '"F1",,,,,') + write_csv_file(
        tmp_path, FEEDBACK, '"F2",,,,,'
    )
    with pytest.raises(ReconciliationError, match="2 rows, but 3 expected"):
        load_corpora(warehouse, {FEEDBACK: files}, {FEEDBACK: 3})
    assert not warehouse.table("loaded_merchant_feedback").exists


def test_every_json_line_is_loaded_intact_or_quarantined(spark, warehouse, tmp_path):
    lines = [text for text in PAYLOADS if text and "\n" not in text] + [
        '{"new": {"key": [1]}}'
    ]
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "reports.json").write_text("\n".join(lines))
    table = DocumentTable(warehouse, "documents")
    assert table.load(Folder(spark, str(tmp_path / "stage"))) == 6
    assert sorted(row.line for row in table.rejected_lines().collect()) == sorted(
        lines[1:10]
    )
    assert ('{"new":{"key":[1]}}',) in collect_sorted_rows(
        table.documents(), to_json("document")
    )
    assert (
        extract_report_fields(table.documents()).filter("battery_percent = 7").count()
        == 1
    )


def test_report_with_duplicate_json_keys_keeps_last_value(spark, tables_of):
    payload = '{"events": [], "events": [{"type": "boot", "type": "jam"}]}'
    data_dir = tables_of(terminal_telemetry=[{"report_id": 1, "payload": payload}])
    events_df = telemetry_flatten_events(spark.newSession(), data_dir)
    assert collect_sorted_rows(events_df, "event_type") == [("jam",)]


def test_numeric_firmware_versions_preserve_trailing_zeros(spark, tables_of):
    versions = ["2.1", "2.10", "8", "8.0"]
    payloads = [
        f'{{"events": [{{}}], "device": {{"firmware_version": {x}}}}}' for x in versions
    ]
    data_dir = tables_of(terminal_telemetry=[{"payload": text} for text in payloads])
    ranked_df = firmware_error_rate(spark, data_dir, min_events=1)
    assert collect_sorted_rows(ranked_df, "firmware_version") == list(zip(versions))


def test_files_are_copied_byte_for_byte(spark, tmp_path):
    contents = [random.Random(0).randbytes(3_000_000), b"no line feed"]
    for folder, content in zip("ab", contents):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "same name.csv").write_bytes(content)
    landing_dir = tmp_path / "landing"
    copy_files(
        [f"{tmp_path}/a", f"{tmp_path}/b/same name.csv"],
        Folder(spark, str(landing_dir)),
    )
    assert sorted(path.read_bytes() for path in landing_dir.iterdir()) == sorted(
        contents
    )


def test_list_files_matches_full_paths_and_skips_hidden_files(spark, tmp_path):
    stage_dir = tmp_path / "a stage"
    for name in (
        "day=1/a.txt",
        "day=1/.hidden",
        "day=1/_SUCCESS",
        "day=2/deep/b",
        "old/day=1/c",
    ):
        (stage_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (stage_dir / name).write_text(name)
    actual = collect_sorted_rows(list_files(Folder(spark, f"{stage_dir}/"), "day=.*"))
    assert actual == [("day=1/a.txt", 11), ("day=2/deep/b", 12)]
