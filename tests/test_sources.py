from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendlake.jobs.reloads import load_documents, reload_stage, reload_table
from lendlake.operators.columns import create_literal_df
from lendlake.plans.contracts import build_change_records, parse_changes
from lendlake.schemas import (
    CONTRACT_ACTIVITY,
    CONTRACT_CHANGE,
    CONTRACTS,
    INT,
    TEXT,
    declare,
)
from lendlake.sources.exports import export_csv, read_export
from lendlake.sources.folders import read_table
from lendlake.sources.keyed import KeyedTable, VersionedTable
from lendlake.sources.parquet import ParquetTable
from lendlake.sources.topics import to_change_feed, decode, encode
from tests.support import collect_multiset, collect_dict, make_df, settings, stopped_at

NOTES_SCHEMA = declare(part=INT, note=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    notes_table = ParquetTable(spark, str(tmp_path / "notes"), NOTES_SCHEMA, ("part",))
    notes_table.overwrite(
        create_literal_df(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], NOTES_SCHEMA)
    )
    return notes_table


def shout_and_drop_c(rows):
    return rows.filter("note != 'c'").withColumn("note", F.upper("note"))


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = ParquetTable(spark, str(tmp_path / "new"), NOTES_SCHEMA).read()
    assert df.schema == NOTES_SCHEMA and df.isEmpty()


def test_replace_partition_with_empty_df_clears_only_that_partition(spark, table):
    table.replace_partition(1, create_literal_df(spark, [], NOTES_SCHEMA))
    assert collect_multiset(table.read()) == Counter([(2, "c"), (3, "d")])


def test_update_can_empty_partition_without_rewriting_others(spark, table):
    original_files = table.read_partition(3).inputFiles()
    table.update([1, 2], shout_and_drop_c)
    expected = Counter([(1, "A"), (1, "B"), (3, "d")])
    assert (
        collect_multiset(table.read())
        == collect_multiset(spark.read.parquet(table.path), "part", "note")
        == expected
    )
    assert table.read_partition(3).inputFiles() == original_files


def test_failed_update_preserves_existing_rows(table):
    original_rows = collect_multiset(table.read())
    with pytest.raises(Exception, match="bad row"):
        table.update(
            [1], lambda rows: rows.withColumn("note", F.raise_error("bad row"))
        )
    table.recover()
    assert collect_multiset(table.read()) == original_rows


def test_next_write_completes_update_interrupted_during_swap(spark, table):
    with stopped_at(ParquetTable, "_swap_in"):
        table.update([1, 2], shout_and_drop_c)
    # Simulate the worst case: the old rows are deleted but the new ones are not yet swapped in.
    table._empty(1)
    table.append(create_literal_df(spark, [(4, "e")], NOTES_SCHEMA))
    assert collect_multiset(table.read()) == Counter(
        [(1, "A"), (1, "B"), (3, "d"), (4, "e")]
    )


def test_write_partition_once_allows_retry_only_after_failure(spark, table):
    def write_note(note):
        return table.write_partition_once(9, spark.range(1).withColumn("note", note))

    with pytest.raises(Exception, match="cut off"):
        write_note(F.raise_error("cut off"))
    assert write_note(F.lit("first")) and not write_note(F.lit("second"))
    assert collect_multiset(table.read_partition(9)) == {(9, "first"): 1}


def test_upsert_rewrites_only_affected_bucket(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed"), NOTES_SCHEMA, ("part",), buckets=4
    )
    keyed_table.reload(
        create_literal_df(spark, [(part, "old") for part in range(40)], NOTES_SCHEMA)
    )
    original_files = set(keyed_table.read().inputFiles())
    keyed_table.upsert(create_literal_df(spark, [(7, "new")], NOTES_SCHEMA))
    assert collect_dict(keyed_table.read(), "part", "note") == {
        **dict.fromkeys(range(40), "old"),
        7: "new",
    }
    assert len(original_files - set(keyed_table.read().inputFiles())) == 1

    resized_table = replace(keyed_table, buckets=5)
    update_df = create_literal_df(spark, [(7, "newer")], NOTES_SCHEMA)
    with pytest.raises(ValueError, match="has 4 buckets"):
        resized_table.upsert(update_df)
    resized_table.reload(update_df)
    resized_table.upsert(update_df)
    assert collect_multiset(resized_table.read()) == collect_multiset(update_df)


def test_versions_are_visible_immediately_and_compaction_preserves_results(
    spark, tmp_path
):
    def make_notes_df(num_rows, note):
        return spark.range(num_rows).select(
            F.col("id").alias("part"), F.lit(note).alias("note")
        )

    table = VersionedTable(
        spark, str(tmp_path / "versions"), NOTES_SCHEMA, ("part",), 2, ("note",)
    )
    table.reload(make_notes_df(50, "b"))
    table.add_versions(make_notes_df(10, "c"))
    table.add_versions(make_notes_df(60, "a"))
    expected = {("c",): 10, ("b",): 40, ("a",): 10}
    assert collect_multiset(table.read(), "note") == expected

    with stopped_at(ParquetTable, "clear"):
        table.compact()
    assert (
        collect_multiset(table.read(), "note")
        == collect_multiset(spark.read.parquet(table.path), "note")
        == expected
    )
    table.upsert(make_notes_df(3, "0"))
    assert collect_multiset(table.read(), "note") == {**expected, ("0",): 3, ("c",): 7}


def test_single_row_upsert_into_large_stage_is_visible_to_all_readers(
    spark, warehouse, sample
):
    stage = warehouse.stage()
    initial_df = read_table(spark, sample, "contract_stage")
    stage.create_view("live_stage")
    reload_stage(initial_df, stage)
    bucket_files = sorted(spark.read.parquet(stage.path).inputFiles())
    change = {
        "orderid": initial_df.first().orderid,
        "soldto": "new",
        "cdc_field": datetime(2030, 1, 1),
    }
    stage.add_versions(make_df(spark, stage.schema, change))

    assert sorted(spark.read.parquet(stage.path).inputFiles()) == bucket_files
    expected = {
        **collect_dict(initial_df, "orderid", "soldto"),
        change["orderid"]: "new",
    }
    source_df = read_table(spark, warehouse.root, "contract_stage")
    for result_df in (stage.read(), source_df, spark.newSession().table("live_stage")):
        assert collect_dict(result_df, "orderid", "soldto") == expected


def test_reload_preserves_target_schema(spark, tmp_path):
    target = str(tmp_path / "target")
    reload_table(create_literal_df(spark, [(1, "old")], NOTES_SCHEMA), target)
    reordered_df = create_literal_df(spark, [("new", 2)], declare(note=TEXT, part=INT))
    assert collect_multiset(reload_table(reordered_df, target)) == {(2, "new"): 1}

    with pytest.raises(ValueError, match="part"):
        reload_table(reordered_df.drop("part"), target)
    assert collect_multiset(spark.read.parquet(target)) == {(2, "new"): 1}


def test_failed_reload_preserves_existing_rows_and_schema(spark, tmp_path):
    target = str(tmp_path / "target")
    reload_table(create_literal_df(spark, [(1, "old")], NOTES_SCHEMA), target)
    note = F.when(F.col("id") == 7, F.raise_error("bad row")).otherwise("new")
    with pytest.raises(Exception, match="bad row"):
        reload_table(
            spark.range(9).select(note.alias("note"), F.col("id").alias("part")), target
        )
    assert spark.read.parquet(target).schema == NOTES_SCHEMA
    assert collect_multiset(spark.read.parquet(target)) == {(1, "old"): 1}


def test_next_run_completes_reload_interrupted_during_swap(spark, tmp_path):
    target = str(tmp_path / "target")
    reload_table(create_literal_df(spark, [(1, "old")], NOTES_SCHEMA), target)
    with stopped_at(ParquetTable, "overwrite", call=2):
        reload_table(create_literal_df(spark, [(2, "new")], NOTES_SCHEMA), target)
    # Simulate the worst case: Spark has deleted the old files but not written any new ones.
    with pytest.raises(Exception, match="cut off"):
        ParquetTable(spark, target, NOTES_SCHEMA).overwrite(
            spark.range(1).selectExpr("id AS part", "raise_error('cut off') AS note")
        )
    with pytest.raises(ValueError, match="part"):
        reload_table(spark.range(1), target)
    assert collect_multiset(spark.read.parquet(target)) == {(2, "new"): 1}


@pytest.mark.parametrize("write", [reload_table, export_csv])
@pytest.mark.parametrize("target", ["", "team", "team/minutes.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, write, target):
    (tmp_path / "team").mkdir()
    (tmp_path / "team" / "minutes.txt").write_text("not a table")
    with pytest.raises(FileExistsError):
        write(
            create_literal_df(spark, [(1, "a")], NOTES_SCHEMA), str(tmp_path / target)
        )
    assert (tmp_path / "team" / "minutes.txt").exists()


def test_hidden_directories_and_other_output_formats_are_not_overwritten(
    spark, tmp_path
):
    df = create_literal_df(spark, [(1, "a")], NOTES_SCHEMA)
    reload_table(df, str(tmp_path / "table"))
    (tmp_path / "checkout" / ".history").mkdir(parents=True)
    for write, target in ((export_csv, "table"), (reload_table, "checkout")):
        with pytest.raises(FileExistsError):
            write(df, str(tmp_path / target))


def test_messages_round_trip_and_publish_is_idempotent(spark, warehouse):
    contracts_df = make_df(
        spark,
        CONTRACTS,
        {
            "orderid": "1",
            "soldto": 'Brü "\U0001f600"\n',
            "soldpool": "",
            "solddate": date(1999, 12, 31),
            "creationdate": datetime(2023, 3, 12, 2, 30, 0, 123_456),
            "legacy_ref": Decimal("9" * 38),
        },
        {"orderid": ""},
    )
    topic = warehouse.topic("changes")
    topic.publish(contracts_df, "orderid", 1)
    topic.publish(contracts_df, "orderid", 1)
    assert collect_multiset(topic.read(), "topic", "key") == Counter(
        [("changes", "1"), ("changes", "")]
    )
    assert collect_multiset(decode(topic.read(), CONTRACTS)) == collect_multiset(
        contracts_df
    )


def test_published_changes_parse_from_broker_records_as_valid_feed_rows(spark):
    contracts_df = make_df(
        spark, CONTRACTS, {"orderid": "7", "soldamt": Decimal("1.10")}
    )
    messages_df = encode(
        build_change_records(contracts_df, make_df(spark, CONTRACT_ACTIVITY)),
        "t",
        "orderid",
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        records_df = messages_df.selectExpr(
            "binary(key) AS key",
            "binary(value) AS value",
            "explode(array(0, 1)) AS partition",
            "5L AS offset",
            "TIMESTAMP '2024-01-30 12:00:00Z' AS timestamp",
        )
        actual = collect_multiset(
            parse_changes(to_change_feed(records_df)),
            "msg_offset",
            "arrived_at",
            "soldamt",
            "error",
        )
    noon_utc = datetime(2024, 1, 30, 12)
    assert actual == Counter(
        [(50_000, noon_utc, 1.1, None), (50_001, noon_utc, 1.1, None)]
    )


# Synthetic JSON documents, most of them deliberately invalid, mapped to the expected error.
VALID_JSON_FIELDS = '"ORDERID": "7", "CDC_FIELD": "2024-01-30T02:10:00"'
DOCUMENTS = {
    f"{{{VALID_JSON_FIELDS}}}": None,
    f' {{\n{VALID_JSON_FIELDS}, "SOLDTO": "caf\\u00e9", "SOLDAMT": 5, "SOLDPOOL": null, "X": [1]}} ': None,
    None: "empty document",
    "": "empty document",
    "timed out": "no JSON object",
    "null": "no JSON object",
    f"{{{VALID_JSON_FIELDS}": "no JSON object",
    f"[{{{VALID_JSON_FIELDS}}}]": "no JSON object",
    f"{{{VALID_JSON_FIELDS}}} and more": "no JSON object",
    f"{{{VALID_JSON_FIELDS}}}}}": "no JSON object",
    f'{{{VALID_JSON_FIELDS}}},"SOLDTO":"x"': "no JSON object",
    f'{{{VALID_JSON_FIELDS}}},"closed":true}} junk': "no JSON object",
    f'{{{VALID_JSON_FIELDS}}},{{"seal":"forged"}}] junk': "no JSON object",
    f"{{{VALID_JSON_FIELDS}}},{{{VALID_JSON_FIELDS}}}": "no JSON object",
    f'{{{VALID_JSON_FIELDS}, "SOLDAMT": 1e999}}': "a field does not fit its type",
    f'{{{VALID_JSON_FIELDS}, "SOLDAMT": "n/a"}}': "a field does not fit its type",
    f'{{{VALID_JSON_FIELDS}, "SOLDAMT": "NaN"}}': "a field does not fit its type",
    f'{{{VALID_JSON_FIELDS}, "SOLDDATE": "2024-02-30"}}': "a field does not fit its type",
    f'{{{VALID_JSON_FIELDS}, "SOLDTO": {{"NAME": "x"}}}}': "a field does not fit its type",
    '{"orderid": "7", "CDC_FIELD": "2024-01-30T02:10:00"}': "ORDERID is missing",
    '{"ORDERID": "7", "CDC_FIELD": null}': "CDC_FIELD is missing",
}


def test_document_is_fully_parsed_or_rejected(spark):
    payloads_df = create_literal_df(
        spark, [(payload,) for payload in DOCUMENTS], declare(payload=TEXT)
    )
    parsed_df = parse_changes(payloads_df)
    assert collect_dict(parsed_df, "payload", "error") == DOCUMENTS
    assert set(
        collect_multiset(parsed_df.filter("error IS NOT NULL"), *CONTRACT_CHANGE.names)
    ) == {(None,) * 9}
    valid_rows = collect_multiset(
        parsed_df.filter("error IS NULL"), "orderid", "soldto", "soldamt", "soldpool"
    )
    assert valid_rows == Counter([("7", None, None, None), ("7", "café", 5.0, None)])


def test_loaded_and_rejected_counts_sum_to_input_count(warehouse, tmp_path):
    lines = [f"{{{VALID_JSON_FIELDS}}}", f"{{{VALID_JSON_FIELDS}}}", "", "timed out"]
    (tmp_path / "staged").mkdir()
    (tmp_path / "staged" / "contracts.json").write_text("\n".join(lines) + "\n")
    rejects = warehouse.table("contract_document_rejects")
    target = warehouse.table("contract_documents")
    counts = load_documents(str(tmp_path / "staged"), target, rejects)
    assert (counts.loaded, counts.rejected) == (2, 2)
    assert collect_multiset(rejects.read(), "payload") == Counter(
        [("",), ("timed out",)]
    )


IDS = declare(orderid=TEXT)


def read_csv_texts(export_dir):
    return [file.read_text() for file in Path(export_dir).glob("*.csv")]


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    ids = ["007", "", " ", " x ", 'a,"b"', "two\nlines", "cr\r\nlf"]
    ids += ["orderid", "#1", "\\", "\\N", "é"]
    df = create_literal_df(spark, [(value,) for value in ids], IDS)
    export_csv(df, str(tmp_path))
    assert len(read_csv_texts(tmp_path)) == 1
    assert collect_multiset(read_export(spark, str(tmp_path), IDS)) == collect_multiset(
        df
    )


def test_empty_export_overwrites_previous_export_with_header_only(spark, tmp_path):
    export_csv(create_literal_df(spark, [("1",)], IDS), str(tmp_path))
    export_csv(create_literal_df(spark, [], IDS), str(tmp_path))
    assert read_csv_texts(tmp_path) == ["orderid\n"]


@pytest.mark.parametrize(("options", "files"), [({}, 1), ({"files": 3}, 3)])
def test_export_file_count_is_configurable_and_defaults_to_one(
    spark, tmp_path, options, files
):
    df = spark.range(100).select(F.col("id").cast("string").alias("orderid"))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        export_csv(df, str(tmp_path), **options)
    assert len(read_csv_texts(tmp_path)) == files
    assert collect_multiset(read_export(spark, str(tmp_path), IDS)) == collect_multiset(
        df
    )
