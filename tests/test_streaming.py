"""Streaming results match batch results regardless of batching, arrival order or mid-batch failure."""

import itertools
import math
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.cli import main
from starmart.plans.deliveries import INSTALL_COLUMNS
from starmart.plans.stages import zipcode_dim
from starmart.queries import equivalent_sql
from starmart.schemas import RAW_INSTALLS
from starmart.streaming.feeds import file_feed, report_feed
from starmart.streaming.install_files import InstallFileLoader, stream_install_files
from starmart.streaming.monthly_reports import MonthlyReportsStream
from starmart.streaming.new_competitors import NewCompetitorsStream
from starmart.streaming.revisions import build_changelog
from starmart.streaming.state_capacity import StateCapacityStream
from starmart.streaming.zip_metrics import ZipMetricsStream
from tests import brute_force, builders
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows

ZIP_SCHEMA = "zip_code string, state_name string"


def fail_after_second_call(target, method_name: str) -> None:
    """Patch a method to raise after its second call completes, before Spark commits the batch."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        original(*args, **kwargs)
        if next(call_counter) == 2:
            raise RuntimeError("stopped by the test")

    setattr(target, method_name, failing_wrapper)


@pytest.mark.parametrize(
    ("job_type", "query"),
    [
        (ZipMetricsStream, "stream_installs_by_zip"),
        (MonthlyReportsStream, "stream_monthly_reports"),
        (StateCapacityStream, "stream_state_capacity"),
        (NewCompetitorsStream, "stream_new_competitors"),
    ],
)
def test_restarted_stream_counts_rows_exactly_once(
    spark, messy_dir, tmp_path, job_type, query
):
    reports = builders.generate_messy_sources()["raw_installs"]
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    zipcodes = zipcode_dim(spark, messy_dir)
    for part in (0, 1):
        builders.write_table(
            input_dir / f"{part}.parquet", reports[part::3], RAW_INSTALLS
        )

    failing_job = job_type(zipcodes, job_dir)
    fail_after_second_call(failing_job.table, "upsert")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(report_feed(spark, str(input_dir), files_per_batch=1))
    assert not failing_job.result().isEmpty()

    builders.write_table(input_dir / "2.parquet", reports[2::3], RAW_INSTALLS)
    result = job_type(zipcodes, job_dir).catch_up(
        report_feed(spark, str(input_dir), files_per_batch=1)
    )
    assert_matches_sql(result, equivalent_sql(query), messy_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_corrections_reassign_and_retract_capacity_in_running_stream(spark, tmp_path):
    zipcodes = builders.make_df(spark, [("00001", "AA"), ("00002", None)], ZIP_SCHEMA)
    job = StateCapacityStream(zipcodes, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    steps = [
        (1, "1", 0.1, [("AA", 1, 0, 0.1)]),
        (3, "2", -9999, [(None, 1, 0, 0.0)]),
        (2, "1", 50, [(None, 1, 0, 0.0)]),
        (4, "unknown", 7, []),
    ]
    query = job.start(report_feed(spark, str(input_dir)))
    try:
        for report_id, zip_code, size, expected in steps:
            report = {
                "report_id": report_id,
                "system_id": 1,
                "reported_at": builders.TIMESTAMPS[0],
            }
            report |= {"zip_code": zip_code, "system_size_kw": size}
            builders.write_table(input_dir / "_arriving", [report], RAW_INSTALLS)
            (input_dir / "_arriving").rename(input_dir / f"{report_id}.parquet")
            query.processAllAvailable()
            assert_rows_equal(job.result(), expected)
    finally:
        query.stop()


def write_report_file(input_dir, report_id: int, sizes: dict[int, float]) -> None:
    """Write a Parquet file with one report per system. A higher report_id counts as newer."""
    common = {
        "report_id": report_id,
        "reported_at": builders.TIMESTAMPS[0],
        "zip_code": "1",
    }
    reports = [
        common | {"system_id": key, "system_size_kw": size}
        for key, size in sizes.items()
    ]
    builders.write_table(input_dir / f"{report_id}.parquet", reports, RAW_INSTALLS)


def test_retracting_large_capacity_leaves_no_rounding_error(
    either_mode_spark, tmp_path
):
    zipcodes = builders.make_df(either_mode_spark, [("00001", "AA")], ZIP_SCHEMA)
    job = StateCapacityStream(zipcodes, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    steps = [({2**62: 1e-30, 2**62 + 1: 1e27}, 1e27), ({2**62 + 1: 0}, 1e-30)]
    for report_id, (sizes, expected_total) in enumerate(steps):
        write_report_file(input_dir, report_id, sizes)
        result = job.catch_up(report_feed(either_mode_spark, str(input_dir)))
        assert collect_rows(result) == [("AA", 2, 0, expected_total)]


def test_capacity_deltas_are_preaggregated_in_python(spark, tmp_path):
    zipcodes = builders.make_df(spark, [("00001", "AA")], ZIP_SCHEMA)
    job = StateCapacityStream(zipcodes, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    batch_row_counts = []
    job.store = lambda batch, _: batch_row_counts.append(batch.count())
    write_report_file(input_dir, 0, dict.fromkeys(range(5_000), 1.0))
    job.catch_up(report_feed(spark, str(input_dir)))
    assert batch_row_counts == [10]


def test_capacity_sums_preserve_full_precision(spark, tmp_path):
    zipcodes = builders.make_df(spark, [("00001", "AA")], ZIP_SCHEMA)
    job = StateCapacityStream(zipcodes, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    first_sizes = dict.fromkeys(range(-10_000, 10_000), math.nextafter(2, 0)) | {
        0: 5e-324,
        1: None,
    }
    late_sizes = dict.fromkeys(range(-10_000, 10_751), math.nextafter(4, 0))
    for report_id, sizes in [(1, first_sizes), (0, late_sizes)]:
        write_report_file(input_dir, report_id, sizes)
        job.catch_up(report_feed(spark, str(input_dir)))
    totals = job.table.read().collect()
    capacity = sum(
        int(row.mantissa) * Fraction(2) ** (row.exponent - 52) for row in totals
    )
    assert capacity == sum(
        Fraction(size or 0) for size in (late_sizes | first_sizes).values()
    )
    assert sum(row.systems for row in totals) == len(late_sizes)


def test_changelog_skips_null_keys_duplicates_and_late_rows(spark, tmp_path):
    schema = "k bigint, serial bigint, note string, amount int"
    input_dir = str(tmp_path / "inbox")
    hot_key_rows = [(9, serial, "hot", 0) for serial in range(25_000)]
    input_batches = [
        [
            *[(1, 5, None, None)] * 2,
            (2, 5, "a", 1),
            (None, 1, "b", 2),
            (3, None, "c", 3),
            *hot_key_rows,
        ],
        [],
        [(1, 6, "d", 4), (2, 5, "tie", 5), (9, 7, "late", 6)],
    ]
    outputs = []
    for rows in input_batches:
        builders.make_df(spark, rows, schema).write.mode("append").parquet(input_dir)
        changes = build_changelog(
            spark.readStream.schema(schema).parquet(input_dir), "k", ["serial"]
        )
        writer = changes.writeStream.foreachBatch(
            lambda batch, _: outputs.append(batch.collect())
        )
        writer.trigger(availableNow=True).start(
            outputMode="update", checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert_rows_equal(
        outputs[0], [(1, 5, None, None, 1), (2, 5, "a", 1, 1), (9, 24_999, "hot", 0, 1)]
    )
    assert_rows_equal(outputs[1], [])
    assert_rows_equal(outputs[2], [(1, 6, "d", 4, 1), (1, 5, None, None, -1)])


@pytest.mark.parametrize("history", [5_000, 50_000])
def test_per_batch_work_is_independent_of_state_size(spark, tmp_path, history):
    zipcodes = builders.make_df(spark, [("00001", "AA")], ZIP_SCHEMA)
    job = StateCapacityStream(zipcodes, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    write_report_file(input_dir, 0, dict.fromkeys(range(history), 1.0))
    job.catch_up(report_feed(spark, str(input_dir)))
    write_report_file(input_dir, 1, {7: 3.0, 4_000: 3.0})
    query = job.start(report_feed(spark, str(input_dir)), availableNow=True)
    query.awaitTermination()
    progress = query.lastProgress
    assert progress.numInputRows == progress.stateOperators[0].numRowsUpdated == 2
    assert job.table.read().count() == 2
    assert_rows_equal(job.result(), [("AA", history, 0, history + 4.0)])


def test_large_input_file_is_read_in_splits(small_splits_spark, tmp_path):
    zipcodes = builders.make_df(small_splits_spark, [("00501", "AA")], ZIP_SCHEMA)
    (tmp_path / "inbox").mkdir()
    records = b'Ace 5" Solar,501\n"Sun\nWorks",501\nZed,tbd\nshort\n' * 3_000
    (tmp_path / "inbox" / "large [1].csv").write_bytes(
        b"Installer Name,Zip Code\n" + records
    )
    stream_df = file_feed(small_splits_spark, str(tmp_path / "inbox"))
    assert "file_bytes" not in stream_df.columns
    job = InstallFileLoader(zipcodes, str(tmp_path / "job"), whole_file_bytes=1_000)
    assert_rows_equal(job.catch_up(stream_df), [("large [1].csv", 6_000, 3_000, 3_000)])


def test_each_input_file_is_loaded_exactly_once(spark, tmp_path):
    zipcodes = builders.make_df(spark, [("00501", "AA")], ZIP_SCHEMA)
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    # The invalid records are synthetic.
    (input_dir / "a.csv").write_bytes(
        b"System ID,Zip Code\n1, 501\n1, 501\n2,tbd\nx,501\n"
    )
    (input_dir / "b.csv").write_bytes(b"Zip Code,System ID\r\n00501-1234,3\r\n,4\r\n")

    failing_job = InstallFileLoader(zipcodes, job_dir)
    fail_after_second_call(failing_job, "store")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(file_feed(spark, str(input_dir), files_per_batch=1))

    (input_dir / "c.csv").write_bytes(b"System ID,Zip Code\n")
    (input_dir / "d.csv").write_bytes(b"\n")
    job = InstallFileLoader(zipcodes, job_dir)
    load_counts = job.catch_up(file_feed(spark, str(input_dir), files_per_batch=1))
    empty_file_counts = [("c.csv", 0, 0, 0), ("d.csv", 0, 0, 0)]
    assert_rows_equal(
        load_counts, [("a.csv", 2, 1, 1), ("b.csv", 1, 1, 0), *empty_file_counts]
    )
    assert_rows_equal(
        job.loaded().select("system_id", "zip_code"), zip([1, 1, 3], ["00501"] * 3)
    )
    assert_rows_equal(
        job.quarantined().select("file_name", "zip_code", "problem"),
        [
            ("a.csv", "tbd", "zip is not valid"),
            ("a.csv", "501", "bad number in System ID"),
            ("b.csv", None, "zip is not valid"),
        ],
    )


def test_load_counts_for_sample_files(spark, sample_dir):
    valid_zips = {row.zip_code for row in zipcode_dim(spark, sample_dir).collect()}
    expected = []
    for file in pq.read_table(f"{sample_dir}/install_files.parquet").to_pylist():
        records = brute_force.csv_records(
            file["file_bytes"], "latin-1", INSTALL_COLUMNS
        )
        zips = [record[1] for record in records if record]
        loaded = sum(
            raw is not None and raw.strip()[:5].zfill(5) in valid_zips for raw in zips
        )
        expected.append(
            (file["file_name"], loaded, len(zips) - loaded, records.count(None))
        )
    assert_rows_equal(stream_install_files(spark, sample_dir), expected)


def test_cli_stream_command(spark, messy_dir, tmp_path):
    input_path = f"{messy_dir}/raw_installs.parquet"
    output = str(tmp_path / "output")
    command = [
        "stream",
        "installs_by_zip",
        messy_dir,
        input_path,
        str(tmp_path / "job"),
    ]
    assert main(command) == main([*command, "--output", output]) == 0
    expected = equivalent_sql("stream_installs_by_zip")
    assert_matches_sql(spark.read.parquet(output), expected, messy_dir)
