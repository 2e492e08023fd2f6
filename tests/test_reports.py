import json
import logging
from contextlib import ExitStack

import pytest

from boroscope import catalog
from boroscope.cli import main
from boroscope.operators.columns import SchemaError
from boroscope.plans.queries import city_report_run, source_to_report_run
from boroscope.session import use_default_settings, get_session_settings
from boroscope.sources.store import Table
from tests.comparison import assert_same_table, run_sql
from tests.rows import (
    count,
    make_collision,
    create_raw_df,
    records,
    collect_sorted_tuples,
    write_tables,
)
from tests.stops import Stopped, fail_from_nth_write

COUNTS = [count("2024-01-01T08:00", 5), count("2024-01-01T09:00", 7)]


def find_success_markers(directory):
    return set(directory.rglob("_SUCCESS"))


def test_interrupted_run_resumes_and_writes_all_tables(
    spark, sample_tables, tmp_path, caplog
):
    data_dir = sample_tables("sf0.001")
    with fail_from_nth_write(6), pytest.raises(Stopped):
        city_report_run(spark, data_dir, work_dir=tmp_path)
    assert len(find_success_markers(tmp_path)) == 5

    with caplog.at_level(logging.INFO, "boroscope"):
        manifest_df = city_report_run(spark, data_dir, work_dir=tmp_path)
    assert len(find_success_markers(tmp_path)) == 12
    assert caplog.text.count("first rows:") == 4
    assert_same_table(
        manifest_df, run_sql(data_dir, catalog.build_statement("city_report_run"))
    )
    for (name,) in collect_sorted_tuples(manifest_df, "table_name"):
        stored_df = Table(spark, tmp_path / name).read()
        reference_sql = (
            f"-- uses: census_population as borough_population, {name}\nFROM {name}"
        )
        assert_same_table(
            stored_df, run_sql(data_dir, catalog.with_dependencies(reference_sql))
        )


def test_rerun_writes_only_if_input_changed(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", traffic_counts=COUNTS)
    output_dir = tmp_path / "out"

    def run_report():
        manifest_df = city_report_run(
            spark, data_dir, ["traffic", "traffic"], output_dir
        )
        return collect_sorted_tuples(manifest_df, "row_count"), len(
            find_success_markers(output_dir)
        )

    assert run_report() == ([(2,)] * 3, 3)
    assert run_report() == ([(2,)] * 3, 3)
    write_tables(data_dir, "part-1", traffic_counts=[count("2024-01-01T10:00", 9)])
    assert run_report() == ([(3,)] * 3, 6)


def test_rejects_unknown_feed_before_writing_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", traffic_counts=COUNTS)
    with pytest.raises(
        ValueError, match="'permits'; known feeds: requests, traffic, collisions"
    ):
        city_report_run(spark, data_dir, ["traffic", "permits"], tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_rejects_feed_missing_required_column(spark, tmp_path):
    raw_df = create_raw_df(spark, "traffic_counts", COUNTS).drop("boro")
    raw_df.write.parquet(str(tmp_path / "traffic_counts.parquet"))
    with pytest.raises(SchemaError, match="traffic lacks mandatory columns: boro"):
        city_report_run(spark, str(tmp_path), ["traffic"])


def test_download_report_and_query_commands_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "0.json").write_text(json.dumps(COUNTS))
    source = f"traffic={tmp_path.as_uri()}/{{offset}}.json"
    dir_args = ["--downloads", str(tmp_path / "downloads")]
    report_args = [
        "report",
        "--feeds",
        "traffic",
        "--output",
        str(tmp_path / "out"),
        *dir_args,
    ]

    assert main(report_args) == 1
    assert main(["download", source, "--row-limit", "10", *dir_args]) == 0
    assert main(report_args) == 0
    assert "peak_traffic_hours" in capsys.readouterr().out
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "out" / "peak_traffic_hours").read()
    ) == [(8, 5), (9, 7)]

    cache_args = [
        "--data",
        str(tmp_path / "out" / "cache"),
        "--output",
        str(tmp_path / "yearly"),
    ]
    assert main(["query", "yearly_traffic_trend", *cache_args]) == 0
    assert collect_sorted_tuples(Table(spark, tmp_path / "yearly").read()) == [
        (2024, "Queens", 12)
    ]
    assert main(["query", "top_complaint_types", *cache_args]) == 1


def test_rejects_landing_feed_when_all_records_lack_borough(spark, tmp_path, caplog):
    (tmp_path / "collisions.jsonl").write_text(
        json.dumps(make_collision(1)).replace("borough", "district")
    )
    dir_args = ["--landing", str(tmp_path), "--output", str(tmp_path / "out")]
    for _ in range(2):
        assert main(["report", "--feeds", "collisions", *dir_args]) == 1
    assert caplog.text.count("collisions lacks mandatory columns: borough") == 2


def test_report_from_source_downloads_only_on_cache_miss_or_refresh(spark, tmp_path):
    report_args = [
        "report",
        f"traffic={tmp_path.as_uri()}/{{offset}}.json",
        "--connections",
        "1",
    ]
    report_args += ["--output", str(tmp_path / "out")]

    def run_traffic_report(response_body, *options):
        (tmp_path / "0.json").write_text(response_body)
        result_table = Table(spark, tmp_path / "out" / "peak_traffic_hours")
        return (
            None
            if main([*report_args, *options])
            else collect_sorted_tuples(result_table.read())
        )

    # The first response is intentionally truncated.
    assert run_traffic_report("[{") is None
    assert run_traffic_report(json.dumps(COUNTS)) == [(8, 5), (9, 7)]
    updated_body = json.dumps([*COUNTS, count("2024-01-01T09:15", 1)])
    assert run_traffic_report(updated_body, "--edition", "next") == [(8, 5), (9, 7)]
    assert run_traffic_report(updated_body, "--edition", "next", "--refresh") == [
        (8, 5),
        (9, 8),
    ]


def test_source_to_report_run_is_resumable_and_idempotent(
    spark, sample_tables, tmp_path
):
    data_dir = sample_tables("sf0.001")
    for failing_write in (1, 2, 3, 5):
        with fail_from_nth_write(failing_write), pytest.raises(Stopped):
            source_to_report_run(spark, data_dir, str(tmp_path))
    expected = run_sql(data_dir, catalog.build_statement("source_to_report_run"))
    assert_same_table(source_to_report_run(spark, data_dir, str(tmp_path)), expected)
    markers_before = find_success_markers(tmp_path)
    assert_same_table(source_to_report_run(spark, data_dir, str(tmp_path)), expected)
    assert find_success_markers(tmp_path) == markers_before


def test_queries_on_report_output_read_clean_tables(spark, tmp_path):
    (tmp_path / "traffic.jsonl").write_text("\n".join(map(json.dumps, COUNTS * 2)))
    output_dir = str(tmp_path / "out")
    dir_args = ["--landing", str(tmp_path), "--output", output_dir]
    assert main(["report", "--feeds", "traffic", *dir_args]) == 0

    yearly_df = catalog.queries()["yearly_traffic_trend"](spark, output_dir)
    assert collect_sorted_tuples(yearly_df) == [(2024, "Queens", 12)]
    assert all("/clean_traffic/" in path for path in yearly_df.inputFiles())
    daily_df = catalog.queries()["counter_daily_traffic"](spark, output_dir)
    assert collect_sorted_tuples(daily_df, "total_volume") == [(12,)]


def test_later_download_updates_unversioned_records(spark, tmp_path):
    source = f"collisions={tmp_path.as_uri()}/{{offset}}.json"
    dir_args = ["--downloads", str(tmp_path / "downloads")]
    for edition, injury_counts in (("monday", [1]), ("tuesday", [2, 5])):
        source_rows = [
            make_collision(n, number_of_persons_injured=injured)
            for n, injured in enumerate(injury_counts)
        ]
        (tmp_path / "0.json").write_text(
            json.dumps([row | {"row_id": None} for row in source_rows])
        )
        assert (
            main(
                [
                    "download",
                    source,
                    "--row-limit",
                    "9",
                    "--edition",
                    edition,
                    *dir_args,
                ]
            )
            == 0
        )

    assert (
        main(["report", "--feeds", "collisions", "--output", str(tmp_path), *dir_args])
        == 0
    )
    clean_df = Table(spark, tmp_path / "clean_collisions").read()
    assert collect_sorted_tuples(clean_df, "collision_id", "persons_injured") == [
        ("c0", 2),
        ("c1", 5),
    ]


def test_schema_inference_keeps_extra_columns_and_reports_missing_ones(
    spark, tmp_path, caplog
):
    report_args = ["report", "--feeds", "collisions", "--infer-schemas", "--refresh"]
    report_args += ["--landing", str(tmp_path), "--output", str(tmp_path / "out")]
    record = make_collision(1, latitude=40.7, location={"ring": 2})

    (tmp_path / "collisions.jsonl").write_text(json.dumps(record))
    assert main(report_args) == 0
    (row,) = records(Table(spark, tmp_path / "out" / "clean_collisions").read())
    assert (row["row_id"], row["latitude"], row["location"]) == (1, 40.7, {"ring": 2})

    (tmp_path / "collisions.jsonl").write_text(
        json.dumps(record).replace("borough", "district")
    )
    assert main(report_args) == 1
    assert "collisions lacks mandatory columns: borough" in caplog.text


def test_population_change_recomputes_results_but_not_clean_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", collisions=[make_collision(1)])
    output_dir = tmp_path / "out"
    report_args = [
        "report",
        "--feeds",
        "collisions",
        "--data",
        data_dir,
        "--output",
        str(output_dir),
    ]

    def run_safety_report(*options):
        assert main([*report_args, *options]) == 0
        return collect_sorted_tuples(
            Table(spark, output_dir / "borough_safety_index").read()
        )

    assert run_safety_report() == [("Queens", 1, 2_405_464, 0.04)]
    assert run_safety_report("--population", "Queens=1000") == [
        ("Queens", 1, 1_000, 100.0)
    ]
    assert len(find_success_markers(output_dir / "clean_collisions")) == 1


def test_query_command_writes_output_table(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", traffic_counts=COUNTS)
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "yearly_traffic_trend",
                "--data",
                data_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(Table(spark, output_dir).read()) == [
        (2024, "Queens", 12)
    ]


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.queries())
    assert all(line.endswith(".") for line in lines)


def test_cli_lists_valid_feeds_on_unknown_feed(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--output", "anywhere", "--feeds", "permits"])
    assert "requests,traffic,collisions" in capsys.readouterr().err


def test_cluster_mode_does_not_set_spark_master():
    assert get_session_settings("local")["spark.master"] == "local[*]"
    assert "spark.master" not in get_session_settings("cluster")
    with pytest.raises(ValueError, match="local, cluster"):
        get_session_settings("cloud")


def test_default_settings_persist_until_last_context_exits(spark):
    defaults = {"boroscope.trial": "on", "spark.sql.shuffle.partitions": "1"}
    with ExitStack() as outer_stack:
        outer_stack.enter_context(use_default_settings(spark, defaults))
        with use_default_settings(spark, defaults):
            outer_stack.close()
            assert [spark.conf.get(key) for key in defaults] == ["on", "8"]
    assert [spark.conf.get(key, None) for key in defaults] == [None, "8"]
