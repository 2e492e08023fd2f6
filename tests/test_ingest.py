import gzip
import json
import logging
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.types import StructType

from boroscope.sources.cache import FeedCache
from boroscope.sources.feeds import record_schema
from boroscope.sources.inference import cache_with_inferred_schemas
from boroscope.sources.landing import LandingFolder, parse_lines
from boroscope.sources.queries import ingest_inferred_schema
from boroscope.sources.store import Table
from boroscope.sources.tables import read_table
from tests.rows import records, collect_sorted_tuples
from tests.stops import Stopped, fail_from_nth_write

# Synthetic test data, intentionally malformed.
CORRUPT_LINES = [
    '{"id": "cut',
    '{"id": "a"} debris',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"}, {"id": "b"}',
    '{"id": "a"}]}',
    '{"id": "a"},{}]}',
    '{"id": "a"},{"_end_of_text":true}]} junk',
    '{"id": 1.50, 2.5: "a"}',
    '[{"id": "a"}]',
    "{'id': 'a'}",
    '{"id": "O"Hare"}',
    '{"id": NaN}',
    '{"id": 01}',
    '{"id": "a",}',
    '{"other": "bad \\q escape"}',
    "null",
    "12",
    "\xa0",
]


def parsed(spark, lines, schema):
    df = spark.createDataFrame(zip(lines), "raw_line string")
    return [tuple(row) for row in parse_lines(df, schema).collect()]


def test_requires_exactly_one_json_object_per_line(spark):
    lines = [*CORRUPT_LINES, "", " \t\r", ' {"id": "ok"}\r', "{}"]
    assert parsed(spark, lines, record_schema(["id"])) == [
        *((None, line) for line in CORRUPT_LINES),
        ("ok", None),
        (None, None),
    ]


def test_string_fields_accept_any_json_value(spark):
    values = {
        'O\'Hare "é"\n😀 ': 'O\'Hare "é"\n😀 ',
        "": "",
        12: "12",
        2.5: "2.5",
        None: None,
    }
    lines = [json.dumps({"id": value}) for value in [*values, True, {"a": [1]}]] + [
        '{"ID": "x"}'
    ]
    actual = [text for text, _ in parsed(spark, lines, record_schema(["id"]))]
    assert actual == [*values.values(), "true", '{"a":[1]}', None]


def test_preserves_formatting_of_unquoted_numbers(spark):
    numbers = ["40.70", "1e3", "0.00001", "12345678.5", "-0", "1E+999"]
    json_like_string = ', "id": 1.50}'
    lines = [
        f'{{"other": 1.0 , "id" : {value} }}'
        for value in [*numbers, json.dumps(json_like_string)]
    ]
    actual = [text for text, _ in parsed(spark, lines, record_schema(["id"]))]
    assert actual == [*numbers, json_like_string]


def test_preserves_number_formatting_in_nested_values(spark):
    nested = [
        '{"id":40.5,"n":7,"s":"1.5, \\"2.50\\"]"}',
        "[1.50,1e3,-0,[-0.0e-0],-7,true]",
    ]
    nested.append(f'["{"long " * 100_000}",{"1," * 100_000}0.10]')
    lines = [f'{{"_end_of_text": "x", "id": {value}, "row_id": 7}}' for value in nested]
    actual = parsed(spark, lines, record_schema(["row_id", "id"]))
    assert actual == [(7, value, None) for value in nested]


def test_corrupt_line_detection_matches_strict_json_parser(spark):
    # Fuzz a synthetic record with a few random edits.
    valid_line = """{"row_id": 12, "id": "o'é\\"x", "vol": -10.5e3, "n": [{"vol": 0.5}], "t": true}"""
    rng, lines = Random(1), set()
    for _ in range(20_000):
        line = valid_line
        for pos in rng.sample(range(len(valid_line)), rng.choice([1, 2])):
            char = rng.choice(["", *'{}[],:"\\ 0-.e+/tn\t\x0b\x00'])
            line = line[:pos] + char + line[pos + rng.randrange(2) :]
        lines.add(line)

    def is_corrupt(line):
        try:
            return not isinstance(json.loads(line), dict)
        except ValueError:
            return True

    corrupt_lines = {
        row[-1] for row in parsed(spark, lines, record_schema(["row_id", "id", "vol"]))
    }
    assert corrupt_lines == {None, *filter(is_corrupt, lines)}


def test_invalid_row_id_becomes_null_without_marking_line_corrupt(spark):
    values = [
        "7",
        str(2**63 - 1),
        str(2**63),
        '"7"',
        "7.0",
        "7e0",
        "true",
        "[7]",
        "null",
    ]
    lines = [f'{{"row_id": {value}, "id": "kept"}}' for value in values]
    expected = [7, 2**63 - 1] + [None] * 7
    actual = parsed(spark, lines, record_schema(["row_id", "id"]))
    assert actual == [(n, "kept", None) for n in expected]


def test_explicit_schema_supports_typed_and_nested_fields(spark):
    schema = StructType.fromDDL("share double, place struct<ring: int>")
    lines = ['{"share": 0.5, "place": {"ring": 2}}', '{"share": "many", "place": 3}']
    assert parsed(spark, lines, schema) == [(0.5, (2,), None), (None, None, None)]


@pytest.fixture
def landing(spark, tmp_path):
    folder = tmp_path / "landing" / "traffic"
    folder.mkdir(parents=True)
    (folder / "a.jsonl").write_bytes(b'{"id": "1"}\r\nbroken\n\n{"id":\r"1"}\n')
    (folder / "b.jsonl.gz").write_bytes(gzip.compress(b'{"id": "2", "vol": 5}'))
    return LandingFolder(spark, tmp_path / "landing")


def test_complete_cache_loads_without_landing_files(spark, tmp_path, landing, caplog):
    with caplog.at_level(logging.INFO, "boroscope"):
        initial_df = FeedCache(spark, tmp_path / "cache", landing).load("traffic")
    assert "cached 3 records and 1 corrupt lines" in caplog.text
    assert all(name.endswith(".parquet") for name in initial_df.inputFiles())

    files_before = sorted((tmp_path / "cache").rglob("*"))
    cached_df = FeedCache(spark, tmp_path / "cache").load("traffic")
    assert collect_sorted_tuples(cached_df, "id", "vol") == [
        ("1", None),
        ("1", None),
        ("2", "5"),
    ]
    assert sorted((tmp_path / "cache").rglob("*")) == files_before


def test_incomplete_cache_is_rebuilt(spark, tmp_path, landing):
    with fail_from_nth_write(1), pytest.raises(Stopped):
        FeedCache(spark, tmp_path / "cache", landing).load("traffic")
    with pytest.raises(FileNotFoundError, match="no complete cache"):
        FeedCache(spark, tmp_path / "cache").load("traffic")
    assert FeedCache(spark, tmp_path / "cache", landing).load("traffic").count() == 3


def test_schema_change_invalidates_cache(spark, tmp_path, landing):
    cache = FeedCache(spark, tmp_path / "cache", landing)
    assert cache.load("traffic", record_schema(["vol"])).columns == ["vol"]
    assert "boro" in cache.load("traffic").columns


def test_raises_on_unknown_feed_or_missing_landing_files(spark, tmp_path, landing):
    cache = FeedCache(spark, tmp_path / "cache", landing)
    with pytest.raises(ValueError, match="known feeds: requests, traffic, collisions"):
        cache.load("permits")
    with pytest.raises(FileNotFoundError, match="No landing files"):
        cache.load("requests")


def test_missing_row_ids_are_generated_in_line_order(spark, tmp_path):
    lines = [
        {"row_id": 0, "status": "numbered"},
        {"status": "early"},
        {"status": "late"},
    ]
    (tmp_path / "requests.jsonl").write_text("\n".join(map(json.dumps, lines)))
    cache = FeedCache(spark, tmp_path / "cache", LandingFolder(spark, tmp_path))
    by_version = collect_sorted_tuples(cache.load("requests"), "row_id", "status")
    assert [status for _, status in by_version] == ["early", "late", "numbered"]
    assert by_version[-1][0] == 0
    assert collect_sorted_tuples(cache.entries("requests"), "row_id") == [
        (None,),
        (None,),
        (0,),
    ]


def test_inferred_schema_cache_loads_without_landing_files(
    spark, tmp_path, landing, caplog
):
    (tmp_path / "landing" / "traffic.jsonl").write_text(
        '{"id": "3", "corrupt_record": "no"}'
    )
    with caplog.at_level(logging.INFO, "boroscope"):
        FeedCache(spark, tmp_path / "cache", landing, infer_schemas=True).load(
            "traffic"
        )
    assert "cached 4 records and 1 corrupt lines" in caplog.text

    cached_df = FeedCache(spark, tmp_path / "cache", infer_schemas=True).load("traffic")
    assert cached_df.dtypes == [
        ("corrupt_record_", "string"),
        ("id", "string"),
        ("vol", "bigint"),
    ]
    assert collect_sorted_tuples(cached_df, "id", "vol") == [
        ("1", None),
        ("1", None),
        ("2", 5),
        ("3", None),
    ]


def infer_reference_schema(lines):
    types_by_field = defaultdict(set)
    non_null_counts = Counter()
    type_names = {
        bool: "boolean",
        dict: "struct",
        list: "array",
        str: "string",
        float: "double",
    }
    for feed, line in lines:
        try:
            fields = json.loads(line, parse_constant=int).items()
        except (ValueError, AttributeError):
            continue
        for name, value in fields:
            types = types_by_field[feed, name]
            if value is not None:
                non_null_counts[feed, name] += 1
                types.add(
                    type_names.get(type(value))
                    or ("bigint" if abs(value) < 2**63 else "double")
                )

    def resolve_common_type(types):
        if types == {"bigint", "double"}:
            return "double"
        return types.pop() if len(types) == 1 else "string"

    return sorted(
        (*field, resolve_common_type(types), non_null_counts[field])
        for field, types in types_by_field.items()
    )


def test_inferred_schema_matches_reference_on_sample_tables(spark, sample_tables):
    data_dir = sample_tables("sf0.01")
    lines = (
        read_table(spark, data_dir, "landing_lines")
        .select("feed", "raw_line")
        .collect()
    )
    assert collect_sorted_tuples(
        ingest_inferred_schema(spark, data_dir)
    ) == infer_reference_schema(lines)


def test_inferred_schema_cache_preserves_all_fields(spark, tmp_path):
    objects = [
        {
            "n": 1,
            "x": 1,
            "big": 2**70,
            "mixed": 1,
            "void": None,
            "empty": {},
            "Case": "A",
        },
        {"n": 2, "x": 1.0, "mixed": "1", "case": "b", "a.b`": True, "list": []},
        {"deep": {"VOID": [{"k": 1.5, "K": None}], "OBJECT<>": 1}, "list": [1, "two"]},
    ]
    lines = [("../odd", line) for line in [*map(json.dumps, objects), *CORRUPT_LINES]]
    lines += [("plain", '{"n": "7"}'), ("hollow", "{}")]
    profile_df = cache_with_inferred_schemas(
        spark.createDataFrame(lines, "feed string, raw_line string"), tmp_path / "cache"
    )
    assert collect_sorted_tuples(profile_df) == infer_reference_schema(lines)
    assert [path.name for path in tmp_path.iterdir()] == ["cache"]

    cached_rows = records(
        Table(spark, tmp_path / "cache" / "%2E%2E%2Fodd").read().orderBy("n")
    )
    non_null_fields = [
        {name: value for name, value in row.items() if value is not None}
        for row in cached_rows
    ]
    assert non_null_fields == [
        {
            "deep": {"OBJECT<>": 1, "VOID": [{"K": None, "k_": 1.5}]},
            "list": ["1", "two"],
        },
        {"n": 1, "x": 1.0, "big": 2.0**70, "mixed": "1", "empty": "{}", "Case": "A"},
        {"n": 2, "x": 1.0, "mixed": "1", "case_": "b", "a.b`": True, "list": []},
    ]


def test_wide_feed_is_fully_profiled_and_cached(spark, tmp_path):
    objects = [
        {"id": row, **{f"f{row}_{n}": n / 2 for n in range(500)}} for row in range(50)
    ]
    lines = [("traffic", json.dumps(fields)) for fields in objects] + [
        ("requests", '{"n": 1}')
    ]
    profile_df = cache_with_inferred_schemas(
        spark.createDataFrame(lines, "feed string, raw_line string").coalesce(1),
        tmp_path,
    )
    assert collect_sorted_tuples(profile_df) == infer_reference_schema(lines)
    for row in records(Table(spark, tmp_path / "traffic").read()):
        overflow_fields = {name: float(text) for name, text in row.pop("other_fields")}
        columns = {name: value for name, value in row.items() if value is not None}
        assert columns | overflow_fields == objects[row["id"]]


def test_duplicate_json_key_counts_once_and_keeps_last_value(spark, tmp_path):
    objects = [
        '{"a": "first", "b": 1, "a": 2}',
        '{"b": true, "b": null}',
        '{"a": 3, "nested": {"k": 1, "k": 2}}',
    ]
    lines = [("traffic", line) for line in objects]
    profile_df = cache_with_inferred_schemas(
        spark.createDataFrame(lines, "feed string, raw_line string"), tmp_path
    )
    assert collect_sorted_tuples(profile_df) == infer_reference_schema(lines)
    cached_df = FeedCache(spark, tmp_path, infer_schemas=True).load("traffic")
    assert collect_sorted_tuples(cached_df, "a", "b", "nested.k") == [
        (None, None, None),
        (2, 1, None),
        (3, None, 2),
    ]
