import random
from datetime import timedelta

from fundloom.operators import merge
from fundloom.plans.uploads import nav_statement_import
from tests.support import (
    day,
    make_df,
    fridays,
    make_landed_file,
    collect_sorted_rows,
    write_tables,
)

SCHEMA = "fund string, day int, nav double, note string"


def make_target_df():
    return make_df(
        SCHEMA,
        [("a", day_number, 1, "old") for day_number in range(1, 6)]
        + [("b", 3, 1, "old")],
    )


def make_source_df():
    return make_df("fund string, day int, nav double", [("a", 2, 9), ("a", 4, None)])


def get_fund_days(df, fund_id):
    return [
        day_number
        for row_fund_id, day_number in collect_sorted_rows(df, "fund", "day")
        if row_fund_id == fund_id
    ]


def test_upsert_replaces_entire_rows():
    merged_df = merge.upsert(make_target_df(), make_source_df(), ["fund", "day"])
    assert get_fund_days(merged_df, "a") == [1, 2, 3, 4, 5]
    assert collect_sorted_rows(merged_df.filter("day IN (2, 4)")) == [
        ("a", 2, 9, None),
        ("a", 4, None, None),
    ]


def test_range_replacement_marks_rows_in_incoming_date_range_as_deleted():
    navs_df = make_df(
        "fund_navs",
        [(fund_id, nav_date) for fund_id in "ab" for nav_date in fridays(5)],
    )
    schema = "fund_id string, file_id long, date_from date, date_to date"
    delete_ranges_df = make_df(schema, [("a", 7, "2024-01-12", "2024-01-26")])
    deleted_df = merge.with_latest_deletion(
        navs_df, delete_ranges_df, "fund_id", "nav_date"
    ).filter("cleared_by = 7")
    assert collect_sorted_rows(deleted_df, "fund_id", "nav_date") == [
        ("a", str(d)) for d in fridays(5)[1:4]
    ]


def test_upsert_on_series_key_replaces_entire_history():
    merged_df = merge.upsert(make_target_df(), make_source_df(), ["fund"])
    assert (get_fund_days(merged_df, "a"), get_fund_days(merged_df, "b")) == (
        [2, 4],
        [3],
    )


def test_patch_updates_only_its_columns_and_inserts_no_rows():
    patch_df = make_source_df().union(
        make_df("fund string, day int, nav double", [("c", 1, 9)])
    )
    patched_df = merge.apply_patch(make_target_df(), patch_df, ["fund", "day"])
    merged_df = merge.upsert(make_target_df(), patched_df, ["fund", "day"])
    assert merged_df.count() == 6
    assert collect_sorted_rows(merged_df.filter("day IN (2, 4)")) == [
        ("a", 2, 9, "old"),
        ("a", 4, None, "old"),
    ]


def test_batch_import_matches_applying_files_sequentially(spark, tmp_path):
    rng, start = random.Random(3), day("2023-10-01")
    expected = {
        (fund_id, start + timedelta(offset)): 1.0
        for fund_id in "abcd"
        for offset in range(0, 400, 3)
    }
    navs = [(*key, value, value) for key, value in expected.items()]
    files = []
    for file_id in range(-5, 120):
        fund_id = rng.choice("aaabc")
        mode = rng.choices(
            ["replace_insert", "delete_insert", None, "remove_insert"], [9, 9, 3, 1]
        )[0]
        start_offset = rng.randrange(300)
        dates = [
            start + timedelta(start_offset + rng.randrange(rng.choice([5, 100])))
            for _ in range(4)
        ]
        files.append(
            make_landed_file(
                file_id,
                "statement",
                "date,nav\n" + "".join(f"{d},{file_id}\n" for d in dates),
                fund_id,
                write_mode=mode,
            )
        )
        for row_fund_id, nav_date in list(expected):
            in_delete_range = mode != "replace_insert" and min(
                dates
            ) <= nav_date <= max(dates)
            if row_fund_id == fund_id and (in_delete_range or mode == "remove_insert"):
                del expected[row_fund_id, nav_date]
        expected |= {(fund_id, nav_date): file_id for nav_date in dates}

    imported_df = nav_statement_import(
        spark, write_tables(tmp_path, fund_navs=navs, landed_files=files)
    )
    assert collect_sorted_rows(imported_df, "fund_id", "nav_date", "nav") == sorted(
        (f, str(d), v) for (f, d), v in expected.items()
    )
